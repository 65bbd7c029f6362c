"""Grouped rollups over silver and gold events.

Every aggregate here merges partially (count, sum, min/max of a struct,
distinct via a two-level group), so hot companies and types are combined
map-side before the shuffle.  Means are kept as an integer sum of hundredths
plus a count and rounded once, half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.rules import DEFAULT_CONTEXT, mean_half_up, score_hundredths
from quarry.operators.dedup import ARRIVAL

SUMMARY_KEY = ("company_id", "event_type", "business_context", "date_hour")


def _arrival_struct(value: str, order: Sequence[str] = ARRIVAL):
    return F.struct(*[F.col(c) for c in order], F.col(value).alias("v"))


def hourly_summary_partials(silver: DataFrame, by_arrival: bool = False, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Hourly groups with ``event_count``, first/last timestamp by arrival and the score sum.

    Rows need a company and a timestamp; a null context counts as 'other' and
    a null score as 0.  The hour is that of the event time, or of the arrival
    time with ``by_arrival``.  ``order`` names the columns that tell which row came first.
    """
    hour_of = F.col("kafka_ts") if by_arrival else F.timestamp_millis(F.col("timestamp"))
    rows = (
        silver.filter(F.col("company_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("business_context", F.coalesce(F.col("business_context"), F.lit(DEFAULT_CONTEXT)))
        .withColumn("date_hour", F.date_trunc("hour", hour_of))
    )
    return rows.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min(_arrival_struct("timestamp", order)).alias("_first"),
        F.max(_arrival_struct("timestamp", order)).alias("_last"),
        F.sum(F.coalesce(score_hundredths(F.col("data_quality_score")), F.lit(0))).alias("score_sum_hundredths"),
    ).select(
        *SUMMARY_KEY,
        "event_count",
        F.col("_first.v").alias("first_event_timestamp"),
        F.col("_last.v").alias("last_event_timestamp"),
        "score_sum_hundredths",
    )


def finish_summary(partials: DataFrame) -> DataFrame:
    return partials.select(
        *SUMMARY_KEY, "event_count", "first_event_timestamp", "last_event_timestamp",
        mean_half_up(F.col("score_sum_hundredths"), F.col("event_count")).alias("avg_data_quality_score"),
    )


def hourly_summary(silver: DataFrame, by_arrival: bool = False) -> DataFrame:
    return finish_summary(hourly_summary_partials(silver, by_arrival))


def hourly_summary_of_gold(gold: DataFrame) -> DataFrame:
    """The hourly summary of stored events; the first to be stored counts as the first to arrive."""
    return finish_summary(hourly_summary_partials(gold, order=("created_at", "event_id")))


def company_type_activity(silver: DataFrame) -> DataFrame:
    """Per (company, type): count, and the timestamps of the first and last arrivals."""
    return silver.groupBy("company_id", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min(_arrival_struct("timestamp")).alias("_first"),
        F.max(_arrival_struct("timestamp")).alias("_last"),
    ).select(
        "company_id", "event_type", "event_count",
        F.col("_first.v").alias("first_seen"), F.col("_last.v").alias("last_seen"),
    )


def company_analytics(events: DataFrame) -> DataFrame:
    """Per company: total, greatest timestamp, mean of non-null scores (half up)."""
    return events.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.max("timestamp").alias("last_event_timestamp"),
        F.sum(score_hundredths(F.col("data_quality_score"))).alias("_s"),
        F.count("data_quality_score").alias("_n"),
    ).select(
        "company_id", "total_events", "last_event_timestamp",
        mean_half_up(F.col("_s"), F.col("_n")).alias("avg_data_quality"),
    )


def company_context_counts(events: DataFrame) -> DataFrame:
    """Per company: map of non-null business context -> row count (empty map if none).

    Counted per (company, context) pair first, so a hot company contributes one
    small row per context to its final group, never a list of its events.
    """
    pairs = events.groupBy("company_id", "business_context").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("company_id").agg(
        F.map_from_entries(
            F.array_sort(
                F.filter(
                    F.collect_list(F.struct(F.col("business_context").alias("k"), F.col("n").alias("v"))),
                    lambda e: e["k"].isNotNull(),
                )
            )
        ).alias("business_contexts")
    )


def company_partials(events: DataFrame) -> DataFrame:
    """Per company: count, greatest timestamp, score sum and count, and events per non-null context, in one pass."""
    pairs = events.groupBy("company_id", "business_context").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("mx"),
        F.sum(score_hundredths(F.col("data_quality_score"))).alias("s"), F.count("data_quality_score").alias("c"))
    return pairs.groupBy("company_id").agg(
        F.sum("n").alias("n"), F.max("mx").alias("mx"), F.sum("s").alias("s"), F.sum("c").alias("c"),
        F.map_from_entries(F.filter(
            F.collect_list(F.struct(F.col("business_context").alias("k"), F.col("n").alias("v"))),
            lambda e: e["k"].isNotNull())).alias("ctx"))


def finish_company(partials: DataFrame) -> DataFrame:
    """Company analytics with the counts per context."""
    return partials.select(
        "company_id", F.col("n").alias("total_events"), F.col("mx").alias("last_event_timestamp"),
        mean_half_up(F.col("s"), F.col("c")).alias("avg_data_quality"),
        F.coalesce(F.col("ctx"), F.create_map().cast("map<string,bigint>")).alias("business_contexts"))


def event_type_summary(events: DataFrame, order_cols=("created_at", "event_id")) -> DataFrame:
    """Per event type: total, exact distinct companies, mean score, time of the latest stored row.

    ``last_occurrence`` is the ``timestamp`` of the row that is last by
    ``order_cols`` (not the greatest timestamp), cut to whole seconds.
    Companies are grouped first, so the distinct count is exact, combines
    map-side and needs no second pass.
    """
    pairs = events.groupBy("event_type", "company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(score_hundredths(F.col("data_quality_score"))).alias("s"),
        F.count("data_quality_score").alias("c"),
        F.max(F.struct(*[F.col(c) for c in order_cols], F.col("timestamp").alias("v"))).alias("last"),
    )
    return pairs.groupBy("event_type").agg(
        F.sum("n").alias("total_count"), F.count("company_id").alias("unique_companies"),
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("last").alias("last"),
    ).select(
        "event_type", "total_count", "unique_companies",
        mean_half_up(F.col("s"), F.col("c")).alias("avg_quality_score"),
        F.timestamp_seconds(F.floor(F.col("last.v") / 1000)).alias("last_occurrence"),
    )


def context_distribution(gold: DataFrame) -> DataFrame:
    return gold.groupBy("business_context").agg(F.count(F.lit(1)).alias("event_count"))


def total_events(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count(F.lit(1)).alias("total_events"))


def overview_stats(gold: DataFrame) -> DataFrame:
    """One row: rows, distinct companies, distinct types, mean of non-null scores (0 if none)."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("company_id").alias("unique_companies"),
        F.countDistinct("event_type").alias("event_types"),
        F.coalesce(F.avg(F.col("data_quality_score").cast("double")), F.lit(0.0)).alias("avg_quality_score"),
    )


def daily_rollup_from_hourly(summary: DataFrame) -> DataFrame:
    """Hourly summary rows -> UTC days; mean weighted by count over rows with an average."""
    has_avg = F.col("avg_data_quality_score").isNotNull()
    return summary.withColumn("day", F.to_date(F.col("date_hour"))).groupBy(
        "company_id", "event_type", "business_context", "day"
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.when(has_avg, score_hundredths(F.col("avg_data_quality_score")) * F.col("event_count"))).alias("_s"),
        F.sum(F.when(has_avg, F.col("event_count"))).alias("_n"),
    ).select(
        "company_id", "event_type", "business_context", "day", "event_count", "hours",
        mean_half_up(F.col("_s"), F.col("_n")).alias("avg_data_quality_score"),
    )
