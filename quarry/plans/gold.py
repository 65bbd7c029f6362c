"""Silver -> gold: keyed upserts of strict events, the hourly rollup merge, checks.

The gold table is keyed by ``event_id``.  A new id is inserted whole; a stored
id only refreshes ``processed_at``, ``data_quality_score`` and
``business_context`` (even to NULL), so replays and revisions never change an
event's identity columns.  The hourly rollup counts newly inserted ids only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays
from quarry.functions.rules import mean_half_up, score_hundredths
from quarry.operators import rollups, upsert
from quarry.operators.dedup import ARRIVAL
from quarry.plans import strict
from quarry.sources import tables

GOLD_COLUMNS = (
    "event_type", "user_id", "company_id", "timestamp", "processed_at", "ip_address",
    "user_agent", "session_id", "data_quality_score", "partition_key", "business_context", "metadata",
)
INSERT_FIRST = ("event_type", "user_id", "company_id", "timestamp", "ip_address", "user_agent",
                "session_id", "partition_key", "metadata")
UPDATE_COLUMNS = ("processed_at", "data_quality_score", "business_context")


def loadable(events: DataFrame) -> DataFrame:
    """Rows the gold table accepts: id, company, type and timestamp present."""
    return events.filter(
        F.col("event_id").isNotNull() & F.col("company_id").isNotNull()
        & F.col("event_type").isNotNull() & F.col("timestamp").isNotNull()
    )


def merge_gold(target: DataFrame, events: DataFrame) -> DataFrame:
    """Merge strict events (arrival order, repeats allowed) into the gold table."""
    batch = upsert.collapse_batch(loadable(events), "event_id", ARRIVAL, INSERT_FIRST, UPDATE_COLUMNS)
    return upsert.merge(target, batch, "event_id", GOLD_COLUMNS, update_cols=UPDATE_COLUMNS)


def change_log(target: DataFrame, events: DataFrame) -> DataFrame:
    """Per batch id: inserted, updated (score or context differ) or unchanged."""
    batch = upsert.collapse_batch(loadable(events), "event_id", ARRIVAL, (), UPDATE_COLUMNS)
    stored = target.select(
        "event_id", F.col("data_quality_score").alias("old_score"),
        F.col("business_context").alias("old_context"), F.lit(True).alias("_stored"),
    )
    j = batch.join(stored, "event_id", "left")
    differs = ~F.col("old_score").eqNullSafe(F.col("data_quality_score")) | \
        ~F.col("old_context").eqNullSafe(F.col("business_context"))
    action = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "event_id", action.alias("action"), "old_score",
        F.col("data_quality_score").alias("new_score"), "old_context",
        F.col("business_context").alias("new_context"),
    )


def merge_summary(stored: DataFrame, batch_partials: DataFrame) -> DataFrame:
    """Merge hourly partials (with score sums) into the stored hourly rollup."""
    key = list(rollups.SUMMARY_KEY)
    s = stored.select(*key, "event_count", "first_event_timestamp", "last_event_timestamp",
                      "avg_data_quality_score").dropDuplicates(key)
    s = s.select(*key, *[F.col(c).alias(f"s_{c}") for c in
                         ("event_count", "first_event_timestamp", "last_event_timestamp", "avg_data_quality_score")],
                 F.lit(True).alias("_s"))
    b = batch_partials.select(*key, *[F.col(c).alias(f"b_{c}") for c in
                                      ("event_count", "first_event_timestamp", "last_event_timestamp",
                                       "score_sum_hundredths")], F.lit(True).alias("_b"))
    j = s.join(b, key, "full_outer")
    both = F.col("_s").isNotNull() & F.col("_b").isNotNull()
    n = F.col("s_event_count") + F.col("b_event_count")
    # A stored row without an average counts its events at score 0, as the rollup counts null scores.
    merged_sum = F.coalesce(score_hundredths(F.col("s_avg_data_quality_score")), F.lit(0)) * \
        F.col("s_event_count") + F.col("b_score_sum_hundredths")
    return j.select(
        *key,
        F.when(both, n).when(F.col("_s").isNotNull(), F.col("s_event_count"))
        .otherwise(F.col("b_event_count")).alias("event_count"),
        F.when(F.col("_s").isNotNull(), F.col("s_first_event_timestamp"))
        .otherwise(F.col("b_first_event_timestamp")).alias("first_event_timestamp"),
        F.when(F.col("_b").isNotNull(), F.col("b_last_event_timestamp"))
        .otherwise(F.col("s_last_event_timestamp")).alias("last_event_timestamp"),
        F.when(both, mean_half_up(merged_sum, n))
        .when(F.col("_s").isNotNull(), F.col("s_avg_data_quality_score"))
        .otherwise(mean_half_up(F.col("b_score_sum_hundredths"), F.col("b_event_count")))
        .alias("avg_data_quality_score"),
    )


def new_silver(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver events whose id the gold table does not hold yet (replays excluded)."""
    return silver.filter(F.col("event_id").isNotNull()).join(gold.select("event_id"), "event_id", "left_anti")


# --------------------------------------------------------------------------- jobs


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_topic(spark, base_dir)


def upsert_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """gold_events after merging every valid strict message (no deduplication)."""
    merged = merge_gold(tables.gold_events(spark, base_dir), strict.strict_events(_raw(spark, base_dir)))
    return merged.select("event_id", *GOLD_COLUMNS)


def upsert_change_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_log(tables.gold_events(spark, base_dir), strict.strict_events(_raw(spark, base_dir)))


def silver_to_gold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """gold_events after loading all silver events (batch form of the silver -> gold stream)."""
    payload = tuple(c for c in strict.SILVER_PAYLOAD if c not in ("raw_text", "msg_key"))
    merged = merge_gold(tables.gold_events(spark, base_dir), strict.silver(_raw(spark, base_dir), payload))
    return merged.select("event_id", *GOLD_COLUMNS)


def hourly_summary_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = strict.silver(_raw(spark, base_dir), strict.ROLLUP_PAYLOAD)
    fresh = new_silver(loadable(silver), tables.gold_events(spark, base_dir))
    partials = rollups.hourly_summary_partials(fresh)
    return merge_summary(tables.summary_state(spark, base_dir), partials)


def gold_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = strict.silver(_raw(spark, base_dir), strict.ROLLUP_PAYLOAD).filter(
        F.col("event_id").isNotNull()).select(
        "event_id", F.col("data_quality_score").alias("silver_score"),
        F.col("business_context").alias("silver_context"), F.lit(True).alias("_in_s"))
    gold = tables.gold_events(spark, base_dir).select(
        "event_id", F.col("data_quality_score").alias("gold_score"),
        F.col("business_context").alias("gold_context"), F.lit(True).alias("_in_g"))
    j = gold.join(silver, "event_id", "full_outer")
    stale = ~F.col("gold_score").eqNullSafe(F.col("silver_score")) | \
        ~F.col("gold_context").eqNullSafe(F.col("silver_context"))
    status = (
        F.when(F.col("_in_g").isNull(), F.lit("missing_in_gold"))
        .when(F.col("_in_s").isNull(), F.lit("not_in_silver"))
        .when(stale, F.lit("stale"))
        .otherwise(F.lit("match"))
    )
    return j.select("event_id", status.alias("status"), "gold_score", "silver_score",
                    "gold_context", "silver_context")


# Column limits of the gold table.
REQUIRED_COLUMNS = ("event_id", "event_type", "company_id", "timestamp")
LENGTH_LIMITS = {
    "event_id": 255, "event_type": 255, "user_id": 255, "company_id": 255,
    "session_id": 255, "partition_key": 255, "business_context": 50, "ip_address": 45,
}


def constraint_violations() -> Column:
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]
    checks += [F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in LENGTH_LIMITS.items()]
    score = F.col("data_quality_score")
    checks.append(F.when(score.isNotNull() & score.cast("decimal(3,2)").isNull(), F.lit("data_quality_score")))
    return F.array_sort(arrays.present(*checks))


def conform(silver: DataFrame) -> DataFrame:
    v = silver.withColumn("violations", constraint_violations())
    return v.withColumn("conforms", F.size("violations") == 0)


def constraint_dead_letters(silver: DataFrame) -> DataFrame:
    """Silver rows that break the gold table's constraints, as dead letters with the broken columns."""
    bad = conform(silver).filter(~F.col("conforms"))
    return bad.select(
        "event_id", "kafka_partition", "kafka_offset", F.lit("constraint_violation").alias("error_type"),
        F.concat(F.lit("violates: "), F.array_join("violations", ", ")).alias("error_message"))


def conform_to_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    payload = ("event_type", "company_id", "user_id", "timestamp", "ip_address", "session_id",
               "data_quality_score", "business_context", "partition_key")
    return conform(strict.silver(_raw(spark, base_dir), payload)).select("event_id", "conforms", "violations")
