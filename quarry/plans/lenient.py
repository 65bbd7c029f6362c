"""Lenient processing of the event archive into the business-events store.

Archived raw events (``raw-events/YYYY/MM/DD/<id>.json``) pass when they hold
one JSON object with keys ``event_id`` and ``event_type`` and a string type.
They are enriched with an identity score, a keyword context, a partition key
and the pipeline version, archived again under ``events/`` by processing date,
upserted into ``business_events`` and exported as JSON lines.  Rollups keep
per-company and per-type analytics of newly inserted rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.rules import context_by_keyword
from quarry.operators import enrich, rollups, upsert, validate
from quarry.operators.dedup import first_per_key
from quarry.sources import tables

LOAD_ORDER = ("last_modified", "object_key")

BUSINESS_COLUMNS = (
    "event_type", "company_id", "user_id", "timestamp", "business_context",
    "data_quality_score", "metadata",
)


def validated(objects: DataFrame) -> DataFrame:
    return validate.validate_lenient(objects)


def enriched(objects: DataFrame) -> DataFrame:
    """Passing archived events with lenient enrichment and flat business columns."""
    v = validated(objects).filter(F.col("is_valid"))
    e = enrich.enrich_lenient(v)
    return e.withColumns({
        "event_type": F.col("event_type_text"),
        "company_id": F.col("company_id_text"),
        "user_id": F.col("user_id_text"),
        "timestamp_int": J.integer_value("timestamp"),
        "metadata": F.coalesce(F.col("metadata_json"), F.lit("{}")),
    })


def loadable(events: DataFrame) -> DataFrame:
    """Rows the keyed store accepts: an id, a company and an integer timestamp."""
    return events.filter(
        F.col("event_id").isNotNull() & F.col("company_id").isNotNull() & F.col("timestamp_int").isNotNull()
    ).withColumn("timestamp", F.col("timestamp_int"))


def rejects(objects: DataFrame) -> DataFrame:
    """Archived objects the load refuses, with the reason: validation errors and store constraints."""
    v = validated(objects)
    invalid = v.filter(~F.col("is_valid")).select("object_key", "event_id", "error_type")
    e = enriched(objects)
    refused = e.filter(F.col("event_id").isNull() | F.col("company_id").isNull()
                       | F.col("timestamp_int").isNull()).select(
        "object_key", "event_id", F.lit("constraint_violation").alias("error_type"))
    return invalid.unionByName(refused).withColumn("error_message", F.when(
        F.col("error_type") == "constraint_violation",
        F.lit("event_id, company_id and an integer timestamp are required")).otherwise(F.col("error_type")))


def upsert_business(target: DataFrame, events: DataFrame, merge_time=None, order=LOAD_ORDER) -> DataFrame:
    """Merge enriched events (in load order) into ``business_events``.

    New ids take company, user and timestamp from their first row and the
    rest from their last; stored ids keep company, user, timestamp and
    ``created_at`` and take type, context, score and metadata from the last
    row, even when NULL.  ``updated_at`` becomes the merge time on changed rows.
    """
    merge_time = merge_time if merge_time is not None else F.current_timestamp()
    batch = upsert.collapse_batch(
        loadable(events), "event_id", order,
        first_cols=("company_id", "user_id", "timestamp"),
        last_cols=("event_type", "business_context", "data_quality_score", "metadata"),
    )
    cols = (*BUSINESS_COLUMNS, "created_at", "updated_at")
    return upsert.merge(
        target, batch, "event_id", cols,
        update_cols=("event_type", "business_context", "data_quality_score", "metadata"),
        insert_defaults={"created_at": merge_time, "updated_at": merge_time},
        update_values={"updated_at": merge_time},
    )


def first_inserted(target: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose id the store lacks, each from its first loaded object (with its load position)."""
    batch = first_per_key(loadable(events), ["event_id"], LOAD_ORDER, BUSINESS_COLUMNS)
    return batch.join(target.select("event_id"), "event_id", "left_anti")


def inserted_rows(target: DataFrame, events: DataFrame) -> DataFrame:
    """Rows as first inserted: every stored row, then new ids from the archive load."""
    stored = target.select("event_id", *BUSINESS_COLUMNS, "created_at")
    new = first_inserted(target, events).withColumn("created_at", F.current_timestamp())
    return stored.unionByName(new.select("event_id", *BUSINESS_COLUMNS, "created_at"))


# Reference SQL (DuckDB dialect) for the stored-table rollups; tests compare the jobs with it.

COMPANY_ANALYTICS_SQL = """
SELECT company_id, count(*) AS total_events, max("timestamp") AS last_event_timestamp,
       CAST(CASE WHEN count(data_quality_score) > 0 THEN
         ((2 * sum(CAST(data_quality_score * 100 AS BIGINT)) + count(data_quality_score))
          // (2 * count(data_quality_score))) / 100 END AS DECIMAL(3, 2)) AS avg_data_quality
FROM business_events
GROUP BY company_id
"""

COMPANY_CONTEXT_COUNTS_SQL = """
WITH pairs AS (
  SELECT company_id, business_context, count(*) AS n FROM business_events GROUP BY ALL
)
SELECT company_id,
       coalesce(map_from_entries(list({'k': business_context, 'v': n})
                                 FILTER (WHERE business_context IS NOT NULL)),
                MAP {}) AS business_contexts
FROM pairs GROUP BY company_id
"""

EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS total_count,
       count(DISTINCT company_id) AS unique_companies,
       CAST(CASE WHEN count(data_quality_score) > 0 THEN
         ((2 * sum(CAST(data_quality_score * 100 AS BIGINT)) + count(data_quality_score))
          // (2 * count(data_quality_score))) / 100 END AS DECIMAL(3, 2)) AS avg_quality_score,
       make_timestamp((arg_max("timestamp", (created_at, event_id)) // 1000) * 1000000) AS last_occurrence
FROM business_events
GROUP BY event_type
"""


# --------------------------------------------------------------------------- jobs


def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.archive_objects(spark, base_dir)


def validate_lenient_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archived raw event with its lenient error type, if any."""
    return validated(_objects(spark, base_dir)).select("object_key", "event_id", "is_valid", "error_type")


def score_identity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated(_objects(spark, base_dir)).filter(F.col("is_valid"))
    return v.select("object_key", enrich.score_identity().alias("data_quality_score"))


def context_by_keyword_job(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated(_objects(spark, base_dir)).filter(F.col("is_valid"))
    return v.select("object_key", context_by_keyword(F.col("event_type_text")).alias("business_context"))


def enrich_lenient_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(_objects(spark, base_dir)).select(
        "object_key", "event_id", "event_type", "pipeline_version", "data_quality_score",
        "business_context", "partition_key", "processed_at",
    )


def lenient_archive_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``business_events`` after loading the archived raw events."""
    target = tables.business_events(spark, base_dir)
    merged = upsert_business(target, enriched(_objects(spark, base_dir)))
    return merged.select("event_id", *BUSINESS_COLUMNS)


def upsert_business_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    target = tables.business_events(spark, base_dir)
    merged = upsert_business(target, enriched(_objects(spark, base_dir)))
    return merged.select("event_id", *BUSINESS_COLUMNS, "created_at", "updated_at")


def insert_if_absent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    target = tables.business_events(spark, base_dir)
    new = first_inserted(target, enriched(_objects(spark, base_dir)))
    return target.select("event_id", *BUSINESS_COLUMNS).unionByName(new.select("event_id", *BUSINESS_COLUMNS))


def incremental_rollups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company analytics over rows as first inserted (later updates ignored)."""
    rows = inserted_rows(tables.business_events(spark, base_dir), enriched(_objects(spark, base_dir)))
    return rollups.finish_company(rollups.company_partials(rows))


def incremental_type_rollups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type summary over rows as first inserted; last occurrence by insertion order.

    Insertion order: stored rows by ``created_at`` then ``event_id``, then new
    rows in load order.
    """
    target = tables.business_events(spark, base_dir)
    new = first_inserted(target, enriched(_objects(spark, base_dir)))
    stored = target.select(
        "event_id", *BUSINESS_COLUMNS, F.lit(0).alias("_phase"), "created_at",
        F.lit(None).cast("timestamp").alias("last_modified"), F.lit(None).cast("string").alias("object_key"),
    )
    new = new.select(
        "event_id", *BUSINESS_COLUMNS, F.lit(1).alias("_phase"),
        F.lit(None).cast("timestamp").alias("created_at"), "last_modified", "object_key",
    )
    return rollups.event_type_summary(
        stored.unionByName(new),
        order_cols=("_phase", "created_at", "last_modified", "object_key", "event_id"),
    )


def company_analytics_refreshed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-company analytics over ``business_events`` as it stands after the archive load.

    Unlike the insert-only rollups, updates of stored ids count with their
    new values: the refreshed view of the same figures.
    """
    merged = upsert_business(tables.business_events(spark, base_dir), enriched(_objects(spark, base_dir)))
    return rollups.finish_company(rollups.company_partials(merged))


def company_analytics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.company_analytics(tables.business_events(spark, base_dir))


def company_context_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.company_context_counts(tables.business_events(spark, base_dir))


def event_type_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.event_type_summary(tables.business_events(spark, base_dir))
