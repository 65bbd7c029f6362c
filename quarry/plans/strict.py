"""Strict bronze -> silver processing of the raw event topic, as batch jobs.

Pipeline: decode -> required keys -> allowed type (first failure wins) ->
first-seen deduplication by event id in arrival order -> completeness score,
partition key and prefix context.  Rejects become dead letters; rejected
messages never use up an event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import enrich, rollups, validate
from quarry.operators.dedup import ARRIVAL, first_per_key
from quarry.sources import tables

EVENT_FIELDS = validate.EVENT_FIELDS
ENRICHED_FIELDS = ("processed_at", "data_quality_score", "business_context", "partition_key")

SILVER_COLUMNS = (
    "event_id", "event_type", "company_id", "user_id", "timestamp", "kafka_partition",
    "kafka_offset", "processed_at", "data_quality_score", "business_context", "partition_key",
)


def flatten(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid routed messages -> one flat, enriched row per message, with the columns ``carry``.

    Fields are text (strings unquoted, other JSON as text, null/absent NULL);
    ``timestamp`` is integer ms (integer text converted, else NULL);
    ``metadata`` is JSON text, '{}' when absent and 'null' when JSON null.
    """
    enriched = enrich.enrich_strict(valid)
    fields = {name: F.col(f"{name}_text") for name in EVENT_FIELDS}
    fields["timestamp"] = J.integer_or_numeric_text("timestamp")
    fields["metadata"] = F.coalesce(F.col("metadata_json"), F.lit("{}"))
    return enriched.select(
        *ARRIVAL, "msg_key", "value", "raw_text",
        *[fields[n].alias(n) for n in EVENT_FIELDS],
        *ENRICHED_FIELDS, *carry,
    )


def routed(raw: DataFrame) -> DataFrame:
    return validate.route_events(raw)


def strict_events(raw: DataFrame) -> DataFrame:
    """All valid messages, flattened and enriched, not deduplicated."""
    return flatten(routed(raw).filter(F.col("is_valid")))


def dedup_first_seen(events: DataFrame, payload=None) -> DataFrame:
    """First message per event id by arrival; all null ids form one key."""
    payload = list(payload if payload is not None else [])
    return first_per_key(events, ["event_id"], ARRIVAL, payload)


SILVER_PAYLOAD = (
    "msg_key", "raw_text", *[c for c in EVENT_FIELDS if c != "event_id"], *ENRICHED_FIELDS,
)


# Silver columns the rollups need; carrying only these keeps the raw payload out
# of the deduplication shuffle.
ROLLUP_PAYLOAD = ("event_type", "company_id", "timestamp", "data_quality_score", "business_context")


def silver(raw: DataFrame, payload=SILVER_PAYLOAD) -> DataFrame:
    """Silver events: the first valid message per event id, enriched.

    ``payload`` names the columns carried through deduplication (the arrival
    position is always kept); pass a narrower one when the whole event is not
    needed.
    """
    return dedup_first_seen(strict_events(raw), payload)


# --------------------------------------------------------------------------- jobs


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_topic(spark, base_dir)


def decode_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode each raw-topic value as UTF-8 JSON, marking failures; keys sorted."""
    d = validate.decode_messages(_raw(spark, base_dir))
    return d.select(
        "kafka_partition", "kafka_offset", "is_decoded", "raw_text",
        F.when(F.col("is_decoded"), J.object_keys(F.col("doc"))).alias("keys"),
    )


def require_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages with the required keys they lack."""
    d = validate.require_fields(validate.decode_messages(_raw(spark, base_dir)))
    return d.filter(F.col("is_decoded")).select("kafka_partition", "kafka_offset", "has_required", "missing")


def allow_event_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages with an event_type key, flagged by the allowed-type list."""
    d = validate.allow_event_types(validate.decode_messages(_raw(spark, base_dir)))
    d = d.filter(F.col("is_decoded") & J.present("event_type"))
    return d.select("kafka_partition", "kafka_offset", "event_type", "type_allowed")


def route_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its first failing check (or none) and processing time."""
    return routed(_raw(spark, base_dir)).select(
        "kafka_partition", "kafka_offset", "event_id", "is_valid", "error_type", "processed_at"
    )


def dead_letter_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected message with payload, id, error type and message."""
    return validate.dead_letters(routed(_raw(spark, base_dir)))


def dedup_first_seen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of the first valid message of each event id."""
    ev = routed(_raw(spark, base_dir)).filter(F.col("is_valid")).select(*ARRIVAL, "event_id")
    return dedup_first_seen(ev).select("event_id", "kafka_partition", "kafka_offset")


def enrich_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages (not deduplicated) with score, partition key and context."""
    return strict_events(_raw(spark, base_dir)).select(
        "kafka_partition", "kafka_offset", "event_id", "event_type", "company_id",
        "data_quality_score", "partition_key", "business_context",
    )


def score_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    v = routed(_raw(spark, base_dir)).filter(F.col("is_valid"))
    return v.select("kafka_partition", "kafka_offset",
                    enrich.score_completeness().alias("data_quality_score"))


def context_by_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from quarry.functions.rules import context_by_prefix

    v = routed(_raw(spark, base_dir)).filter(F.col("is_valid"))
    etype = F.col("event_type_text")
    return v.select("kafka_partition", "kafka_offset", context_by_prefix(etype).alias("business_context"))


def silver_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver events of the raw topic (the batch form of the bronze -> silver stream)."""
    payload = [c for c in SILVER_COLUMNS if c not in ("event_id", *ARRIVAL)]
    return silver(_raw(spark, base_dir), payload).select(*SILVER_COLUMNS)


def company_type_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.company_type_activity(silver(_raw(spark, base_dir), ROLLUP_PAYLOAD))


def hourly_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_summary(silver(_raw(spark, base_dir), ROLLUP_PAYLOAD))


def hourly_summary_by_arrival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_summary(silver(_raw(spark, base_dir), ROLLUP_PAYLOAD), by_arrival=True)
