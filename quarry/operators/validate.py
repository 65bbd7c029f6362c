"""Decoding and validation of raw events.

All steps append columns and never drop rows, so one pass can tag every
message and the valid/reject split is two filters over the same plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import arrays
from quarry.functions import json as J
from quarry.functions.rules import (
    ALLOWED_EVENT_TYPES,
    LENIENT_REQUIRED_KEYS,
    STRICT_REQUIRED_KEYS,
)

MALFORMED = "malformed_json"
MISSING = "missing_fields"
BAD_TYPE = "invalid_event_type"


def processing_clock() -> Column:
    """Run clock in ms (one value per query, or per micro-batch in a stream)."""
    return F.unix_millis(F.current_timestamp())


def observe_decode(decoded: DataFrame, name: str | None = None, doc: str = "doc") -> DataFrame:
    """Count messages and decoded documents as observed metrics of the query.

    Besides reporting decode health at no extra pass, the metrics node keeps
    filters on decoded fields above the JSON parse: without it Catalyst pushes
    such predicates below the projection and copies the parse into every one.
    """
    name = name or f"decode_{uuid.uuid4().hex[:8]}"
    return decoded.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col(doc).isNotNull()).alias("decoded"),
    )


def decode_messages(raw: DataFrame, value: str = "value") -> DataFrame:
    """Append ``raw_text`` (UTF-8, invalid bytes replaced), ``doc``, ``is_decoded`` and ``clock_ms``."""
    raw_text, doc = J.decode_bytes(F.col(value))
    decoded = raw.withColumns({"raw_text": raw_text, "doc": doc, "clock_ms": processing_clock()})
    return observe_decode(decoded).withColumn("is_decoded", F.col("doc").isNotNull())


def missing_keys(keys=STRICT_REQUIRED_KEYS) -> Column:
    """Array of the ``keys`` absent from the document, in listed order (``extract`` columns)."""
    return arrays.present(*[F.when(~J.present(k), F.lit(k)) for k in keys])


def require_fields(decoded: DataFrame, keys=STRICT_REQUIRED_KEYS) -> DataFrame:
    """Append ``missing`` and ``has_required`` to decoded rows."""
    return J.extract(decoded, keys).withColumn("missing", missing_keys(keys)).withColumn(
        "has_required", F.size("missing") == 0
    )


def type_allowed() -> Column:
    """True exactly when ``event_type`` is a JSON string in the allowed list."""
    return F.coalesce(J.string_value("event_type").isin(*ALLOWED_EVENT_TYPES), F.lit(False))


def allow_event_types(decoded: DataFrame) -> DataFrame:
    d = J.extract(decoded, ["event_type"])
    return d.withColumns({"event_type": F.col("event_type_text"), "type_allowed": type_allowed()})


def strict_error() -> Column:
    """First failing strict check, or NULL: decode, required keys, allowed type."""
    return (
        F.when(~F.col("is_decoded"), F.lit(MALFORMED))
        .when(F.size(missing_keys()) > 0, F.lit(MISSING))
        .when(~type_allowed(), F.lit(BAD_TYPE))
    )


# Fields of a flat event that downstream steps read from the document.
EVENT_FIELDS = (
    "event_id", "event_type", "company_id", "user_id", "timestamp",
    "ip_address", "user_agent", "session_id", "metadata",
)


def route_events(raw: DataFrame, fields=EVENT_FIELDS, json_fields=("metadata",)) -> DataFrame:
    """Tag each raw-topic message with ``error_type``, ``is_valid``, ``event_id`` and ``processed_at``.

    Also appends the ``extract`` columns of ``fields`` so later steps read
    plain columns.  ``processed_at`` (ms) is set on valid rows only.
    """
    decoded = J.extract(decode_messages(raw), fields, json_names=json_fields)
    return (
        decoded.withColumn("error_type", strict_error())
        .withColumn("is_valid", F.col("error_type").isNull())
        .withColumn("event_id", F.col("event_id_text"))
        .withColumn("processed_at", F.when(F.col("is_valid"), F.col("clock_ms")))
    )


ERROR_MESSAGES = {
    MALFORMED: "value is not valid UTF-8 JSON holding one object",
    MISSING: "required keys absent: ",
    BAD_TYPE: "event_type is not an allowed type: ",
}


def dead_letter_columns() -> dict[str, Column]:
    """Columns of a dead letter, read from a routed message: raw payload, id, error type and a readable message."""
    message = (
        F.when(F.col("error_type") == MALFORMED, F.lit(ERROR_MESSAGES[MALFORMED]))
        .when(F.col("error_type") == MISSING,
              F.concat(F.lit(ERROR_MESSAGES[MISSING]), F.array_join(missing_keys(), ", ")))
        .otherwise(F.concat(F.lit(ERROR_MESSAGES[BAD_TYPE]),
                            F.coalesce(F.col("event_type_text"), F.lit("null"))))
    )
    return {
        "kafka_partition": F.col("kafka_partition"),
        "kafka_offset": F.col("kafka_offset"),
        "event_id": F.coalesce(J.string_value("event_id"), F.col("msg_key")),
        "raw_event": F.col("raw_text"),
        "error_type": F.col("error_type"),
        "error_message": message,
    }


def dead_letters(routed: DataFrame) -> DataFrame:
    """Rejected messages as dead letters."""
    return routed.filter(F.col("error_type").isNotNull()).select(*(c.alias(n) for n, c in dead_letter_columns().items()))


def lenient_error() -> Column:
    """Lenient checks: one strict JSON object, keys event_id and event_type, a string type."""
    return (
        F.when(F.col("doc").isNull(), F.lit(MALFORMED))
        .when(F.size(missing_keys(LENIENT_REQUIRED_KEYS)) > 0, F.lit(MISSING))
        .when(F.col("event_type_kind") != "string", F.lit(BAD_TYPE))
    )


def archive_event_keys(objects: DataFrame) -> Column:
    """Objects that hold archived raw events: ``raw-events/...json``."""
    return F.col("object_key").startswith("raw-events/") & F.col("object_key").endswith(".json")


LENIENT_FIELDS = ("event_id", "event_type", "company_id", "user_id", "timestamp")


def validate_lenient(objects: DataFrame, fields=LENIENT_FIELDS, json_fields=("metadata",)) -> DataFrame:
    """Archived raw events with ``doc``, ``extract`` columns, ``error_type``, ``is_valid`` and ``event_id``."""
    docs = objects.filter(archive_event_keys(objects)).withColumns(
        {"doc": J.strict_object(F.col("content")), "clock_ms": processing_clock()}
    )
    docs = J.extract(observe_decode(docs), fields, json_names=json_fields)
    return (
        docs.withColumn("error_type", lenient_error())
        .withColumn("is_valid", F.col("error_type").isNull())
        .withColumn("event_id", F.col("event_id_text"))
    )
