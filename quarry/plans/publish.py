"""Outputs of the pipelines: topic messages, archives, JSON-lines exports, keys.

Every function returns the rows to publish; the ``write_*`` helpers put them
in a folder (a stand-in for a topic or bucket) with Spark's file sinks.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.rules import strict_partition_key
from quarry.operators import enrich, validate
from quarry.operators.dedup import ARRIVAL, first_per_key
from quarry.plans import lenient, strict
from quarry.session import stored, work_dir
from quarry.sources import tables
from quarry.sources.files import names_in, opened

SILVER_TOPIC = "silver-events"
DEAD_LETTER_TOPIC = "dead-letter"


def merged_object_json(doc: Column, extra: dict[str, Column], ensure=()) -> Column:
    """JSON text of a document's object with ``extra`` fields set (NULLs written as null).

    Keys named in ``ensure`` that the object lacks are written as null.
    """
    base = F.try_variant_get(doc, J.ROOT, "map<string,variant>")
    if ensure:
        nulls = F.create_map(*[x for k in ensure for x in (F.lit(k), F.parse_json(F.lit("null")))])
        base = F.map_concat(F.map_filter(nulls, lambda k, v: ~F.array_contains(F.map_keys(base), k)), base)
    added = F.try_variant_get(
        F.parse_json(F.to_json(F.struct(*[c.alias(k) for k, c in extra.items()]), {"ignoreNullFields": "false"})),
        "$", "map<string,variant>",
    )
    names = F.array(*[F.lit(k) for k in extra])
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(names, k))
    return F.to_json(F.map_concat(kept, added))


def outgoing(raw: DataFrame) -> DataFrame:
    """The message that each raw message leads to, before deduplication, with its arrival and ``is_valid``.

    A valid event keeps all its fields and gains the enrichment fields; a
    rejected one becomes a dead letter.
    """
    r = enrich.enrich_strict(strict.routed(raw))
    silver = merged_object_json(F.col("doc"), {
        c: F.col(c) for c in ("kafka_partition", "kafka_offset", "processed_at", "data_quality_score", "partition_key",
                              "business_context")
    }, ensure=strict.EVENT_FIELDS)
    letter = validate.dead_letter_columns()
    dead = F.to_json(F.struct(*(c.alias(n) for n, c in letter.items())), {"ignoreNullFields": "false"})
    either = lambda a, b: F.when(F.col("is_valid"), a).otherwise(b)
    return r.select(*ARRIVAL, "is_valid", either(F.lit(SILVER_TOPIC), F.lit(DEAD_LETTER_TOPIC)).alias("topic"),
                    either(F.col("event_id"), letter["event_id"]).alias("key"), either(silver, dead).alias("value"))


def silver_messages(raw: DataFrame) -> DataFrame:
    """Silver events as JSON messages: the first valid message of each event id."""
    valid = outgoing(raw).filter(F.col("is_valid"))
    return first_per_key(valid, ["key"], ARRIVAL, ["topic", "value"]).select("topic", "key", "value")


def topic_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per silver event and per reject.

    The topic is read and decoded once: valid messages group by their event
    id, and each reject is a group of its own.
    """
    rows = outgoing(tables.raw_topic(spark, base_dir)).withColumn(
        "_reject", F.when(~F.col("is_valid"), F.struct("kafka_partition", "kafka_offset")))
    return first_per_key(rows, ["key", "_reject"], ARRIVAL, ["topic", "value"]).select("topic", "key", "value")


def write_topic(messages: DataFrame, path: str) -> None:
    """Write messages to a folder with a topic's columns, one sub-folder per topic."""
    messages.write.mode("append").partitionBy("topic").json(path)


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish messages to Kafka; each row names its own topic (needs the Kafka connector)."""
    (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def partition_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.raw_topic(spark, base_dir)
    v = strict.routed(raw).filter(F.col("is_valid"))
    strict_rows = v.select(
        F.lit("strict").alias("source"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("ref"),
        strict_partition_key(F.col("company_id_text"), F.col("event_type_text")).alias("partition_key"),
    )
    lv = lenient.validated(tables.archive_objects(spark, base_dir)).filter(F.col("is_valid"))
    lenient_rows = lv.select(F.lit("lenient").alias("source"), F.col("object_key").alias("ref"),
                             enrich.lenient_partition_key().alias("partition_key"))
    return strict_rows.unionByName(lenient_rows)


def enriched_archive(events: DataFrame, processing_date: dt.date, with_position: bool = False) -> DataFrame:
    """Last loaded version of each event under ``events/<yyyy/MM/dd>/<event_id>.json``.

    ``with_position`` adds ``load_position``, which tells the later of two versions.
    """
    cols = ("event_type", "company_id", "data_quality_score", "business_context", "partition_key",
            "pipeline_version")
    keyed = events.withColumn("event_id", F.coalesce(F.col("event_id"), F.lit("unknown")))
    last = first_per_key(keyed, ["event_id"], lenient.LOAD_ORDER, cols, last=True)
    day = processing_date.strftime("%Y/%m/%d")
    return last.select(
        F.concat(F.lit(f"events/{day}/"), F.col("event_id"), F.lit(".json")).alias("object_key"),
        "event_id", *cols, *([F.struct(*lenient.LOAD_ORDER).alias("load_position")] if with_position else []),
    )


def enriched_archive_job(spark: SparkSession, base_dir: str, processing_date: dt.date | None = None) -> DataFrame:
    """Default processing date: today (UTC)."""
    processing_date = processing_date or dt.datetime.now(dt.timezone.utc).date()
    return enriched_archive(lenient.enriched(tables.archive_objects(spark, base_dir)), processing_date)


def write_archive(rows: DataFrame, path: str, date_col: str) -> None:
    """Add archive rows under their dates, each load in a folder of its own.

    Earlier loads stay as they are; ``read_archive`` returns the last version of
    an event within a date, so writing the same rows again changes nothing.
    """
    load = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy(date_col, "load").parquet(path)


def jsonl_export(events: DataFrame) -> DataFrame:
    """One JSON line per lenient-enriched event: stored fields plus enrichment fields."""
    line = merged_object_json(F.col("doc"), {
        c: F.col(c) for c in ("pipeline_version", "data_quality_score", "business_context",
                              "partition_key", "processed_at")
    })
    return events.select("event_id", line.alias("line"))


def jsonl_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported lines, which are also written as files ``events-<shard>.jsonl``."""
    rows = stored(jsonl_export(lenient.enriched(tables.archive_objects(spark, base_dir))), "export_lines")
    write_jsonl(rows, work_dir(spark, "export"), "events", ".jsonl")
    return rows


def write_jsonl(lines: DataFrame, folder: str, prefix: str, suffix: str = "") -> list[str]:
    """Write JSON lines to the new ``folder``, in files named ``<prefix>-<shard>-of-<shards><suffix>``; returns the names."""
    spark = lines.sparkSession
    lines.select("line").write.text(folder)
    written = [name for name in names_in(spark, folder, folders=False) if name.startswith("part-")]
    names = [f"{prefix}-{shard:05d}-of-{len(written):05d}{suffix}" for shard in range(len(written))]
    for old, new in zip(written, names):
        fs, path = opened(spark, os.path.join(folder, old))
        fs.rename(path, opened(spark, os.path.join(folder, new))[1])
    return names


def read_archive(spark: SparkSession, path: str, date_col: str, since: dt.date | None = None,
                 id_col: str = "event_id") -> DataFrame:
    """The last version of each event and date that ``write_archive`` wrote; ``since`` leaves older dates unread."""
    rows = spark.read.schema(_archive_schema(spark, path)).parquet(path)
    if since is not None:
        rows = rows.filter(F.col(date_col) >= F.lit(since))
    columns = [c for c in rows.columns if c not in (date_col, id_col, "load")]
    last = rows.groupBy(date_col, id_col).agg(F.max_by(F.struct(*columns), "load").alias("_last"))
    return last.select(*(F.col(c) if c in (date_col, id_col) else F.col(f"_last.{c}") for c in rows.columns if c != "load"))


def _archive_schema(spark: SparkSession, path: str):
    """The files' schema, with the load's name as text (it would be read as a number where it can)."""
    from pyspark.sql import types as T

    found = spark.read.parquet(path).schema
    return T.StructType([T.StructField("load", T.StringType()) if f.name == "load" else f for f in found])


def retained(spark: SparkSession, path: str, date_col: str, as_of: dt.datetime,
             keep_for: dt.timedelta) -> DataFrame:
    """Rows of a date-partitioned output still inside its retention window at ``as_of``.

    Whole expired date partitions are skipped by partition pruning.  Files of
    earlier runs are left to the storage's own lifecycle rules; a run deletes
    what it stored itself (``DatedStore``).
    """
    return read_archive(spark, path, date_col, (as_of - keep_for).date())
