"""Second passes over what earlier runs wrote: silver from its topic, dead letters, and the archive's small objects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import validate
from quarry.operators.dedup import ARRIVAL
from quarry.plans import publish, strict
from quarry.session import stored, work_dir
from quarry.sources import tables

# --------------------------------------------------------------------------- silver from its topic

REPLAYED_COLUMNS = (*strict.EVENT_FIELDS, "extra_fields", "kafka_partition", "kafka_offset", *strict.ENRICHED_FIELDS)


def silver_from_messages(messages: DataFrame) -> DataFrame:
    """The silver table from silver messages alone; fields without a column of their own stay in ``extra_fields``."""
    d = validate.observe_decode(messages.select(J.strict_object(F.col("value")).alias("doc")))
    fields = [c for c in REPLAYED_COLUMNS if c != "extra_fields"]
    d = J.extract(d, fields, json_names=("metadata",))
    text = {c: F.col(f"{c}_text") for c in fields}
    text["timestamp"] = J.integer_or_numeric_text("timestamp")
    text["metadata"] = F.when(F.col("metadata_kind") != "null", F.col("metadata_json"))
    for name, kind in (("kafka_partition", "int"), ("kafka_offset", "bigint"), ("processed_at", "bigint"),
                       ("data_quality_score", "decimal(3,2)")):
        text[name] = text[name].cast(kind)
    names = F.array(*map(F.lit, REPLAYED_COLUMNS))
    every = F.try_variant_get("doc", J.ROOT, "map<string,variant>")
    text["extra_fields"] = F.to_json(F.map_filter(every, lambda k, v: ~F.array_contains(names, k)))
    return d.select(*(text[c].alias(c) for c in REPLAYED_COLUMNS))


def silver_topic_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver events published to their topic and rebuilt from its messages."""
    path = work_dir(spark, "silver_topic")
    publish.write_topic(publish.silver_messages(tables.raw_topic(spark, base_dir)), path)
    return silver_from_messages(spark.read.schema("topic string, key string, value string").json(path))


# --------------------------------------------------------------------------- dead letters


def redrive(letters: DataFrame, gold: DataFrame, out_dir: str) -> DataFrame:
    """Check dead letters again; events that pass and are new go to the silver topic.

    Returns every letter with its present ``error_type`` and ``outcome``, as
    written to ``letters`` in ``out_dir`` with the time of processing.
    """
    spark = letters.sparkSession
    held = validate.observe_decode(letters.withColumn("doc", J.decode_bytes(F.col("value"))[1]))
    held = J.extract(held, ("raw_event",)).select(*ARRIVAL, "msg_key", J.string_value("raw_event").cast("binary").alias("value"))
    checked = stored(validate.route_events(held).select(*ARRIVAL, "msg_key", "value", "event_id", "error_type"), "letters")
    # The first valid letter of each new id: found by position, so that letters without an id need no group of their own.
    first = checked.filter(F.col("error_type").isNull()).groupBy("event_id").agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    first = first.join(gold.select("event_id"), "event_id", "left_anti").select(
        "_first.kafka_partition", "_first.kafka_offset", F.lit(True).alias("_new"))
    outcome = (F.when(F.col("error_type").isNotNull(), "rejected").when(F.col("_new"), "recovered").otherwise("duplicate"))
    path = os.path.join(out_dir, "letters")
    checked.join(first, ["kafka_partition", "kafka_offset"], "left").select(
        *checked.columns, outcome.alias("outcome"), F.current_timestamp().alias("redriven_at")
    ).write.partitionBy("outcome").parquet(path)
    done = spark.read.schema(checked.schema.add("outcome", "string").add("redriven_at", "timestamp")).parquet(path)
    recovered = done.filter(F.col("outcome") == "recovered").select(*ARRIVAL, "msg_key", "value")
    publish.write_topic(publish.outgoing(recovered).select("topic", "key", "value"), os.path.join(out_dir, "topic"))
    return done


def dead_letter_redrive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present error and outcome of every stored dead letter."""
    letters = tables.output_topics(spark, base_dir).filter(F.col("topic") == publish.DEAD_LETTER_TOPIC)
    done = redrive(letters, tables.gold_events(spark, base_dir), work_dir(spark, "redrive"))
    return done.select("kafka_partition", "kafka_offset", "event_id", "error_type", "outcome")


# --------------------------------------------------------------------------- archive


def compact_archive(objects: DataFrame, path: str) -> DataFrame:
    """One table of all archived events by ingest date, each event once, in few large files.

    An event's last object (by time, key and bucket) counts.  Objects that hold
    no event with an id are kept under ``state=quarantined`` with their key.
    """
    d = objects.filter(validate.archive_event_keys(objects)).select(
        "last_modified", "object_key", "bucket", "content", J.strict_object(F.col("content")).alias("doc"))
    d = J.extract(validate.observe_decode(d), ("event_id", "event_type", "company_id", "user_id", "timestamp"))
    day = F.regexp_replace(F.regexp_extract("object_key", r"^raw-events/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1), "/", "-")
    event_id = J.string_value("event_id")
    readable = F.coalesce(event_id != "", F.lit(False))
    place = F.struct("bucket", "object_key")
    d = d.select(
        F.when(readable, event_id).alias("event_id"), F.when(~readable, place).alias("_unreadable"),
        F.struct("last_modified", "object_key", "bucket", day.try_cast("date").alias("ingest_date"),
                 F.col("event_type_text").alias("event_type"), F.col("company_id_text").alias("company_id"),
                 F.col("user_id_text").alias("user_id"), J.integer_value("timestamp").alias("timestamp"),
                 F.col("content").alias("event")).alias("_object"))
    last = d.groupBy("event_id", "_unreadable").agg(F.max("_object").alias("_last"), F.count(F.lit(1)).alias("copies"))
    table = last.select(
        "event_id", *(f"_last.{c}" for c in ("event_type", "company_id", "user_id", "timestamp", "event")), "copies",
        "_last.bucket", "_last.object_key", F.when(F.col("_unreadable").isNull(), "events").otherwise("quarantined").alias("state"),
        "_last.ingest_date")
    # Rebalancing gathers a date's rows into few files and still splits a date that holds much of the archive.
    table.hint("rebalance", "state", "ingest_date").write.partitionBy("state", "ingest_date").parquet(path)
    return objects.sparkSession.read.schema(table.schema).parquet(path)


def archive_compaction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted event table of the archive."""
    table = compact_archive(tables.archive_objects(spark, base_dir), work_dir(spark, "archive_table"))
    return table.filter(F.col("state") == "events").select(
        "event_id", "ingest_date", "event_type", "company_id", "user_id", "timestamp", "event", "copies")
