"""Whole runs over landed requests: publish, archive and answer them, and load their events into the gold table.

A run can be repeated.  Event ids are minted from the request and element, each
output takes only rows whose key it lacks, and the gold table is merged by id,
so the second run over the same requests adds nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import rollups, validate
from quarry.plans import gold, ingest, strict
from quarry.session import stored, work_dir
from quarry.sources import tables

ORIGIN = ("request_id", "element_index", "ingested_at")


def requested_events(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collected and flat events of the requests, each with its origin; collected ones are written once for all outputs."""
    collected = ingest.normalized_envelopes(requests).select("event_id", "ingested_at", *ingest.ENVELOPE_COLUMNS)
    flat = ingest.events_ingest_rows(requests).filter(F.col("error_type").isNull())
    return stored(collected, "collected"), flat.withColumn("element_index", F.lit(0))


def topic_messages(collected: DataFrame, flat: DataFrame) -> DataFrame:
    """All events as raw-topic messages, with their origin as headers."""
    return ingest.collected_topic_messages(collected, ORIGIN).unionByName(ingest.flat_topic_messages(flat, ORIGIN))


def add_missing(rows: DataFrame, path: str, key: str, *partitions: str) -> None:
    """Append the rows whose ``key`` the folder does not hold yet."""
    try:
        there = rows.sparkSession.read.schema(T.StructType([rows.schema[key]])).parquet(path)
        rows = rows.join(there, key, "left_anti").select(rows.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


# --------------------------------------------------------------------------- publish, archive, answer


def run_ingest(requests: DataFrame, out_dir: str) -> None:
    """Publish every event, archive the collected ones and answer every request.

    Folders: ``topic`` (raw-topic messages), ``archive`` (objects by ingest
    date) and ``answers``.  Answers are written last: a request without one was
    not finished, and the next run completes it.
    """
    collected, flat = requested_events(requests)
    add_missing(topic_messages(collected, flat), os.path.join(out_dir, "topic"), "key")
    add_missing(ingest.raw_archive_rows(collected, ("request_id",)), os.path.join(out_dir, "archive"), "event_id", "ingest_date")
    add_missing(ingest.answers(requests), os.path.join(out_dir, "answers"), "request_id")


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per answered request: its status, and its events as answered, published and archived."""
    def events(output: str, name: str) -> DataFrame:
        rows = spark.read.schema("request_id bigint").parquet(os.path.join(out_dir, output))
        return rows.groupBy("request_id").agg(F.count(F.lit(1)).alias(name))

    answers = spark.read.parquet(os.path.join(out_dir, "answers"))
    rejected = F.col("error_type").isNotNull()
    total = F.when(rejected | F.col("receipts").isNull(), 0).otherwise(F.size("receipts"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return answers.join(events("topic", "published"), "request_id", "left").join(
        events("archive", "archived"), "request_id", "left").select(
        "request_id", F.when(rejected, "rejected").otherwise("accepted").alias("status"),
        total.cast("bigint").alias("total_processed"), count("published"), count("archived"))


def ingest_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and event counts of every landed request, read back from the run's outputs."""
    out = work_dir(spark, "ingest_run")
    run_ingest(tables.landed_requests(spark, base_dir), out)
    return ingest_report(spark, out)


# --------------------------------------------------------------------------- requests to gold


def run_requests_to_gold(requests: DataFrame, gold_start: DataFrame, summary_start: DataFrame, out_dir: str) -> None:
    """Carry the requests' events through validation and enrichment into the gold table and the hourly summary.

    Folders: ``topic`` (the run's raw topic), ``events`` (silver events and dead
    letters, by ``state``), ``gold`` and ``hourly_summary`` (the tables after the
    run).
    """
    spark = requests.sparkSession
    path = lambda name: os.path.join(out_dir, name)
    # Each request is a partition of the run's topic, with its elements as offsets.
    topic_messages(*requested_events(requests)).select(
        "topic", F.col("request_id").alias("kafka_partition"), F.col("element_index").cast("bigint").alias("kafka_offset"),
        F.col("ingested_at").alias("kafka_ts"), F.col("key").alias("msg_key"), "value").write.parquet(path("topic"))
    checked = strict.flatten(validate.route_events(spark.read.parquet(path("topic"))), ("error_type",)).drop("value")
    broken = F.when(~F.col("conforms"), F.lit("constraint_violation"))
    checked = gold.conform(checked).withColumn("error_type", F.coalesce("error_type", broken)).withColumn(
        "state", F.when(F.col("error_type").isNull(), "silver").otherwise("dead_letter"))
    checked.write.partitionBy("state").parquet(path("events"))
    silver = spark.read.schema(checked.schema).parquet(path("events")).filter(F.col("state") == "silver")
    gold.merge_gold(gold_start, silver).drop("_action").write.parquet(path("gold"))
    partials = rollups.hourly_summary_partials(gold.new_silver(silver, gold_start))
    gold.merge_summary(summary_start, partials).write.parquet(path("hourly_summary"))


def request_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where each event of a run ended: in the gold table with its stored values, or among the dead letters."""
    events = spark.read.parquet(os.path.join(out_dir, "events"))
    kept = spark.read.parquet(os.path.join(out_dir, "gold")).select(
        "event_id", "data_quality_score", "business_context", F.lit(True).alias("_stored"))
    found = events.select("kafka_partition", "kafka_offset", "event_id", "event_type", "error_type").join(kept, "event_id", "left")
    return found.select(
        F.col("kafka_partition").alias("request_id"), F.col("kafka_offset").cast("int").alias("element_index"),
        "event_id", "event_type", F.when(F.col("_stored"), "gold").otherwise("dead_letter").alias("outcome"),
        "error_type", "data_quality_score", "business_context")


def request_to_gold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every event of the landed requests."""
    out = work_dir(spark, "request_to_gold")
    run_requests_to_gold(tables.landed_requests(spark, base_dir), tables.gold_events(spark, base_dir),
                         tables.summary_state(spark, base_dir), out)
    return request_outcomes(spark, out)
