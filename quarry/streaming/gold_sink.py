"""The gold sink: silver messages from where their consumer group stopped, into the gold table and the stored summary.

The stream only lands the unread messages, one folder per micro-batch.  The
load then merges all of them in arrival order, so its result does not depend on
how they were split, and a restart or replay changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import rollups, validate
from quarry.operators.dedup import ARRIVAL, first_per_key
from quarry.plans import gold, reports, strict
from quarry.plans.publish import SILVER_TOPIC
from quarry.session import stored, work_dir
from quarry.sources import tables
from quarry.streaming.pipelines import run_topic_copy, topic_file_stream

GROUP = "gold-sink"
FIELDS = ("event_id", *gold.GOLD_COLUMNS)


def parse_silver(messages: DataFrame) -> DataFrame:
    """Silver messages as gold rows; ``loads`` tells those with an id, type, company and integer timestamp."""
    d = J.extract(validate.decode_messages(messages), FIELDS, json_names=("metadata",))
    row = {c: F.col(f"{c}_text") for c in FIELDS}
    row |= {c: J.string_value(c) for c in ("event_id", "event_type", "company_id")}
    row |= {c: J.integer_value(c) for c in ("timestamp", "processed_at")}
    row["metadata"] = F.coalesce("metadata_json", F.lit("{}"))
    row["data_quality_score"] = F.round(row["data_quality_score"].try_cast("decimal(38,20)"), 2).try_cast("decimal(3,2)")
    rows = d.select(*ARRIVAL, "msg_key", "raw_text", *(row[c].alias(c) for c in FIELDS))
    needed = [F.col(c).isNotNull() for c in gold.REQUIRED_COLUMNS]
    return rows.withColumn("loads", needed[0] & needed[1] & needed[2] & needed[3])


def load_silver(messages: DataFrame, gold_start: DataFrame, summary_start: DataFrame, out_dir: str) -> None:
    """Upsert the messages' events into the gold table and add the new ones to the stored hourly summary.

    Folders: ``gold``, ``hourly_summary``, ``dead_letters`` and, written last,
    ``commits`` with the offsets to go on from.
    """
    path = lambda name: os.path.join(out_dir, name)
    rows = stored(parse_silver(messages), "silver_messages", "loads")
    events = rows.filter("loads")
    gold.merge_gold(gold_start, events).drop("_action").write.parquet(path("gold"))
    first = first_per_key(events, ["event_id"], ARRIVAL, strict.ROLLUP_PAYLOAD)
    partials = rollups.hourly_summary_partials(gold.new_silver(first, gold_start))
    gold.merge_summary(summary_start, partials).write.parquet(path("hourly_summary"))
    rows.filter("not loads").select(
        "kafka_partition", "kafka_offset", F.coalesce("event_id", "msg_key").alias("event_id"), F.col("raw_text").alias("raw_event"),
        F.lit("not_loadable").alias("error_type")).write.parquet(path("dead_letters"))
    rows.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset")).select(
        F.lit(GROUP).alias("group_id"), F.lit(SILVER_TOPIC).alias("topic"), "kafka_partition", "committed_offset",
        F.current_timestamp().alias("committed_at")).write.parquet(path("commits"))


def gold_sink_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored hourly summary after the gold sink has taken every unread silver message."""
    out = work_dir(spark, "gold_sink")
    messages = tables.output_topics(spark, base_dir)
    stream = topic_file_stream(spark, tables.table_path(base_dir, "output_topics"), schema=messages.schema)
    unread = reports.unread(tables.output_offsets(spark, base_dir), GROUP, SILVER_TOPIC)
    landed = run_topic_copy(stream.filter((F.col("topic") == SILVER_TOPIC) & unread), out)
    load_silver(spark.read.parquet(landed), tables.gold_events(spark, base_dir), tables.summary_state(spark, base_dir), out)
    return spark.read.parquet(os.path.join(out, "hourly_summary"))
