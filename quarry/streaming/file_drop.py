"""Event files dropped into a folder, one JSON event per line, loaded into ``business_events``, each file once.

An event's place is its file's name and its line, so which columns an id keeps
does not depend on the order in which files arrive or on how the stream splits
them.  Bad lines are kept aside with their file and line number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import enrich, validate
from quarry.plans import lenient
from quarry.sources.text_lines import numbered, text_stream
from quarry.streaming.incremental import write_batch
from quarry.streaming.keyed_store import KeyedStore
from quarry.streaming.lenient_archive import merge_positioned, positioned

AFTER_NAME = "\x01"  # sorts before anything that a longer name may go on with


def checked_lines(lines: DataFrame) -> DataFrame:
    """Numbered lines as enriched events with ``status``: ``malformed``, ``rejected`` or ``loads``.

    A line is malformed unless it is one strict JSON object.  It is rejected
    without a string type, an id, a company or an integer timestamp.
    """
    d = J.extract(validate.decode_messages(lines.withColumn("value", F.col("raw_line").cast("binary"))),
                  validate.LENIENT_FIELDS, json_names=("metadata",))
    d = d.withColumns({"event_id": F.col("event_id_text"), "timestamp_int": J.integer_value("timestamp")})
    needed = J.string_value("event_type").isNotNull() & F.col("event_id").isNotNull() & F.col("company_id_text").isNotNull()
    status = F.when(~F.col("is_decoded"), "malformed").when(needed & F.col("timestamp_int").isNotNull(), "loads").otherwise("rejected")
    e = enrich.enrich_lenient(d.withColumn("status", status))
    return e.withColumns({
        "event_type": F.col("event_type_text"), "company_id": F.col("company_id_text"), "user_id": F.col("user_id_text"),
        "metadata": F.coalesce("metadata_json", F.lit("{}")),
        "last_modified": F.timestamp_seconds(F.lit(0)),
        "object_key": F.format_string(f"%s{AFTER_NAME}%015d", "file_name", "line_no"),
    }).drop("doc", "value")


def run(spark: SparkSession, folder: str, out_dir: str, start: DataFrame, files_per_trigger: int | None = None) -> None:
    """Load the files in ``folder`` that have not been loaded yet.

    Folders in ``out_dir``: ``lines`` (what became of each line), ``quarantine``
    (bad lines with file and number), ``business_events`` and ``_checkpoints``.
    ``start`` is ``business_events`` before the first file.
    """
    def process(lines: DataFrame, batch_id: int) -> None:
        rows = checked_lines(numbered(lines)).persist()
        write_batch(rows.select("file_name", "line_no", "status", "event_id"), os.path.join(out_dir, "lines"), batch_id)
        write_batch(rows.where("status != 'loads'").select("file_name", "line_no", "status", "raw_line"),
                    os.path.join(out_dir, "quarantine"), batch_id)
        events = rows.where("status = 'loads'")
        store = KeyedStore(rows.sparkSession, os.path.join(out_dir, "business_events"))
        store.start(positioned(start), batch_id)
        store.append(merge_positioned(store.lookup(events, batch_id), events, F.current_timestamp()), batch_id)
        rows.unpersist()

    query = (text_stream(spark, folder, files_per_trigger).writeStream
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "file_drop"))
             .foreachBatch(process).trigger(availableNow=True).start())
    query.awaitTermination()


def file_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each file held and did: its lines, those turned away, and the ids it was the first to store or updated."""
    lines = spark.read.parquet(os.path.join(out_dir, "lines"))
    count = lambda status: F.count_if(F.col("status") == status)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), count("malformed").alias("malformed"),
                                              count("rejected").alias("rejected"))
    ids = lines.where("status = 'loads'").select("file_name", "event_id").distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("ids"))
    stored = KeyedStore(spark, os.path.join(out_dir, "business_events")).table()
    first_file = F.substring_index("_first_pos.object_key", AFTER_NAME, 1)
    inserted = stored.where("_first_pos is not null").groupBy(first_file.alias("file_name")).agg(F.count(F.lit(1)).alias("new"))
    new, every = F.coalesce("new", F.lit(0)), F.coalesce("ids", F.lit(0))
    return per_file.join(ids, "file_name", "left").join(inserted, "file_name", "left").select(
        "file_name", "lines", "malformed", "rejected", new.alias("inserted"), (every - new).alias("updated"))


def business_events_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``business_events`` with all that the files changed."""
    rows = KeyedStore(spark, os.path.join(out_dir, "business_events")).table()
    return rows.select("event_id", *lenient.BUSINESS_COLUMNS)
