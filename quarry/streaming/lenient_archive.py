"""The lenient archive load as a stream of archived objects.

Each micro-batch validates and enriches its objects, writes the enriched
archive, JSON lines and the rows of ``business_events`` that it changes.  The
merge keeps each row's load positions (first and last object by
last_modified, then object_key), so an object that arrives late but loads
earlier still decides the insert-only columns, and one that loads later still
decides the updatable ones: the final table equals the batch load for any
micro-batch split, restart or replay.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import lenient, publish
from quarry.streaming import incremental as inc
from quarry.streaming.keyed_store import KeyedStore

INSERT_ONLY = ("company_id", "user_id", "timestamp")
UPDATABLE = ("event_type", "business_context", "data_quality_score", "metadata")


def load_position():
    """Load position of an archived object: last_modified, then object_key."""
    return F.struct(F.col("last_modified"), F.col("object_key"))


def merge_positioned(current: DataFrame, events: DataFrame, now) -> DataFrame:
    """Merge loadable enriched events into a positioned ``business_events`` version."""
    rows = lenient.loadable(events).withColumn("_pos", load_position())
    first = F.min(F.struct(F.col("_pos"), *[F.col(c) for c in INSERT_ONLY])).alias("_f")
    last = F.max(F.struct(F.col("_pos"), *[F.col(c) for c in UPDATABLE])).alias("_l")
    b = rows.groupBy("event_id").agg(first, last).withColumn("_in_b", F.lit(True))
    t = current.withColumn("_in_t", F.lit(True))
    j = t.join(b, "event_id", "full_outer")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    take_first = in_b & (~in_t | (F.col("_first_pos").isNotNull() & (F.col("_f._pos") < F.col("_first_pos"))))
    take_last = in_b & (~in_t | F.col("_last_pos").isNull() | (F.col("_l._pos") > F.col("_last_pos")))
    cols = [F.col("event_id")]
    for c in INSERT_ONLY:
        cols.append(F.when(take_first, F.col(f"_f.{c}")).otherwise(F.col(c)).alias(c))
    for c in UPDATABLE:
        cols.append(F.when(take_last, F.col(f"_l.{c}")).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(in_t, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(take_last, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(take_first, F.col("_f._pos")).otherwise(F.col("_first_pos")).alias("_first_pos"),
        F.when(take_last, F.col("_l._pos")).otherwise(F.col("_last_pos")).alias("_last_pos"),
    ]
    return j.select(*cols)


def positioned(stored: DataFrame) -> DataFrame:
    """A stored ``business_events`` table with empty load positions (rows loaded before the stream)."""
    pos = "struct<last_modified:timestamp,object_key:string>"
    return stored.select("event_id", *INSERT_ONLY, *UPDATABLE, "created_at", "updated_at",
                         F.lit(None).cast(pos).alias("_first_pos"), F.lit(None).cast(pos).alias("_last_pos"))


def archive_events(spark: SparkSession, out_dir: str, events: DataFrame, day: dt.date, batch_id: int) -> None:
    """Add a micro-batch's events to the enriched archive.

    Of an event's versions within a day the one that loads last stays, in whichever micro-batch it comes.
    """
    store = KeyedStore(spark, os.path.join(out_dir, "enriched_archive"), key="object_key")
    rows = publish.enriched_archive(events, day, with_position=True)
    held = store.lookup(rows, batch_id)
    if held is not None:
        values = [c for c in rows.columns if c != "object_key"]
        last = held.unionByName(rows).groupBy("object_key").agg(F.max_by(F.struct(*values), "load_position").alias("last"))
        rows = last.select("object_key", "last.*")
    store.append(rows, batch_id)


def archive_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched archive that the stream wrote, one row for each object key."""
    return KeyedStore(spark, os.path.join(out_dir, "enriched_archive"), key="object_key").table().drop("load_position")


def _batch(out_dir: str, stored: DataFrame):
    def process(objects: DataFrame, batch_id: int) -> None:
        spark = objects.sparkSession
        events = lenient.enriched(objects).persist()
        day = dt.datetime.now(dt.timezone.utc).date()
        archive_events(spark, out_dir, events, day, batch_id)
        inc.write_batch(publish.jsonl_export(events), os.path.join(out_dir, "jsonl"), batch_id)
        inc.write_batch(lenient.rejects(objects), os.path.join(out_dir, "rejects"), batch_id)
        store = KeyedStore(spark, os.path.join(out_dir, "business_events"))
        store.start(positioned(stored), batch_id)
        store.append(merge_positioned(store.lookup(events, batch_id), events, F.current_timestamp()), batch_id)
        events.unpersist()

    return process


def run(objects_stream: DataFrame, out_dir: str, stored: DataFrame) -> None:
    """Load archived objects as they arrive until the available ones are consumed."""
    q = (objects_stream.writeStream.outputMode("append")
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "lenient_archive"))
         .foreachBatch(_batch(out_dir, stored)).trigger(availableNow=True).start())
    q.awaitTermination()


def business_events_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``business_events`` with all that the stream changed."""
    return KeyedStore(spark, os.path.join(out_dir, "business_events")).table().drop("_first_pos", "_last_pos")


def stream_lenient_archive_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """business_events after streaming the archive's objects through the lenient load."""
    from quarry.session import work_dir
    from quarry.sources import tables
    from quarry.streaming.business_rollups import archive_file_stream

    out = work_dir(spark, "lenient_archive")
    run(archive_file_stream(spark, os.path.join(base_dir, "archive_objects.parquet")), out,
        tables.business_events(spark, base_dir))
    return business_events_table(spark, out).select("event_id", *lenient.BUSINESS_COLUMNS)
