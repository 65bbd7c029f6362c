"""The raw topic streamed into the gold table one day at a time, with a monitor row for each day.

Each micro-batch lands its messages by day of arrival and then loads the days
from its earliest one on.  A day's load starts from what earlier days left and
replaces what it wrote before, so late messages, a restart or a replay end in
the same rows as one run over everything.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import upsert
from quarry.operators.dedup import ARRIVAL
from quarry.plans import strict
from quarry.plans.gold import GOLD_COLUMNS, UPDATE_COLUMNS, loadable
from quarry.session import stored as written, work_dir
from quarry.sources import tables
from quarry.streaming import incremental as inc
from quarry.streaming.keyed_store import START, KeyedStore, versions_in
from quarry.streaming.pipelines import topic_file_stream

NEWEST = 5
EPOCH = dt.date(1970, 1, 1)
COUNTS = ("messages", "rejected", "duplicates", "refused", "updated", "inserted", "total_events")
MONITOR_SCHEMA = f"day date, {', '.join(f'{c} bigint' for c in COUNTS)}, newest array<struct<timestamp: bigint, event_id: string>>"


def newest_of(events: DataFrame) -> list[tuple[int, str]]:
    """(timestamp, id) of the newest events; the smaller id first among equals."""
    rows = events.select("timestamp", "event_id").orderBy(F.desc("timestamp"), "event_id").limit(NEWEST)
    return [(r.timestamp, r.event_id) for r in rows.collect()]


def gold_before(spark: SparkSession, out_dir: str, gold_start: DataFrame, version: int) -> tuple[int, list[tuple[int, str]]]:
    """Number of gold events and the newest of them after the last day before ``version``."""
    monitor = os.path.join(out_dir, "monitor")
    earlier = [v for v in versions_in(spark, monitor) if v < version]
    if not earlier:
        return gold_start.count(), newest_of(gold_start)
    row = spark.read.schema(MONITOR_SCHEMA).parquet(os.path.join(monitor, f"batch_id={earlier[-1]}")).first()
    return row.total_events, [tuple(r) for r in row.newest]


def load_days(messages: DataFrame, begins: dt.date, gold_start: DataFrame, out_dir: str, batch_id: int) -> None:
    """Load the messages of ``begins`` and later days (column ``day``) into the gold table, and write a monitor row after each day.

    What the days change is worked out in one pass.  Only counts and the newest
    ids of each day come to the driver.
    """
    spark = messages.sparkSession
    gold = KeyedStore(spark, os.path.join(out_dir, "gold"))
    by_day = lambda rows, *what: {r.day: r for r in rows.groupBy("day").agg(*what).collect()}
    count = lambda condition=F.lit(True): F.count_if(condition)

    payload = [c for c in strict.SILVER_PAYLOAD if c not in ("raw_text", "msg_key")]
    events = strict.strict_events(messages).withColumn("day", F.to_date("kafka_ts"))
    ids = events.groupBy("event_id", "day").agg(F.min(F.struct(*ARRIVAL, *payload)).alias("row"), count().alias("copies")).persist()
    first = ids.groupBy("event_id").agg(F.min("row").alias("row")).select("event_id", F.to_date("row.kafka_ts").alias("day"), "row.*")
    # Once a late message has moved an id to an earlier day, the id is listed under both; either tells that it came before.
    seen = os.path.join(out_dir, "first_seen")
    if any(v < batch_id for v in versions_in(spark, seen)):
        earlier = spark.read.parquet(seen).where((F.col("batch_id") < batch_id) & (F.col("day") < F.lit(begins)))
        first = inc.null_safe_join(first, earlier.select("event_id"), ["event_id"], "left_anti")
    first = first.persist()
    inc.write_batch(first.select("event_id", "day"), seen, batch_id)

    gold.start(gold_start.select("event_id", *GOLD_COLUMNS), (begins - EPOCH).days)
    stored = gold.lookup(first, before=START + 1).withColumn("day", F.lit(None).cast("date"))
    merged = upsert.merge(stored, loadable(first), "event_id", (*GOLD_COLUMNS, "day"), update_cols=(*UPDATE_COLUMNS, "day"))
    # Written by day, so that each day's load reads its own rows only.
    changes = written(merged.where("_action != 'kept'").hint("rebalance", "day"), "changes", "day")
    newest_first = Window.partitionBy("day").orderBy(F.desc("timestamp"), "event_id")
    newest = changes.where("_action = 'inserted'").withColumn("place", F.row_number().over(newest_first)).where(F.col("place") <= NEWEST)

    all_messages, valid, firsts = by_day(messages, count().alias("n")), by_day(ids, F.sum("copies").alias("n")), by_day(first, count().alias("n"))
    loaded = by_day(changes, count(F.col("_action") == "updated").alias("updated"), count(F.col("_action") == "inserted").alias("inserted"))
    newest = by_day(newest, F.collect_list(F.struct("timestamp", "event_id")).alias("events"))
    total, top = gold_before(spark, out_dir, gold_start, (begins - EPOCH).days)
    for day in sorted(all_messages):
        version = (day - EPOCH).days
        gold.append(changes.where(F.col("day") == F.lit(day)).select("event_id", *GOLD_COLUMNS), version)
        n, good, new = (found[day].n if day in found else 0 for found in (all_messages, valid, firsts))
        updated, inserted = (loaded[day].updated, loaded[day].inserted) if day in loaded else (0, 0)
        total += inserted
        top = sorted(top + [tuple(e) for e in (newest[day].events if day in newest else [])], key=lambda e: (-e[0], e[1].encode()))[:NEWEST]
        row = (day, n, n - good, good - new, new - updated - inserted, updated, inserted, total, top)
        inc.write_batch(spark.createDataFrame([row], MONITOR_SCHEMA), os.path.join(out_dir, "monitor"), version)
    for rows in (first, ids):
        rows.unpersist()


def run(raw_stream: DataFrame, out_dir: str, gold_start: DataFrame) -> None:
    """Load what the stream has; run it again with more input and it goes on from its checkpoint.

    Folders: ``topic`` (messages by day), ``first_seen`` (the day of each event id),
    ``gold`` (changed rows by day), ``monitor`` and ``_checkpoints``.  ``gold_start`` is the gold table before the first run.
    """
    landed = os.path.join(out_dir, "topic")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("day", F.to_date("kafka_ts"))
        dated.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(landed, f"batch_id={batch_id}"))
        topic = spark.read.schema(f"{dated._jdf.schema().toDDL()}, batch_id bigint").parquet(landed)
        begins = topic.where(F.col("batch_id") == batch_id).agg(F.min("day")).first()[0]
        if begins is not None:
            load_days(topic.where((F.col("day") >= F.lit(begins)) & (F.col("batch_id") <= batch_id)), begins, gold_start, out_dir, batch_id)

    query = (raw_stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "gold_monitor"))
             .foreachBatch(process).trigger(availableNow=True).start())
    query.awaitTermination()


def monitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each day: what it brought, what was turned away, the new total and the ids of the newest events."""
    rows = spark.read.schema(MONITOR_SCHEMA).parquet(os.path.join(out_dir, "monitor"))
    return rows.select("day", *COUNTS, F.col("newest.event_id").alias("newest_events"))


def gold_load_monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitor's rows after the whole topic has been streamed into the gold table."""
    out = work_dir(spark, "gold_monitor")
    run(topic_file_stream(spark, tables.table_path(base_dir, "raw_topic")), out, tables.gold_events(spark, base_dir))
    return monitor_table(spark, out)
