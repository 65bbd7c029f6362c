"""Structured Streaming versions of the pipelines.

Each job reads the raw topic as a stream (a Kafka topic, or a folder of files
with the topic's columns), applies the same DataFrame transforms as the batch
jobs and writes through ``foreachBatch`` into folders partitioned by
``batch_id``.  A micro-batch always overwrites its own ``batch_id`` partition,
so a replay after a failure rewrites identical rows instead of adding them
twice, and the checkpoint makes a restart continue where it stopped.

Deduplication keeps, per event id, the earliest arrival seen so far in the
state store (a streaming aggregation in update mode).  A later micro-batch can
still bring an earlier arrival of an id (partitions are read independently),
so the state emits a corrected row, and readers resolve the emitted rows by
the same earliest-arrival rule; the result equals the batch job for any
micro-batch split.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import validate
from quarry.operators.dedup import ARRIVAL
from quarry.plans import lenient as lenient_plan
from quarry.plans import reports, strict
from quarry.sources.tables import RAW_TOPIC_SCHEMA
from quarry.streaming import health
from quarry.streaming.keyed_store import KeyedStore

# --------------------------------------------------------------------------- sources


def topic_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                      schema: StructType = RAW_TOPIC_SCHEMA) -> DataFrame:
    """The raw topic as a stream from parquet files with the topic's columns.

    ``path`` is a folder that receives new files, or a single file (streamed
    from its folder with a file-name filter).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def topic_kafka_stream(spark: SparkSession, servers: str, topic: str = "raw-events",
                       starting_offsets: str = "earliest") -> DataFrame:
    """The raw topic from Kafka, renamed to the topic's columns (from the earliest offsets by default)."""
    df = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return df.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"), F.col("value"),
    )


def committed_starting_offsets(offsets: DataFrame, group_id: str, topic: str = "raw-events",
                               partitions=()) -> str:
    """Kafka ``startingOffsets`` JSON that resumes ``group_id`` at its latest commits.

    One small row per partition is read on the driver.  ``partitions`` lists
    the topic's partitions; those without a commit start at the earliest
    offset (-2), as Kafka needs every subscribed partition named.
    """
    import json

    commits = reports.latest_commits(offsets, topic).filter(F.col("group_id") == group_id)
    positions = {str(p): -2 for p in partitions}
    positions.update({str(r.kafka_partition): int(r.committed_offset) for r in commits.collect()})
    return json.dumps({topic: positions}) if positions else "earliest"


# --------------------------------------------------------------------------- sinks


def _batch_writer(path: str, fmt: str = "parquet"):
    """foreachBatch function writing each micro-batch to ``path/batch_id=<id>`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").format(fmt).save(target)

    return write


def _run(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append", name: str | None = None):
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(path)).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q


def run_topic_copy(raw_stream: DataFrame, out_dir: str) -> str:
    """Land the topic's messages unchanged, one folder per micro-batch (a checkpointed bronze copy)."""
    path = os.path.join(out_dir, "bronze")
    _run(raw_stream, path, os.path.join(out_dir, "_checkpoints", "bronze"))
    return path


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs under ``path`` (with their ``batch_id``)."""
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- bronze -> silver

SILVER_STATE_FIELDS = tuple(c for c in strict.SILVER_PAYLOAD if c != "raw_text")


def silver_updates(raw_stream: DataFrame) -> DataFrame:
    """Streaming earliest-arrival row per event id, emitted for every id a micro-batch touches.

    Besides the row, the state keeps the micro-batch clock at which the id was
    first and last seen and the clock of the kept row, so a micro-batch can
    tell new ids, unchanged ids and corrected ids apart without reading
    earlier output.
    """
    events = strict.strict_events(raw_stream).withColumn("_clock", F.unix_micros(F.current_timestamp()))
    packed = F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in SILVER_STATE_FIELDS], F.col("_clock"))
    agg = events.groupBy("event_id").agg(
        F.min(packed).alias("_row"), F.min("_clock").alias("_first_seen"), F.max("_clock").alias("_last_seen"))
    return agg.select("event_id", *[F.col("_row")[c].alias(c) for c in (*ARRIVAL, *SILVER_STATE_FIELDS)],
                      F.col("_row._clock").alias("_row_clock"), "_first_seen", "_last_seen",
                      F.unix_micros(F.current_timestamp()).alias("_now"))


def _silver_batch(out_dir: str, gold_start: DataFrame | None):
    """foreachBatch function of the silver query: silver rows, rollups and gold per micro-batch."""
    from quarry.streaming import incremental as inc

    def process(emitted: DataFrame, batch_id: int) -> None:
        spark = emitted.sparkSession
        silver = KeyedStore(spark, os.path.join(out_dir, "silver"))
        emitted = emitted.persist()
        # _now is this micro-batch's clock.  The wall clock may step back between batches, so an id is new
        # only if both ends of what its state has seen are this clock.
        is_new = (F.col("_first_seen") == F.col("_now")) & (F.col("_last_seen") == F.col("_now"))
        row_is_fresh = F.col("_row_clock") == F.col("_now")
        new_rows = emitted.filter(is_new).drop("_first_seen", "_last_seen", "_now", "_row_clock")
        moved_to = emitted.filter(~is_new & row_is_fresh).drop("_first_seen", "_last_seen", "_now", "_row_clock").persist()
        changed = new_rows.unionByName(moved_to)
        has_moves = moved_to.limit(1).count() > 0
        if has_moves:
            # Only corrections need the id's previous row, found in the buckets of their ids.
            moved_from = silver.lookup(moved_to, before=batch_id)
        else:
            moved_from = moved_to.limit(0)
        silver.append(changed, batch_id)

        def silver_now() -> DataFrame:
            return silver.table(before=batch_id + 1)

        rollups_to_keep = [inc.ACTIVITY, inc.HOURLY]
        if gold_start is not None:
            rollups_to_keep.append(inc.new_in_gold_rollup(gold_start))
        for r in rollups_to_keep:
            inc.update_rollup(spark, r, os.path.join(out_dir, r.name), batch_id,
                              new_rows, moved_from, moved_to, silver_now, has_moves)
        if gold_start is not None:
            inc.update_gold(spark, os.path.join(out_dir, "gold"), batch_id, gold_start, changed)
        moved_to.unpersist()
        emitted.unpersist()

    return process


def run_bronze_to_silver(raw_stream: DataFrame, out_dir: str, gold_start: DataFrame | None = None) -> dict[str, str]:
    """Run silver deduplication and dead-lettering until the available input is consumed.

    Folders: ``silver`` (changed silver rows per micro-batch),
    ``company_type_activity`` and ``hourly_summary`` (rollup partials of the
    keys each micro-batch touched), ``dead_letters`` (rejects per
    micro-batch), ``health`` (messages and rejects of each micro-batch) and
    ``_checkpoints``.  With ``gold_start`` (the gold table
    before the stream) it also keeps ``gold`` (the rows each micro-batch changed)
    and ``hourly_new_in_gold`` (partials of events new to gold).  Run it again
    with more input and it continues from the checkpoint.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("silver", "dead_letters")}
    ck = os.path.join(out_dir, "_checkpoints")
    silver_q = (silver_updates(raw_stream).writeStream.outputMode("update")
                .option("checkpointLocation", os.path.join(ck, "silver"))
                .foreachBatch(_silver_batch(out_dir, gold_start)).trigger(availableNow=True).start())
    # The two queries share no state, so they run side by side.
    rejects_q = start_dead_letters(raw_stream, out_dir)
    health.follow(rejects_q, raw_stream.sparkSession, out_dir)
    silver_q.awaitTermination()
    return paths


def start_dead_letters(raw_stream: DataFrame, out_dir: str):
    """Start the query that writes rejects to ``dead_letters``; it needs no state.

    ``health.follow`` keeps what it reports of each micro-batch.
    """
    rejects = validate.dead_letters(health.observed(strict.routed(raw_stream))).withColumn("created_at", F.current_timestamp())
    return (rejects.writeStream.outputMode("append")
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "dead_letters"))
            .foreachBatch(_batch_writer(os.path.join(out_dir, "dead_letters"))).trigger(availableNow=True).start())


def silver_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current silver row of every event id: the one that arrived first, as far as the stream has read."""
    return KeyedStore(spark, os.path.join(out_dir, "silver")).table()


def dead_letter_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Dead letters written by the stream; a replayed batch overwrote its own folder."""
    d = read_batches(spark, os.path.join(out_dir, "dead_letters"))
    return d.dropDuplicates(["kafka_partition", "kafka_offset"]).drop("batch_id", "created_at")


def run_ingest_metrics(raw_stream: DataFrame, out_dir: str, window_seconds: int = 60) -> str:
    """Per-window message and valid counts as a streaming aggregation (update mode).

    No watermark: a late message updates its window again, and the last
    emission per window is the final value.
    """
    routed = strict.routed(raw_stream)
    start = F.timestamp_seconds(
        F.floor(F.unix_micros(F.col("kafka_ts")) / F.lit(1_000_000 * window_seconds)) * window_seconds)
    counts = routed.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_valid")).alias("valid"))
    path = os.path.join(out_dir, "ingest_metrics")
    _run(counts, path, os.path.join(out_dir, "_checkpoints", "ingest_metrics"), "update")
    return path


def ingest_metrics_table(spark: SparkSession, out_dir: str, window_seconds: int = 60) -> DataFrame:
    from quarry.operators.dedup import first_per_key

    rows = read_batches(spark, os.path.join(out_dir, "ingest_metrics"))
    last = first_per_key(rows, ["window_start"], ["batch_id"], ["messages", "valid"], last=True)
    return reports.finish_metrics(last.drop("batch_id"), window_seconds)


LENIENT_TOPIC_COLUMNS = ("kafka_partition", "kafka_offset", "event_id", "event_type", "data_quality_score",
                         "business_context", "partition_key", "pipeline_version")


def lenient_topic_rows(raw_stream: DataFrame) -> DataFrame:
    """Lenient validation and enrichment of topic messages (no type list, no deduplication)."""
    from quarry.functions import json as J
    from quarry.operators import enrich

    decoded = validate.decode_messages(raw_stream)
    d = J.extract(decoded, validate.LENIENT_FIELDS, json_names=("metadata",))
    d = d.withColumn("error_type", validate.lenient_error()).filter(F.col("error_type").isNull())
    e = enrich.enrich_lenient(d.withColumn("event_id", F.col("event_id_text")))
    return e.withColumns({
        "event_type": F.col("event_type_text"),
        "company_id": F.col("company_id_text"),
        "user_id": F.col("user_id_text"),
        "timestamp_int": J.integer_value("timestamp"),
        "metadata": F.coalesce(F.col("metadata_json"), F.lit("{}")),
    }).drop("doc", "value", "raw_text")


def _lenient_batch(out_dir: str, business_start: DataFrame | None):
    """foreachBatch function: enriched rows, enriched archive and a business_events version."""
    import datetime as dt

    from quarry.streaming import incremental as inc
    from quarry.streaming.lenient_archive import archive_events, merge_positioned, positioned

    def process(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.persist()
        inc.write_batch(rows.select(*LENIENT_TOPIC_COLUMNS), os.path.join(out_dir, "lenient"), batch_id)
        day = dt.datetime.now(dt.timezone.utc).date()
        ordered_rows = rows.withColumnsRenamed({"kafka_ts": "last_modified"}).withColumn(
            "object_key", F.format_string("%010d:%020d", F.col("kafka_partition"), F.col("kafka_offset")))
        archive_events(spark, out_dir, ordered_rows, day, batch_id)
        if business_start is not None:
            store = KeyedStore(spark, os.path.join(out_dir, "business_events"))
            store.start(positioned(business_start), batch_id)
            store.append(merge_positioned(store.lookup(ordered_rows, batch_id), ordered_rows, F.current_timestamp()), batch_id)
        rows.unpersist()

    return process


def run_lenient_topic(raw_stream: DataFrame, out_dir: str, business_start: DataFrame | None = None) -> str:
    """Run the lenient flow over the topic: enriched rows, enriched archive, business_events upserts."""
    q = (lenient_topic_rows(raw_stream).writeStream.outputMode("append")
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "lenient"))
         .foreachBatch(_lenient_batch(out_dir, business_start)).trigger(availableNow=True).start())
    q.awaitTermination()
    return os.path.join(out_dir, "lenient")


# --------------------------------------------------------------------------- jobs over a fresh run


def _stream_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_file_stream(spark, os.path.join(base_dir, "raw_topic.parquet"))


def _work(spark: SparkSession, name: str) -> str:
    from quarry.session import work_dir

    return work_dir(spark, name)


def stream_bronze_to_silver_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _work(spark, "bronze_to_silver")
    run_bronze_to_silver(_stream_of(spark, base_dir), out)
    return silver_table(spark, out).select(*strict.SILVER_COLUMNS)


def stream_dead_letters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _work(spark, "dead_letters")
    start_dead_letters(_stream_of(spark, base_dir), out).awaitTermination()
    return dead_letter_rows(spark, out)


def company_type_activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    from quarry.streaming import incremental as inc

    path = os.path.join(out_dir, inc.ACTIVITY.name)
    return inc.finish_activity(inc.read_rollup(spark, path, inc.ACTIVITY.key))


def hourly_summary_table(spark: SparkSession, out_dir: str) -> DataFrame:
    from quarry.streaming import incremental as inc

    path = os.path.join(out_dir, inc.HOURLY.name)
    return inc.finish_hourly(inc.read_rollup(spark, path, inc.HOURLY.key))


def stream_company_type_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _work(spark, "company_type_activity")
    run_bronze_to_silver(_stream_of(spark, base_dir), out)
    return company_type_activity_table(spark, out)


def stream_hourly_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _work(spark, "hourly_summary")
    run_bronze_to_silver(_stream_of(spark, base_dir), out)
    return hourly_summary_table(spark, out)


def stream_ingest_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _work(spark, "ingest_metrics")
    run_ingest_metrics(_stream_of(spark, base_dir), out)
    return ingest_metrics_table(spark, out)


def lenient_topic_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from quarry.sources import tables

    out = _work(spark, "lenient_topic")
    path = run_lenient_topic(_stream_of(spark, base_dir), out, tables.business_events(spark, base_dir))
    return read_batches(spark, path).drop("batch_id")


def stream_silver_to_gold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """gold_events after the stream upserted each micro-batch of silver rows."""
    from quarry.plans import gold
    from quarry.sources import tables

    out = _work(spark, "silver_to_gold")
    run_bronze_to_silver(_stream_of(spark, base_dir), out, gold_start=tables.gold_events(spark, base_dir))
    return gold_table(spark, out).select("event_id", *gold.GOLD_COLUMNS)


def gold_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The gold table with all that the stream changed."""
    return KeyedStore(spark, os.path.join(out_dir, "gold")).table()


def hourly_merge_table(spark: SparkSession, out_dir: str, stored: DataFrame) -> DataFrame:
    """The stored hourly rollup merged with the stream's partials of events new to gold."""
    from quarry.plans import gold
    from quarry.streaming import incremental as inc

    path = os.path.join(out_dir, "hourly_new_in_gold")
    partials = inc.hourly_partials_for_merge(inc.read_rollup(spark, path, inc.HOURLY.key))
    return gold.merge_summary(stored, partials)

