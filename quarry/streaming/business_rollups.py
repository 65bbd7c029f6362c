"""Company and event-type analytics kept from rows newly inserted into business_events.

A stream of archived objects goes through the lenient load; per micro-batch
the ids not stored yet are inserted, each with its first object in load order
(last_modified, then object_key).  Only inserted values count: later objects
for a stored id are updates that the analytics ignore.  When a later
micro-batch brings an earlier object of an id inserted before, the id's
inserted row is corrected and the groups it touches are recomputed, so the
final rows equal the batch job for any split (see ``incremental``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.rules import mean_half_up, score_hundredths
from quarry.operators import rollups as partials
from quarry.operators.dedup import first_per_key
from quarry.plans import lenient
from quarry.streaming import incremental as inc
from quarry.streaming.keyed_store import KeyedStore

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

POSITION = ("_phase", "created_at", "last_modified", "object_key", "event_id")


def archive_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _with_position(rows: DataFrame, stored: bool) -> DataFrame:
    """Insertion position: stored rows by creation time and id, then new rows in load order."""
    if stored:
        return rows.select("event_id", *lenient.BUSINESS_COLUMNS, F.lit(0).alias("_phase"), "created_at",
                           F.lit(None).cast("timestamp").alias("last_modified"),
                           F.lit(None).cast("string").alias("object_key"))
    return rows.select("event_id", *lenient.BUSINESS_COLUMNS, F.lit(1).alias("_phase"),
                       F.lit(None).cast("timestamp").alias("created_at"), "last_modified", "object_key")


def _add_maps(a: Column, b: Column) -> Column:
    empty = F.create_map().cast("map<string,bigint>")
    return F.map_zip_with(F.coalesce(a, empty), F.coalesce(b, empty),
                          lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def type_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(score_hundredths(F.col("data_quality_score"))).alias("s"),
        F.count("data_quality_score").alias("c"),
        F.max(F.struct(*[F.col(c) for c in POSITION], F.col("timestamp").alias("v"))).alias("last"))


def pair_partials(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("company_id").isNotNull()).groupBy("event_type", "company_id").agg(
        F.count(F.lit(1)).alias("n"))


def _sum(a, b):
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def rollups(stored: DataFrame) -> list[inc.Rollup]:
    def seed() -> DataFrame:
        return _with_position(stored, True)

    return [
        inc.Rollup("company_analytics", ["company_id"], lambda r: r, partials.company_partials,
                   combine={"n": _sum, "mx": F.greatest, "s": _sum, "c": _sum, "ctx": _add_maps}, seed=seed),
        inc.Rollup("event_type_summary", ["event_type"], lambda r: r, type_partials,
                   combine={"n": _sum, "s": _sum, "c": _sum, "last": F.greatest}, seed=seed),
        inc.Rollup("type_companies", ["event_type", "company_id"], lambda r: r, pair_partials,
                   combine={"n": _sum}, seed=seed),
    ]


def inserted_updates(objects_stream: DataFrame) -> DataFrame:
    """Streaming first object per event id in load order, emitted for every id a micro-batch touches.

    As for silver, the state also keeps the micro-batch clocks at which the id
    was first and last seen and the clock of the kept row, which tell new,
    unchanged and corrected ids apart without reading earlier output.
    """
    events = lenient.loadable(lenient.enriched(objects_stream)).withColumn(
        "_clock", F.unix_micros(F.current_timestamp()))
    fields = (*lenient.LOAD_ORDER, *lenient.BUSINESS_COLUMNS)
    packed = F.struct(*[F.col(c) for c in fields], F.col("_clock"))
    agg = events.groupBy("event_id").agg(
        F.min(packed).alias("_row"), F.min("_clock").alias("_first_seen"), F.max("_clock").alias("_last_seen"))
    return agg.select("event_id", *[F.col("_row")[c].alias(c) for c in fields],
                      F.col("_row._clock").alias("_row_clock"), "_first_seen", "_last_seen",
                      F.unix_micros(F.current_timestamp()).alias("_now"))


def _batch(out_dir: str, stored: DataFrame):
    def process(emitted: DataFrame, batch_id: int) -> None:
        spark = emitted.sparkSession
        inserted = KeyedStore(spark, os.path.join(out_dir, "inserted"))
        # Ids stored before the stream are not inserted again; their later objects are updates.
        emitted = emitted.join(stored.select("event_id"), "event_id", "left_anti").persist()
        is_new = (F.col("_first_seen") == F.col("_now")) & (F.col("_last_seen") == F.col("_now"))
        row_is_fresh = F.col("_row_clock") == F.col("_now")
        helper = ("_first_seen", "_last_seen", "_now", "_row_clock")
        new_rows = emitted.filter(is_new).drop(*helper)
        moved_to = emitted.filter(~is_new & row_is_fresh).drop(*helper)
        has_moves = moved_to.limit(1).count() > 0
        if has_moves:
            moved_from = inserted.lookup(moved_to, before=batch_id)
        else:
            moved_from = moved_to.limit(0)
        inserted.append(new_rows.unionByName(moved_to), batch_id)

        def rows_now() -> DataFrame:
            return _with_position(inserted.table(before=batch_id + 1), False)

        for r in rollups(stored):
            inc.update_rollup(spark, r, os.path.join(out_dir, r.name), batch_id,
                              _with_position(new_rows, False), _with_position(moved_from, False),
                              _with_position(moved_to, False), rows_now, has_moves)
        emitted.unpersist()

    return process


def run(objects_stream: DataFrame, out_dir: str, stored: DataFrame) -> None:
    """Keep the analytics of inserted rows until the available objects are consumed."""
    q = (inserted_updates(objects_stream).writeStream.outputMode("update")
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "business_rollups"))
         .foreachBatch(_batch(out_dir, stored)).trigger(availableNow=True).start())
    q.awaitTermination()


def company_analytics_table(spark: SparkSession, out_dir: str) -> DataFrame:
    p = inc.read_rollup(spark, os.path.join(out_dir, "company_analytics"), ["company_id"])
    return partials.finish_company(p)


def event_type_summary_table(spark: SparkSession, out_dir: str) -> DataFrame:
    p = inc.read_rollup(spark, os.path.join(out_dir, "event_type_summary"), ["event_type"])
    pairs = inc.read_rollup(spark, os.path.join(out_dir, "type_companies"), ["event_type", "company_id"])
    companies = pairs.groupBy("event_type").agg(F.count(F.lit(1)).alias("unique_companies"))
    return inc.null_safe_join(p, companies, ["event_type"], "left").select(
        "event_type", F.col("n").alias("total_count"),
        F.coalesce(F.col("unique_companies"), F.lit(0)).cast("bigint").alias("unique_companies"),
        mean_half_up(F.col("s"), F.col("c")).alias("avg_quality_score"),
        F.timestamp_seconds(F.floor(F.col("last.v") / 1000)).alias("last_occurrence"))


def stream_incremental_rollups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company analytics kept by streaming the archive's objects into business_events."""
    from quarry.session import work_dir
    from quarry.sources import tables

    out = work_dir(spark, "business_rollups")
    run(archive_file_stream(spark, os.path.join(base_dir, "archive_objects.parquet")), out,
        tables.business_events(spark, base_dir))
    return company_analytics_table(spark, out)


def stream_incremental_type_rollups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type summary kept by streaming the archive's objects into business_events."""
    from quarry.session import work_dir
    from quarry.sources import tables

    out = work_dir(spark, "business_type_rollups")
    run(archive_file_stream(spark, os.path.join(base_dir, "archive_objects.parquet")), out,
        tables.business_events(spark, base_dir))
    return event_type_summary_table(spark, out)
