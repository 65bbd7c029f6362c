"""Per-micro-batch maintenance of rollups and the gold table from a silver stream.

The deduplication state emits, in each micro-batch, the rows of event ids that
are new or whose earliest arrival moved earlier (a correction).  Rollups are
kept as mergeable partials -- count, score sum and the first and last rows by
arrival as structs -- written per micro-batch for the keys it touched:

* rows of new ids are merged into the stored partials (``least``/``greatest``
  of structs, sums of counts), touching only their keys;
* a correction moves an id between groups, which a minimum cannot undo, so
  the groups it leaves or joins are recomputed from the silver rows; the
  recomputation is limited to those groups and only runs when corrections
  occur.  An emptied group is written with a zero count and dropped on read.

Every output is written to ``<dir>/batch_id=<id>`` from inputs of earlier
batches only, so replaying a micro-batch rewrites the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.rules import DEFAULT_CONTEXT, mean_half_up, score_hundredths
from quarry.operators import upsert
from quarry.operators.dedup import ARRIVAL
from quarry.streaming.keyed_store import START, KeyedStore, versions_in

# --------------------------------------------------------------------------- helpers


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


# A rollup's partials are compacted into one snapshot every this many micro-batches,
# so that finding a key's latest partial reads one snapshot plus a bounded tail.
SNAPSHOT_EVERY = 20


def _snapshot_dir(path: str) -> str:
    return os.path.join(path, "_snapshots")


def partial_history(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Partials written before micro-batch ``before`` (all when None): the newest snapshot and later batches."""
    ids = [b for b in versions_in(spark, path) if before is None or b < before]
    snaps = [b for b in versions_in(spark, _snapshot_dir(path)) if before is None or b < before]
    if not ids and not snaps:
        return None
    start = max(snaps) if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.parquet(os.path.join(_snapshot_dir(path), f"batch_id={start}"))
                     .withColumn("batch_id", F.lit(start)))
    tail = [b for b in ids if b > start]
    if tail:
        rows = spark.read.parquet(path)
        parts.append(rows.filter(F.col("batch_id").isin(tail)))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def maybe_snapshot(spark: SparkSession, path: str, key: Sequence[str], batch_id: int) -> None:
    """Every ``SNAPSHOT_EVERY`` micro-batches, write the latest partial of every key as a snapshot."""
    if SNAPSHOT_EVERY <= 0 or (batch_id + 1) % SNAPSHOT_EVERY:
        return
    history = partial_history(spark, path, batch_id + 1)
    if history is not None:
        # Emptied keys can be left out: a key missing from the history counts as new.
        write_batch(latest_partials(history, key).filter(F.col("n") > 0), _snapshot_dir(path), batch_id)


# --------------------------------------------------------------------------- rollup partials


def _arrival(value: str) -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL], F.col(value).alias("v"))


def activity_rows(silver: DataFrame) -> DataFrame:
    return silver


def activity_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("bigint").alias("s"),
        F.min(_arrival("timestamp")).alias("first"), F.max(_arrival("timestamp")).alias("last"))


def hourly_rows(silver: DataFrame) -> DataFrame:
    return (silver.filter(F.col("company_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("business_context", F.coalesce(F.col("business_context"), F.lit(DEFAULT_CONTEXT)))
            .withColumn("date_hour", F.date_trunc("hour", F.timestamp_millis(F.col("timestamp")))))


def hourly_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company_id", "event_type", "business_context", "date_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(score_hundredths(F.col("data_quality_score")), F.lit(0))).alias("s"),
        F.min(_arrival("timestamp")).alias("first"), F.max(_arrival("timestamp")).alias("last"))


ACTIVITY_KEY = ("company_id", "event_type")
HOURLY_KEY = ("company_id", "event_type", "business_context", "date_hour")


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


# How two partials of the same key combine, per value column.
ARRIVAL_COMBINE = {"n": _sum, "s": _sum, "first": F.least, "last": F.greatest}


class Rollup:
    """A rollup kept from keyed rows: how to key rows, build partials and combine them.

    ``n`` (a row count) must be among the partial columns: a key whose count
    drops to zero is gone.  ``seed`` gives rows that count before the first
    micro-batch (a stored table the stream starts from).
    """

    def __init__(self, name: str, key: Sequence[str], rows: Callable, partials: Callable,
                 publish: Callable | None = None, combine: dict | None = None, seed: Callable | None = None):
        self.name, self.key, self.rows, self.partials = name, tuple(key), rows, partials
        self.publish = publish
        self.combine = combine or ARRIVAL_COMBINE
        self.seed = seed


def activity_messages(partials: DataFrame) -> DataFrame:
    """Updated per-(company, type) rows as analytics-topic messages keyed by company and type."""
    rows = finish_activity(partials.filter(F.col("n") > 0))
    return rows.select(
        F.lit("analytics").alias("topic"),
        F.concat_ws("_", F.coalesce(F.col("company_id"), F.lit("null")), F.col("event_type")).alias("key"),
        F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("value"),
    )


ACTIVITY = Rollup("company_type_activity", ACTIVITY_KEY, activity_rows, activity_partials, activity_messages)
HOURLY = Rollup("hourly_summary", HOURLY_KEY, hourly_rows, hourly_partials)


def new_in_gold_rollup(gold_start: DataFrame) -> Rollup:
    """Hourly partials over silver rows the gold table did not hold when the stream started."""
    from quarry.plans import gold as gold_plan

    def rows(silver: DataFrame) -> DataFrame:
        fresh = gold_plan.loadable(silver).join(gold_start.select("event_id"), "event_id", "left_anti")
        return hourly_rows(fresh)

    return Rollup("hourly_new_in_gold", HOURLY_KEY, rows, hourly_partials)


def merge_partials(a: DataFrame, b: DataFrame, key: Sequence[str], combine: dict | None = None) -> DataFrame:
    """Combine two partial sets key by key with ``combine`` (column -> function of both sides)."""
    combine = combine or ARRIVAL_COMBINE
    cols = list(combine)
    la = a.select(*[F.col(k).alias(f"a__{k}") for k in key], *[F.col(c).alias(f"a_{c}") for c in cols])
    lb = b.select(*[F.col(k).alias(f"b__{k}") for k in key], *[F.col(c).alias(f"b_{c}") for c in cols])
    cond = None
    for k in key:
        c = F.col(f"a__{k}").eqNullSafe(F.col(f"b__{k}"))
        cond = c if cond is None else cond & c
    j = la.join(lb, cond, "full_outer")
    side_a = F.col("a_n").isNotNull()
    return j.select(
        *[F.when(side_a, F.col(f"a__{k}")).otherwise(F.col(f"b__{k}")).alias(k) for k in key],
        *[F.when(F.col("a_n").isNull(), F.col(f"b_{c}")).when(F.col("b_n").isNull(), F.col(f"a_{c}"))
          .otherwise(fn(F.col(f"a_{c}"), F.col(f"b_{c}"))).alias(c) for c, fn in combine.items()],
    )


def latest_partials(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """The newest written partial per key (zero counts included), via a grouped max on batch id."""
    values = [c for c in history.columns if c not in key and c != "batch_id"]
    last = history.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return null_safe_join(history, last, [*key, "batch_id"], "left_semi").select(*key, *values)


def read_rollup(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """Current partials of a rollup: newest per key, emptied groups dropped."""
    return latest_partials(partial_history(spark, path), key).filter(F.col("n") > 0)


def finish_activity(p: DataFrame) -> DataFrame:
    return p.select("company_id", "event_type", F.col("n").alias("event_count"),
                    F.col("first.v").alias("first_seen"), F.col("last.v").alias("last_seen"))


def finish_hourly(p: DataFrame) -> DataFrame:
    return p.select(*HOURLY_KEY, F.col("n").alias("event_count"),
                    F.col("first.v").alias("first_event_timestamp"),
                    F.col("last.v").alias("last_event_timestamp"),
                    mean_half_up(F.col("s"), F.col("n")).alias("avg_data_quality_score"))


def hourly_partials_for_merge(p: DataFrame) -> DataFrame:
    """Partials in the shape the stored-summary merge takes."""
    return p.select(*HOURLY_KEY, F.col("n").alias("event_count"),
                    F.col("first.v").alias("first_event_timestamp"),
                    F.col("last.v").alias("last_event_timestamp"),
                    F.col("s").alias("score_sum_hundredths"))


def update_rollup(
    spark: SparkSession, rollup: Rollup, path: str, batch_id: int,
    new_rows: DataFrame, moved_from: DataFrame, moved_to: DataFrame, rows_now: Callable[[], DataFrame],
    has_moves: bool,
) -> None:
    """Write the partials of every key this micro-batch touches to ``path/batch_id=<id>``."""
    key = rollup.key
    history = partial_history(spark, path, batch_id)
    fresh = rollup.rows(new_rows)
    if history is None and rollup.seed is not None:
        fresh = rollup.rows(rollup.seed()).unionByName(fresh)
    delta = rollup.partials(fresh)
    if history is not None:
        stored = latest_partials(history, key)
        merged = merge_partials(null_safe_join(stored, delta, key, "left_semi"), delta, key, rollup.combine)
    else:
        merged = delta
    if has_moves:
        affected = (rollup.rows(moved_from).select(*key).unionByName(rollup.rows(moved_to).select(*key))
                    .distinct())
        current = rollup.rows(rows_now())
        if rollup.seed is not None:
            current = rollup.rows(rollup.seed()).unionByName(current)
        recomputed = rollup.partials(null_safe_join(current, affected, key, "left_semi"))
        emptied = null_safe_join(affected, recomputed, key, "left_anti").select(
            *key, *[(F.lit(0).cast("bigint") if c == "n" else F.lit(None).cast(recomputed.schema[c].dataType))
                    .alias(c) for c in rollup.combine])
        # Keys of new rows that also moved are recomputed, so their merged row is dropped.
        merged = null_safe_join(merged, affected, key, "left_anti")
        merged = merged.unionByName(recomputed.select(*merged.columns)).unionByName(emptied)
    write_batch(merged, path, batch_id)
    maybe_snapshot(spark, path, key, batch_id)
    if rollup.publish is not None:
        published = rollup.publish(spark.read.parquet(os.path.join(path, f"batch_id={batch_id}")))
        write_batch(published, os.path.join(os.path.dirname(path), "analytics_topic"), batch_id)


# --------------------------------------------------------------------------- gold


GOLD_COLUMNS = (
    "event_type", "user_id", "company_id", "timestamp", "processed_at", "ip_address",
    "user_agent", "session_id", "data_quality_score", "partition_key", "business_context", "metadata",
)


def update_gold(spark: SparkSession, path: str, batch_id: int, start: DataFrame, changed: DataFrame) -> None:
    """Upsert this micro-batch's silver rows into the gold table; only their ids are read and written.

    Ids stored before the stream started follow the conflict rules (only
    processed time, score and context change).  Ids the stream inserted
    itself are replaced whole when their earliest arrival moves, as if the
    earlier message had been loaded first.
    """
    from quarry.plans import gold as gold_plan

    store = KeyedStore(spark, path)
    store.start(start.select("event_id", *GOLD_COLUMNS), batch_id)
    rows = gold_plan.loadable(changed)
    # Rows the table cannot take are dead-lettered with the constraints they break.
    rejects = gold_plan.constraint_dead_letters(changed)
    write_batch(rejects, os.path.join(os.path.dirname(path), "gold_rejects"), batch_id)
    # Every changed id starts over from what the table held before the stream, even if its new row cannot be loaded.
    ids = changed.where("event_id is not null").select("event_id").distinct()
    base = store.lookup(ids, before=START + 1)
    batch = upsert.collapse_batch(rows, "event_id", ARRIVAL, gold_plan.INSERT_FIRST, gold_plan.UPDATE_COLUMNS)
    merged = upsert.merge(base, batch, "event_id", GOLD_COLUMNS, update_cols=gold_plan.UPDATE_COLUMNS).drop("_action")
    lost = ids.join(rows.select("event_id"), "event_id", "left_anti").join(base.select("event_id"), "event_id", "left_anti")
    store.append(merged, batch_id, gone=lost)
