"""A keyed table that grows by its changes: each write holds the changed rows only, dealt into buckets by key.

A table that is written whole for every micro-batch costs as much as the table;
this one costs as much as the micro-batch.  Versions are folders
``batch_id=<id>`` with a sub-folder for each bucket; a version is written again
as a whole when its micro-batch is replayed.  Readers take the newest row of
each key.  To find some keys, only the buckets they fall into are read.  Every
``compact_every`` versions the newest rows are written together, so a reader
opens one such snapshot and the few versions after it.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import names_in

START = -1  # the version that holds what the table had before its first micro-batch
GONE = "_gone"


def versions_in(spark: SparkSession, path: str) -> list[int]:
    """Micro-batch ids with a ``batch_id=<id>`` folder under ``path``."""
    return sorted(int(n.split("=", 1)[1]) for n in names_in(spark, path) if n.startswith("batch_id="))


class KeyedStore:
    """One table under ``path``, with one current row for each value of ``key`` (null is a value too).

    ``buckets`` must stay what it was when the table was first written.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "event_id", buckets: int = 16, compact_every: int = 20):
        self.spark, self.path, self.key, self.buckets, self.compact_every = spark, path, key, buckets, compact_every

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, path: str, version: int) -> None:
        folder = os.path.join(path, f"batch_id={version}")
        dealt = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        # A version without rows still tells its columns.
        rows.limit(0).write.parquet(os.path.join(folder, "bucket=-1"))

    def start(self, rows: DataFrame, version: int) -> None:
        """Keep ``rows`` as the table before its first micro-batch, unless one before ``version`` has been written."""
        if not any(START < v < version for v in versions_in(self.spark, self.path)):
            self._write(rows.withColumn(GONE, F.lit(False)), self.path, START)

    def append(self, rows: DataFrame, version: int, gone: DataFrame | None = None) -> None:
        """Write the new rows of changed keys (one for each), and the keys of ``gone``, which the table loses."""
        rows = rows.withColumn(GONE, F.lit(False))
        if gone is not None:
            rows = rows.unionByName(gone.select(self.key, F.lit(True).alias(GONE)), allowMissingColumns=True)
        self._write(rows, self.path, version)
        if self.compact_every and (version + 1) % self.compact_every == 0:
            # A replay must not start from the snapshot that it is about to write again.
            self._write(self._newest(self._changes(version + 1, snapshot_before=version)), self._snapshots, version)

    def table(self, before: int | None = None) -> DataFrame | None:
        """The current row of every key, as of the micro-batches before ``before`` (all by default); None if nothing was written."""
        changes = self._changes(before)
        return None if changes is None else self._newest(changes).where(f"not {GONE}").drop(GONE)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame | None:
        """The current rows of ``keys``; buckets without any of them are not read."""
        changes = self._changes(before)
        if changes is None:
            return None
        wanted = keys.select(self.key).distinct()
        touched = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]  # as many as there are buckets at most
        wanted = wanted.select(F.col(self.key).alias("_wanted"))
        some = changes.where(F.col("bucket").isin(touched)).join(wanted, F.col(self.key).eqNullSafe(F.col("_wanted")), "left_semi")
        return self._newest(some).where(f"not {GONE}").drop(GONE)

    @property
    def _snapshots(self) -> str:
        return os.path.join(self.path, "_snapshots")

    def _changes(self, before: int | None, snapshot_before: int | None = None) -> DataFrame | None:
        within = lambda path, end: [v for v in versions_in(self.spark, path) if end is None or v < end]
        snapshot = max(within(self._snapshots, before if snapshot_before is None else snapshot_before), default=None)
        later = [v for v in within(self.path, before) if snapshot is None or v > snapshot]
        read = lambda path, versions: self.spark.read.option("basePath", path).parquet(*(os.path.join(path, f"batch_id={v}") for v in versions))
        parts = [read(self._snapshots, [snapshot])] if snapshot is not None else []
        parts += [read(self.path, later)] if later else []
        return functools.reduce(DataFrame.unionByName, parts) if parts else None

    def _newest(self, changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in (self.key, "batch_id", "bucket")]
        last = changes.groupBy(self.key).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return last.select(self.key, *(F.col("_row")[c].alias(c) for c in values))
