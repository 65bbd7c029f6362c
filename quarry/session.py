"""Spark session and work-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for hour and day buckets, AQE
# for runtime coalescing and skew handling.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings the jobs expect (tests and local runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` as the cluster names it; when unset, a folder
    under the SQL warehouse, which a cluster keeps on shared storage.  The
    session's RDD checkpoint folder is pointed there too when it has none, so
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs and checkpoints under ``shared_dir``.

    Each call returns a new sub-folder so that runs never read and overwrite
    the same path.
    """
    return os.path.join(shared_dir(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write ``df`` to a fresh work folder, partitioned by ``partitions``, and read it back.

    Several outputs that start from the same rows then decode them once, and a
    lost executor costs a read instead of the steps before it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
