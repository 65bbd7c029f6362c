"""Folders and files of any store that Spark reaches, by name; no content is read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def opened(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def names_in(spark: SparkSession, path: str, folders: bool = True) -> list[str]:
    """Names of the folders (or files) directly in ``path``, in order; none if it does not exist."""
    fs, p = opened(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders)
