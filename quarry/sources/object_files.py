"""Objects in a store, one file each, found by name; listing them reads no content."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, root: str, prefix: str = "", name: str = "*") -> DataFrame:
    """Files under ``root``/``prefix``, at any depth: ``object_key`` (below ``root``), ``size_bytes`` and ``last_modified``.

    ``name`` is a pattern for the file's own name.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name)
             .load(os.path.join(root, prefix)))
    bare = lambda path: F.regexp_replace(path, "^[a-z0-9]+:/+", "/")
    key = F.substring(bare(F.col("path")), F.length(bare(F.lit(root.rstrip("/")))) + 2, 1 << 30)
    return files.select(key.alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))


def find_event(spark: SparkSession, root: str, event_id: str, prefix: str = "raw-events") -> DataFrame:
    """The stored objects of exactly this event id, with their ``content`` as text; only their files are read."""
    pattern = "".join("\\" + c if c in "\\*?[]{}," else c for c in event_id) + ".json"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(os.path.join(root, prefix)))
    return files.select(F.lit(event_id).alias("event_id"), F.col("path"), F.col("content").cast("string").alias("content"))
