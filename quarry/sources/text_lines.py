"""Lines of text files with the file and the place they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored


def text_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The text files that arrive in ``folder``, as a stream of ``raw_line``, ``file_name`` and ``block``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else spark.readStream
    return _placed(reader.text(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files in ``folder``: ``raw_line``, ``file_name`` and ``line_no`` (from 1, blank lines count)."""
    return numbered(_placed(spark.read.text(folder)))


def _placed(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("value").alias("raw_line"), F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block"))


def numbered(lines: DataFrame) -> DataFrame:
    """Number the lines within their files; ``lines`` come straight from the files, unfiltered.

    Large files are read in blocks by several tasks.  Lines are counted by
    block, and the counts before a block give its first number, so no file has
    to pass through one task.  The lines are written once for this, and stay
    where they are read: the small table of blocks goes to them.
    """
    held = stored(lines.withColumn("at", F.monotonically_increasing_id()), "lines")
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = held.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    shifts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return held.join(F.broadcast(shifts), ["file_name", "block"]).select("raw_line", "file_name", (F.col("at") + F.col("shift")).alias("line_no"))
