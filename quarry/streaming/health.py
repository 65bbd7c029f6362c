"""What each micro-batch of a running stream took in and turned away, without a second look at its rows.

The counts are observed while the rows pass, and the stream reports them when
the micro-batch ends.  ``follow`` writes them down as the stream runs, one row
for each micro-batch, for a monitor to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import validate
from quarry.streaming.incremental import write_batch

OBSERVED = "routing"
SCHEMA = ("batch_id bigint, started_at timestamp, duration_ms bigint, messages bigint, rejected bigint, malformed bigint, "
          "newest_arrival bigint")


def observed(routed: DataFrame) -> DataFrame:
    """Routed messages, unchanged, with their counts reported for each micro-batch."""
    return routed.observe(
        OBSERVED, F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_if(F.col("error_type") == validate.MALFORMED).alias("malformed"), F.max(F.unix_micros("kafka_ts")).alias("newest_arrival"))


def follow(query, spark: SparkSession, out_dir: str, seconds: float = 1) -> None:
    """Wait for ``query`` to end, and write a row to ``health`` for each micro-batch soon after it ends.

    A replayed micro-batch replaces its row.
    """
    written = -1
    ended = False
    while not ended:
        ended = query.awaitTermination(seconds)
        for progress in query.recentProgress:
            found = progress.observedMetrics.get(OBSERVED)
            if progress.batchId > written and found is not None and found["messages"] is not None:
                write_batch(_row(spark, progress, found), os.path.join(out_dir, "health"), progress.batchId)
                written = progress.batchId


def _row(spark: SparkSession, progress, found) -> DataFrame:
    took = progress.durationMs.get("triggerExecution")
    values = (progress.batchId, None, took, found["messages"], found["rejected"], found["malformed"], found["newest_arrival"])
    row = spark.createDataFrame([values], SCHEMA).withColumns({
        "started_at": F.lit(progress.timestamp).cast("timestamp"), "newest_arrival": F.timestamp_micros("newest_arrival")})
    return row.drop("batch_id")  # the folder has it


def health_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each micro-batch, with its rates."""
    rows = spark.read.parquet(os.path.join(out_dir, "health"))
    seconds = F.greatest(F.col("duration_ms"), F.lit(1)) / 1000
    return rows.withColumns({"messages_per_second": F.col("messages") / seconds,
                             "error_rate": F.coalesce(F.try_divide("rejected", "messages"), F.lit(0.0))})
