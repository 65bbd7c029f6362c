"""Running totals and row numbers over a global order, without a single-task window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned on the order, each partition computes its local
running value, and a table with one total per partition (as many rows as
partitions) supplies the offsets, broadcast to every task.

The range bounds come from a sample, so the partitioned rows are checkpointed
(to the folder in ``spark.checkpoint.dir``) before they are used twice: both
uses must see the same partition of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    value: Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name`` = sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the result
    to be deterministic.
    """
    from quarry.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_v", value).repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_v").over(local_w))
    totals = ranged.groupBy("_pid").agg(F.sum("_v").alias("_t"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_local") + F.col("_off")).drop("_v", "_pid", "_local", "_off")


def row_number(df: DataFrame, order: Sequence[str | Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Append a 1-based position in ``order`` (a total order) as a long."""
    return running_sum(df, order, F.lit(1).cast("bigint"), name, num_partitions)
