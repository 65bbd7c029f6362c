"""Keyed merge rules and distributed running totals on rows built here."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import ordered

COLS = ("name", "score", "ctx")


def _target(spark):
    return spark.createDataFrame(
        [("a", "A", Decimal("0.50"), "x"), ("b", "B", Decimal("0.60"), "y")],
        "id string, name string, score decimal(3,2), ctx string")


def _batch(spark):
    return spark.createDataFrame(
        [("a", 1, "A2", Decimal("0.90"), None), ("c", 1, "C1", Decimal("0.70"), "p"),
         ("c", 2, "C2", Decimal("0.80"), "q")],
        "id string, seq int, name string, score decimal(3,2), ctx string")


def test_running_sum_matches_single_window(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"), (F.col("id") % 5).alias("v"))
    got = ordered.running_sum(df, ["k"], F.col("v"), "total", num_partitions=7)
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.withColumn("total", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_row_number_is_dense_from_one(spark):
    df = spark.range(0, 300).select((F.col("id") * 37 % 300).alias("k"))
    got = ordered.row_number(df, ["k"], "n", num_partitions=5).collect()
    assert all(r.n == r.k + 1 for r in got)
