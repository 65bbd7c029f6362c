"""Exact duplicates by deterministic block naming: every distinct text gets one integer identity.

Texts are cut into blocks of fixed size.  Equal blocks get equal integer names
by sorting; then adjacent names are paired and the pairs named the same way,
until each document has one name left.  Names stand for the sorted content, not
for a hash of it, so different texts never share an identity.

A value that a large part of the rows share would fill one sorting task.  Such
values are few (at most one for each shuffle partition); they are named first,
in a broadcast table, and their rows are not sorted at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored

SPACE = r"[\x20\x09-\x0D]"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096
) -> DataFrame:
    """The duplicate group of every row.

    Texts are equal when they are the same after deleting ASCII white space; a
    null text counts as empty.  The row with the most code points stays, then
    the smallest id (a null id counts as smallest).  Returns one row for each
    input row: ``<id_col>``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Repeated rows are copies of each
    other, and one of them is ``kept``.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    normal = F.regexp_replace(text, SPACE, "").cast("binary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                       F.char_length(text).alias("n_chars"), normal.alias("normal"))
    count = F.greatest(F.ceil(F.octet_length("normal") / block_bytes), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                         lambda k: F.substring(F.col("normal"), k * block_bytes + 1, F.lit(block_bytes)))
    pieces = (rows.withColumn("pieces", count)
              .select("row", "id", "n_chars", F.sha2("normal", 256).alias("text_sha256"), "pieces",
                      F.posexplode(blocks).alias("place", "value")))
    first = F.col("place") == 0  # a document's own columns go with its first block only
    level = stored(named(pieces.select("row", "pieces", "place", "value", *(F.when(first, F.col(c)).alias(c) for c in
                                                                        ("id", "n_chars", "text_sha256")))), "names")
    texts = level.where(first).drop("place")
    longest = level.agg(F.max("pieces")).first()[0] or 1

    wholes, depth, rest = [], 0, level.where("pieces > 1").select("row", "pieces", "place", "name")
    while longest > 1:
        depth, longest = depth + 1, -(-longest // 2)
        side = lambda k: F.max(F.when(F.col("place") % 2 == k, F.col("name")))
        pairs = (rest.groupBy("row", F.expr("cast(place div 2 as int)").alias("place"))
                 .agg(F.ceil(F.first("pieces") / 2).cast("int").alias("pieces"), F.struct(side(0), side(1)).alias("value")))
        rest = stored(named(pairs), "names")
        wholes.append(rest.where("pieces = 1").select("row", F.lit(depth).alias("depth"), F.col("name").alias("whole")))
        rest = rest.where("pieces > 1")
    texts = texts.withColumn("depth", F.lit(0)).withColumn("whole", F.col("name"))
    if wholes:
        joined = wholes[0]
        for more in wholes[1:]:
            joined = joined.unionAll(more)
        long = texts.where("pieces > 1").drop("depth", "whole").join(joined, "row")
        texts = texts.where("pieces = 1").unionByName(long)
    return _groups(stored(texts.drop("pieces", "name"), "identities"), id_col)


def named(rows: DataFrame) -> DataFrame:
    """Replace ``value`` by ``name``: a long, equal for equal values and only for them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = F.xxhash64("value")
    counts = stored(rows.groupBy(mark.alias("mark")).count(), "value-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") > max(1, total // parts)).select("mark")  # fewer than ``parts``
    common = (rows.select("value").withColumn("mark", mark).join(F.broadcast(frequent), "mark", "left_semi")
              .groupBy("value").agg(F.count("*").alias("n")).select("value")
              .withColumn("common", -F.row_number().over(Window.orderBy("value")).cast("bigint")))
    buckets = parts * 8
    rows = rows.join(F.broadcast(stored(common, "common-values")), "value", "left")
    bucket = F.when(F.col("common").isNull(), F.pmod(mark, F.lit(buckets))).otherwise(F.pmod(F.xxhash64("row"), F.lit(buckets)))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("bigint")
    return (rows.withColumn("bucket", bucket).withColumn("value", F.when(F.col("common").isNull(), F.col("value")))
            .withColumn("name", F.coalesce("common", F.shiftleft("bucket", 40) + rank)).drop("value", "common", "bucket"))


def _groups(texts: DataFrame, id_col: str) -> DataFrame:
    """Choose the row that stays in each group of equal identities."""
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id"), F.col("row")))
    groups = stored(texts.groupBy("depth", "whole").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    kept: Column = F.col("row") == F.col("best.row")
    return texts.join(groups, ["depth", "whole"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")
