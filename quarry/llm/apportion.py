"""Mixing sources to target weights in blocks of equal size, apportioned by highest quotients.

The mix has as many words as the corpus.  Each source's share follows its
weight, but no source is repeated more than ``max_repeats`` times; what it
cannot take goes to the others by weight.  Then:

1. the blocks of the mix go to the sources one by one, each to the source with
   the highest quotient ``target / (2 * blocks + 1)`` (Sainte-Lague);
2. a source's blocks go to its shards -- seeded random parts of about
   ``shard_words`` words -- by the same rule on the shards' words;
3. in each shard, documents stand in a seeded order and are cut into blocks;
   the quota takes whole passes first, then a seeded, evenly spread choice of
   blocks.

Sources and shards are small tables (the mix's own configuration, and one row
for many millions of words); documents only meet their own shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
    block_words: int = 128, shard_words: int = 2_000_000, max_repeats: int = 3, seed: int = 42,
) -> DataFrame:
    """How many words of every document the mix takes.

    ``weights`` go to the sources by name (code points, null last) and repeat.
    Returns ``<id_col>``, ``<source_col>``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (words of the source in the mix), ``taken``
    (words of this document, repeats counted, at most ``max_repeats * size``) and
    ``row_key`` (a hash of id and text, by which ``mixed_documents`` finds the row).
    Blocks have ``block_words`` words, fewer where the smallest target asks for it.
    The same rows and seed give the same mix.  Rows that are equal in id are
    documents of their own; a source without words gets nothing.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                               F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                               F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("draw"),
                               F.xxhash64(docs[id_col], docs[text_col]).alias("row_key")), "mix-sizes")
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], max_repeats)
    least = min((t for t in targets if t > 0), default=0)
    block_words = max(1, min(block_words, int(least) // 64))
    blocks = highest_quotients(targets, round(sum(targets) / block_words))
    source_type = sized.schema["source"].dataType.simpleString()
    plan = spark.createDataFrame(
        [(s, sizes[s], float(t), b, max(1, -(-sizes[s] // shard_words))) for s, t, b in zip(names, targets, blocks)],
        f"source {source_type}, source_size bigint, target double, blocks bigint, shards bigint")

    rows = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "draw"), F.col("shards")))
    quotas = _shard_quotas(rows, block_words, max_repeats, seed)
    rows = rows.drop("blocks").join(quotas, rows["source"].eqNullSafe(quotas["source"]) & (rows["shard"] == quotas["shard"]))
    rows = rows.drop(quotas["source"]).drop(quotas["shard"])

    shard = Window.partitionBy("source", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("size").over(shard)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    taken = F.col("passes") * F.col("size") + _chosen_before(F.col("end"), block_words) - _chosen_before(F.col("start"), block_words)
    return rows.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                       taken.cast("bigint").alias("taken"), "row_key")


def mixed_documents(
    docs: DataFrame, mixed: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
) -> DataFrame:
    """Rows of ``docs`` in whole copies, as many of each as the mix takes of its words.

    ``mixed`` is the result of ``mix_sources`` for ``docs``.  A document of which
    the mix takes ``taken`` of ``size`` words has the whole part of their ratio
    as copies, and one more where a seeded hash of it falls below the rest, so
    the words of each source come near those taken.  Rows that are equal in id,
    text and source share what is taken of them.
    """
    takes = mixed.where("taken > 0").groupBy("row_key", F.col(source_col).alias("of_source")).agg(
        (F.sum("taken") / F.sum("size")).alias("times"))
    times = takes["times"]
    same_row = F.xxhash64(docs[id_col], docs[text_col]) == takes["row_key"]
    rows = docs.join(takes, same_row & docs[source_col].eqNullSafe(takes["of_source"]))
    draw = F.pmod(F.xxhash64(F.lit(seed), takes["row_key"]), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor(times) + (draw < times - F.floor(times)).cast("int")).cast("int")
    copied = rows.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode(F.array_repeat(F.lit(1), copies)))
    return copied.select("row.*")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Shares of ``sum(sizes)`` by weight, each at most ``max_repeats`` times its size, the excess shared out again."""
    total, targets = float(sum(sizes)), [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size and weights[i] > 0}
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def highest_quotients(shares: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague: each seat goes to the share with the highest ``share / (2 * seats so far + 1)``; ties to the first.

    Seats that every allocation of this size must hold are given at once, by
    rounding with a divisor that is a little too large; the rest one by one.
    """
    given = [0] * len(shares)
    total, holders = sum(shares), sum(1 for s in shares if s > 0)
    if total <= 0:
        return given
    if seats > holders:
        divisor = total / (seats - holders / 2)
        given = [max(0, int(share / divisor + 0.5) - 1) for share in shares]
    queue = [(-share / (2 * given[i] + 1), i) for i, share in enumerate(shares) if share > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * given[i] + 1), i))
    return given


def _shard_quotas(rows: DataFrame, block_words: int, max_repeats: int, seed: int) -> DataFrame:
    """Blocks of each shard of a source, as whole ``passes`` over it and ``chosen`` of its ``cut`` blocks."""
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))

    def share_out(pdf):
        pdf = pdf.sort_values("shard")
        pdf["quota"] = highest_quotients(pdf["words"].tolist(), int(pdf["blocks"].iloc[0]))
        return pdf[["source", "shard", "words", "quota"]]

    source_type = shards.schema["source"].dataType.simpleString()
    quotas = shards.groupBy("source").applyInPandas(share_out, f"source {source_type}, shard bigint, words bigint, quota bigint")
    wanted = F.least(F.col("quota") * block_words, F.col("words") * max_repeats)
    passes = F.when(F.col("words") > 0, F.floor(wanted / F.col("words"))).otherwise(0)
    cut = F.ceil(F.col("words") / block_words)
    rest = wanted - F.col("passes") * F.col("words")
    return (quotas.withColumn("passes", passes).withColumn("cut", cut)
            .withColumn("chosen", F.least(F.round(rest / block_words), F.col("cut")).cast("bigint"))
            .withColumn("cut", F.greatest("cut", F.lit(1)))
            .withColumn("turn", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("cut")))
            .select("source", "shard", "passes", "cut", "chosen", "turn"))


def _chosen_before(word: Column, block_words: int) -> Column:
    """Words of chosen blocks before position ``word`` of the shard.

    Block ``k`` of ``cut`` is chosen where ``floor((k * chosen + turn) / cut)``
    steps up: ``chosen`` blocks, evenly spread from a seeded ``turn``.
    """
    before = lambda k: F.floor((k * F.col("chosen") + F.col("turn")) / F.col("cut"))
    block = F.floor(word / block_words)
    partly = (before(block + 1) - before(block)) * (word - block * block_words)
    return (before(block) - before(F.lit(0))) * block_words + partly
