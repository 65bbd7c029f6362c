"""Near duplicates by SimHash fingerprints, found exactly with vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles.  A tree of vantage points splits the distinct fingerprints by
their Hamming distance to a point.  By the triangle inequality, two
fingerprints within ``most_bits`` of each other have distances to any point
that differ by no more, so a search enters the other side of a split only near
its boundary.

Fingerprints first meet by equal parts: of ``most_bits + 1`` parts, two near
fingerprints share one exactly, so each goes to as many shards however large
the corpus is.  Where very many share a part, the top of a tree, grown on a
sample of them, splits their shard; a fingerprint near a boundary also visits
the shards beyond it.  In each shard the tree goes on down to small leaves,
where distances are counted.  A shard reports a spanning set of its links,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_slices
from quarry.llm.components import connected_components

SEED = 42
LEAF = 256
SMALL = 16  # shards of so many fingerprints are compared side by side


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = 3,
    shard_rows: int = 1 << 18,
) -> DataFrame:
    """The near-duplicate component of every row.

    Returns ``<id_col>``, ``fingerprint`` (a long) and ``component_id``: the
    smallest id reachable over links of ``most_bits`` differing bits or fewer,
    itself included.  Texts without words, null ones too, have fingerprint 0
    and are linked like any other.  Repeated rows share a component; rows
    without an id belong to components but do not name them.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    roots = stored(connected_components(near_links(nodes, most_bits, shard_rows)), "roots")
    named = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    components = named.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = stored(named.join(components, "root").select("fingerprint", "component_id"), "components")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``<id_col>`` and ``fingerprint`` of every row's whole text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text of fewer than ``shingle_words`` words is one shingle.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mark, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit majority of the XXH64 hashes of all shingles, repeats included."""
    from xxhash import xxh64_intdigest as digest

    words = (text or "").encode().lower().split()  # of bytes, both are ASCII only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, count = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = words[start:start + (1 << 16) + width - 1]
        hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(width)))], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * count > total).view("<u8")[0])


@dataclass
class Node:
    """A split by distance to ``point``: up to ``radius`` to the inner side.  Leaves have a number instead."""

    leaf: int = -1
    point: int = 0
    radius: int = 0
    inner: Node | None = None
    outer: Node | None = None


def grow_tree(sample: np.ndarray, leaves: int) -> Node:
    """A tree over the distinct fingerprints ``sample`` with about ``leaves`` leaves, numbered from 0."""
    numbers = iter(range(len(sample) + 1))

    def grow(points: np.ndarray, wanted: int) -> Node:
        if wanted > 1 and len(points) > 1:
            point, radius, inside = split(points)
            if inside.any() and not inside.all():
                return Node(point=point, radius=radius, inner=grow(points[inside], wanted // 2),
                            outer=grow(points[~inside], wanted - wanted // 2))
        return Node(leaf=next(numbers))

    return grow(sample, leaves)


def split(points: np.ndarray) -> tuple[int, int, np.ndarray]:
    """A vantage point, the median distance to it, and which points lie within that."""
    point = points[len(points) // 2]
    distance = np.bitwise_count(points ^ point)
    radius = int(np.partition(distance, (len(points) - 1) // 2)[(len(points) - 1) // 2])
    return int(point), radius, distance <= radius


def deal(tree: Node, points: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (index, leaf, at home) of every point: its own leaf, and the higher-numbered leaves near it."""
    out: list[tuple[np.ndarray, int, np.ndarray]] = []

    def down(node: Node, index: np.ndarray, home: np.ndarray) -> None:
        if not len(index):
            return
        if node.leaf >= 0:
            out.append((index, node.leaf, home))
            return
        distance = np.bitwise_count(points[index] ^ np.uint64(node.point)).astype(np.int64)
        inside = distance <= node.radius
        inner, outer = distance - most_bits <= node.radius, distance + most_bits > node.radius
        down(node.inner, index[inner], (home & inside)[inner])
        down(node.outer, index[outer], (home & ~inside)[outer])

    down(tree, np.arange(len(points)), np.ones(len(points), bool))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    index, home = np.concatenate([o[0] for o in out]), np.concatenate([o[2] for o in out])
    leaf = np.repeat([o[1] for o in out], [len(o[0]) for o in out])
    own = np.zeros(len(points), np.int64)
    own[index[home]] = leaf[home]
    needed = home | (leaf > own[index])  # of two neighbours, the one at the lower leaf visits the other
    return index[needed], leaf[needed], home[needed]


def parts_of(fingerprint: Column, most_bits: int) -> Column:
    """Keys of the ``most_bits + 1`` parts of a fingerprint, of which two near ones share at least one."""
    edges = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(mask).cast("bigint"))) for i, mask in enumerate(signed)))


def near_links(nodes: DataFrame, most_bits: int, shard_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the distinct fingerprints of ``nodes`` within ``most_bits``, directly or by others."""
    keyed = nodes.select(F.explode(parts_of(F.col("fingerprint"), most_bits)).alias("part"), "fingerprint")
    crowded = stored(keyed.groupBy("part").count().where(F.col("count") > shard_rows), "crowded-parts")
    # For each shard of a crowded part, about 128 fingerprints.
    drawn = keyed.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(min(1.0, 128 / shard_rows) * (1 << 30)))
    samples = drawn.join(crowded, "part").groupBy("part", "count").agg(F.collect_set("fingerprint").alias("points")).collect()
    trees = {r.part: grow_tree(np.sort(np.array(r.points, np.int64)).view(np.uint64), -(-r["count"] // shard_rows)) for r in samples}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, split_parts = ["part", "leaf", "fingerprint", "home"], np.array(list(trees), np.int64)
        for batch in batches:
            part, points = (batch.column(c).to_numpy() for c in ("part", "fingerprint"))
            whole = ~np.isin(part, split_parts)
            rows = [part[whole], np.zeros(whole.sum(), np.int32), points[whole], np.ones(whole.sum(), bool)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=names)
            for one in np.unique(part[~whole]):
                some = points[part == one]
                index, leaf, home = deal(trees[one], some.view(np.uint64), most_bits)
                rows = [np.full(len(index), one), leaf.astype(np.int32), some[index], home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=names)

    dealt = keyed.mapInArrow(spread, "part bigint, leaf int, fingerprint bigint, home boolean")
    shards = dealt.repartition("part", "leaf").sortWithinPartitions("part", "leaf", F.desc("home"), "fingerprint")
    return shards.mapInArrow(lambda batches: _links(batches, most_bits), "a bigint, b bigint")


def _links(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of whole shards, many small ones at a time."""
    held: list[pa.RecordBatch] = []

    def found(rows: pa.Table) -> pa.RecordBatch:
        points, home = rows["fingerprint"].to_numpy().view(np.uint64), rows["home"].to_numpy()
        bounds = np.append(_shard_starts(rows), len(points))
        size = np.diff(bounds)
        parent, shard = np.arange(len(points)), np.repeat(np.arange(len(size)), size)
        small = size <= SMALL
        for apart in range(1, int(size[small].max(initial=1))):
            one = np.flatnonzero((shard[apart:] == shard[:-apart]) & small[shard[apart:]])
            one = one[np.bitwise_count(points[one] ^ points[one + apart]) <= most_bits]
            unite(parent, one, one + apart)
        for k in np.flatnonzero(~small):
            part = slice(bounds[k], bounds[k + 1])
            parent[part] = bounds[k] + spanning_links(points[part], int(home[part].sum()), most_bits)
        root = find(parent, np.arange(len(points)))
        linked = root != np.arange(len(points))
        return pa.RecordBatch.from_arrays([pa.array(points[linked].view(np.int64)), pa.array(points[root[linked]].view(np.int64))], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 1 << 16:
            rows = pa.Table.from_batches(held)
            last = int(_shard_starts(rows)[-1])  # the last shard may go on in the next batch
            if last:
                yield found(rows.slice(0, last))
                held = rows.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield found(pa.Table.from_batches(held))


def _shard_starts(rows: pa.Table) -> np.ndarray:
    part, leaf = rows["part"].to_numpy(), rows["leaf"].to_numpy()
    return np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (leaf[1:] != leaf[:-1])))


def spanning_links(points: np.ndarray, at_home: int, most_bits: int) -> np.ndarray:
    """For each point the first one of its group, over links from any point to the first ``at_home`` ones."""
    parent = np.arange(len(points))

    def down(data: np.ndarray, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if len(data) > LEAF:
            point, radius, inside = split(points[data])
            if not inside.all():
                distance = np.bitwise_count(points[queries] ^ np.uint64(point)).astype(np.int16)
                down(data[inside], queries[distance - most_bits <= radius])
                down(data[~inside], queries[distance + most_bits > radius])
                return
        step = max(1, (1 << 20) // len(data))
        for start in range(0, len(queries), step):
            some = queries[start:start + step]
            q, d = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[data]) <= most_bits)
            unite(parent, some[q], data[d])

    if at_home:
        down(np.arange(at_home), np.arange(len(points)))
    return find(parent, np.arange(len(points)))


def find(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Roots of ``of``, with the paths to them shortened."""
    root = parent[of]
    while True:
        above = parent[root]
        if np.array_equal(above, root):
            parent[of] = root
            return root
        root = above


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; a group's root is its smallest member."""
    keep = a != b
    a, b = a[keep], b[keep]
    while len(a):
        a, b = find(parent, a), find(parent, b)
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        parent[b] = a  # of several, one wins; the others are joined in the next turn
