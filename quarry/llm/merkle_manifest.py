"""A Merkle manifest of a dataset: one root hash, and for every row the proof that it belongs to it.

Rows are the leaves of one binary tree for each group (a language, say), and
the groups' roots are the leaves of a last one, whose root stands for the whole
dataset.  Trees are cut into superblocks of ``2 ** levels`` neighbours.  On the
way up, each superblock is reduced to its top node, and these tops are the next
and much smaller layer.  On the way down, the nodes of a layer are cogrouped by
superblock with the outer nodes that their proofs need above it; one function
then finishes the local reduction, joins the proofs and folds them.  No task
holds more than one superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored

LEVELS = 12
ALONE, RIGHT, LEFT = b"0", b"1", b"2"  # where a step's sibling stands; a step is this mark and the sibling's digest, if any
DIGEST = 64  # hexadecimal digits
PATH = "tree bigint, at bigint, digest string, steps binary, subroot string, root string"


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes, so that no two rows read the same; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(
    docs: DataFrame, fields: Sequence[str | Column], claimed: Sequence[str | Column] | None = None,
    id_col: str = "doc_id", tree_col: str = "lang", levels: int = LEVELS,
) -> DataFrame:
    """Leaf, proof and roots of every row; ``claimed`` are the fields as somebody states them, to be checked.

    A leaf is the ``row_hash`` of ``fields``.  The leaves of each ``tree_col``
    value stand in ascending ``id_col``, a missing id first, and rows of one id
    in order of their leaves.  Every two neighbours become the hash of both
    digests, a last single one the hash of its own, until one is left: the
    subroot.  Subroots, in order of ``tree_col`` with null first, give the root
    in the same way.

    Returns ``<id_col>``, ``leaf``, ``subroot``, ``root``, ``proof`` (the
    siblings' digests in a row, from the leaf up) and ``folded_root``: what the
    claimed leaf and the proof give, which is ``root`` only if the claim is
    true.  Digests are hexadecimal text.  Repeated rows are leaves of their own;
    an empty table gives no rows.
    """
    columns = lambda names: [docs[c] if isinstance(c, str) else c for c in names]
    leaf = row_hash(*columns(fields))
    rows = docs.select(docs[id_col].alias("id"), docs[tree_col].alias("group"), leaf.alias("digest"),
                       (row_hash(*columns(claimed)) if claimed is not None else leaf).alias("claim"))
    kind = rows.schema["id"].dataType.simpleString()
    leaves, largest, groups = _placed(stored(rows, "leaves"))

    layers = _layers(leaves.select("tree", "at", "total", "digest"), largest, levels)
    crown = _layers(stored(layers[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"),
                                             F.lit(groups).cast("bigint").alias("total"), "digest"), "subroots"), groups, levels)
    top = crown[-1].select("tree", "at", "digest", F.lit(b"").alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _descend(top, crown[:-1], levels)
    # Each group's subroot: the path above it holds for all nodes of its tree.
    paths = paths.select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "digest", "steps", F.col("digest").alias("subroot"), "root")
    paths = _descend(paths, layers[1:-1], levels)

    def finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outer.iloc[0]
        found = []
        for claim, steps in zip(nodes["claim"], _local_steps(nodes, levels)):
            steps += above["steps"]
            found.append((b"".join(s for _, s in _read(steps)).decode(), _fold(claim, steps)))
        proof, folded = zip(*found)
        return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof": proof, "folded_root": folded})

    proven = _by_block(leaves, levels).cogroup(_by_block(paths, 0)).applyInPandas(
        finish, f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string")
    return proven.withColumnRenamed("id", id_col)


def _placed(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows with the number of their tree, their place in it and its size; the largest size and the number of trees.

    Rows are sorted over all tasks, and a table with one row for each task and
    group says where that task's part of the group begins.
    """
    order = ["group", "id", "digest", "claim"]
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    ranged = ranged.withColumn("part", F.shiftright("row", 33))
    runs = ranged.groupBy("part", "group").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("size").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select(
        F.col("part").alias("of_part"), F.col("group").alias("of_group"), (before - F.col("first")).alias("shift"), F.sum("size").over(group).alias("total"),
        (F.dense_rank().over(Window.orderBy("group")) - 1).cast("bigint").alias("tree")), "runs")
    most = runs.agg(F.max("total"), F.max("tree")).first()
    placed = ranged.join(runs, (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group")))
    return placed.select("id", "claim", "tree", (F.col("row") + F.col("shift")).alias("at"), "total", "digest"), most[0] or 0, (most[1] or 0) + 1


def _layers(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """``nodes``, the tops of their superblocks, the tops of those and so on, until each tree has one node."""
    layers = [nodes]
    while largest > 1:
        tops = _by_block(layers[-1], levels).applyInPandas(lambda n: _top(n, levels), "tree bigint, at bigint, total bigint, digest string")
        layers.append(stored(tops, "superblocks"))
        largest = -(-largest >> levels)
    return layers


def _descend(paths: DataFrame, layers: list[DataFrame], levels: int) -> DataFrame:
    """The paths to the root of the nodes in the first of ``layers``, from those of the layer above the last one."""

    def extend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outer.iloc[0]
        steps = [s + above["steps"] for s in _local_steps(nodes, levels)]
        return nodes[["tree", "at", "digest"]].assign(steps=steps, subroot=above["subroot"], root=above["root"])

    for nodes in reversed(layers):
        paths = stored(_by_block(nodes, levels).cogroup(_by_block(paths, 0)).applyInPandas(extend, PATH), "proofs")
    return paths


def _by_block(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.shiftright("at", levels)).groupBy("tree", "block")


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _reduction(nodes: pd.DataFrame, levels: int) -> Iterator[list[str]]:
    """A superblock's digests, level by level up to its top."""
    digests = nodes["digest"].tolist()
    yield digests
    for _ in range(min(levels, (int(nodes["total"].iloc[0]) - 1).bit_length())):
        digests = [_hash(digests[i:i + 2]) for i in range(0, len(digests), 2)]
        yield digests


def _top(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    *_, (digest,) = _reduction(nodes, levels)
    first = nodes.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] >> levels], "total": [-(-int(first["total"]) >> levels)], "digest": [digest]})


def _local_steps(nodes: pd.DataFrame, levels: int) -> list[bytes]:
    """Of every node of a superblock, the steps up to the top."""
    *below, _ = _reduction(nodes, levels)
    steps = [b""] * len(nodes)
    for level, digests in enumerate(below):
        marks = [ALONE if i ^ 1 >= len(digests) else (LEFT if i & 1 else RIGHT) + digests[i ^ 1].encode() for i in range(len(digests))]
        steps = [s + marks[i >> level] for i, s in enumerate(steps)]
    return steps


def _read(steps: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(steps):
        mark = steps[at:at + 1]
        end = at + 1 if mark == ALONE else at + 1 + DIGEST
        yield mark, steps[at + 1:end]
        at = end


def _fold(digest: str, steps: bytes) -> str:
    """The root that a leaf and its proof lead to."""
    now = digest.encode()
    for mark, sibling in _read(steps):
        now = sha256(sibling + now if mark == LEFT else now + sibling).hexdigest().encode()
    return now.decode()
