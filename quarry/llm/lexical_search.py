"""Ranked lexical search of a whole corpus for a set of query items, without an index of the corpus.

All terms of the items go into one Aho-Corasick automaton, each guarded by a
space on both sides, and the automaton is broadcast.  A scan of the texts, with
everything that is no term character turned into spaces, then meets each whole
term once for every time it occurs.  A term's number leads to the items that
have it, and so to their scores.  Each task keeps the best documents of every
item; only those are shuffled.

Items are taken in blocks of bounded size, so neither the driver nor a worker
ever holds more than one block's automaton.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_slices

# Bytes as the search sees them: digits, letters in lower case and all of UTF-8 beyond ASCII; the rest are spaces.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))
SPACE = 32
BLOCK_BYTES = 1 << 21  # of item texts searched at once
CELLS = 1 << 21  # scores held at a time


@dataclass
class Block:
    """Some items and their terms; ``postings`` of a term are the items that have it, with its repeats there."""

    items: list
    terms: list[bytes]
    starts: np.ndarray
    postings: np.ndarray
    repeats: np.ndarray


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``top`` documents of each item by a saturating term-frequency score in whole numbers.

    Returns ``<item_col>``, ``rank`` (from 1), ``<id_col>`` and ``score`` (above
    0).  Equal scores go by ascending document id, a missing id last; repeated
    rows are ranked like any other.  Null and empty texts have no terms and are
    never found.  Repeated rows of ``items`` count once; different texts of one
    item are searched together.  Rarity of terms and lengths of documents are
    taken over all of ``docs``.
    """
    doc_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    wanted = items.select(items[item_col].alias("item"), items[item_text_col].alias("text")).distinct().orderBy("item", "text")
    found = [_best(rows, block, top, doc_type, item_type) for block in _blocks(wanted, block_bytes)]
    empty = docs.sparkSession.createDataFrame([], f"item {item_type}, doc {doc_type}, score bigint")
    best = functools.reduce(DataFrame.unionAll, found, empty)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _blocks(items: DataFrame, size: int) -> Iterator[Block]:
    """Items in order, a whole one at least in each block; the driver reads one partition at a time."""
    held: dict = {}
    volume = 0
    for row in items.toLocalIterator():
        if volume >= size and row.item not in held:
            yield _block(held)
            held, volume = {}, 0
        held.setdefault(row.item, Counter()).update(terms_of(row.text))
        volume += len(row.text or "")
    if held:
        yield _block(held)


def _block(held: dict) -> Block:
    terms = sorted(set(chain.from_iterable(held.values())))
    number = {term: i for i, term in enumerate(terms)}
    pairs = sorted((number[t], i, n) for i, counts in enumerate(held.values()) for t, n in counts.items())
    term, item, repeats = np.array(pairs, np.int64).reshape(-1, 3).T
    return Block(list(held), terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, repeats)


def _best(rows: DataFrame, block: Block, top: int, doc_type: str, item_type: str) -> DataFrame:
    """``item``, ``doc`` and ``score`` of the best documents that each task found for the block's items."""
    context = rows.sparkSession.sparkContext
    finder = context.broadcast(automaton(block.terms))
    counts = stored(rows.mapInArrow(lambda batches: _count(batches, finder.value, len(block.terms)),
                                    f"doc {doc_type}, n bigint, terms array<int>, tf array<int>"), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(block.terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    shared = context.broadcast((block, weight))
    numbered = counts.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _rank(batches, *shared.value, total[0], total[1], top), f"item int, doc {doc_type}, score bigint")
    names = rows.sparkSession.createDataFrame(list(enumerate(block.items)), f"item int, name {item_type}")
    return numbered.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "doc", "score")


def automaton(terms: list[bytes]):
    """Finds each term between two spaces; neighbours may share a space."""
    import ahocorasick

    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def _count(batches: Iterator[pa.RecordBatch], finder, vocabulary: int) -> Iterator[pa.RecordBatch]:
    """All terms of each document, and how often each item term stands in it."""
    for batch in text_slices(batches):
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        text = b"".join(chain.from_iterable((b" ", t, b" ") for t in texts)).translate(FOLD)
        ends = np.cumsum([len(t) + 2 for t in texts])
        visible = np.frombuffer(text, np.uint8) != SPACE
        begun = np.flatnonzero(visible[1:] & ~visible[:-1])
        n = np.diff(np.searchsorted(begun, ends), prepend=0)
        met = np.zeros((0, 2), np.int64)
        if vocabulary:
            met = np.fromiter(chain.from_iterable(finder.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
        doc = np.searchsorted(ends, met[:, 0], "right")
        key, tf = np.unique(doc * max(vocabulary, 1) + met[:, 1], return_counts=True)
        bounds = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * max(vocabulary, 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(c.astype(np.int32))) for c in (key % max(vocabulary, 1), tf)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(n.astype(np.int64)), *lists], names=["doc", "n", "terms", "tf"])


def _rank(batches: Iterator[pa.RecordBatch], block: Block, weight: np.ndarray, documents: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """Scores of all documents for all items of the block, of which the task's best for each item are kept."""
    items = len(block.items)
    least = np.ones(items, np.int64)  # what a document must score to count, for each item
    held: list[pa.Table] = []
    for batch in batches:
        lists = batch.column("terms")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
        bounds -= bounds[0]
        n = batch.column("n").to_numpy()
        norm = 75 + np.array([25 * int(x) * documents // length for x in n], np.int64)
        doc = np.repeat(np.arange(len(n)), np.diff(bounds))
        gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[doc]))
        having = block.starts[term + 1] - block.starts[term]
        work = np.concatenate([[0], np.cumsum(having)])[bounds]
        first = 0
        while first < len(n):
            last = min(first + max(1, CELLS // items), int(np.searchsorted(work, work[first] + CELLS, "right")) - 1, len(n))
            last = max(last, first + 1)
            part = slice(bounds[first], bounds[last])
            count = having[part]
            at = np.repeat(block.starts[term[part]] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            scores = np.zeros((last - first) * items, np.int64)
            np.add.at(scores, np.repeat((doc[part] - first) * items, count) + block.postings[at], np.repeat(gain[part], count) * block.repeats[at])
            which, item = np.nonzero(scores.reshape(-1, items) >= least)
            if len(which):
                held.append(pa.table({"item": item.astype(np.int32), "doc": batch.column("doc").take(pa.array(which + first)),
                                      "score": scores.reshape(-1, items)[which, item]}))
            if sum(t.num_rows for t in held) > 4 * top * items:
                held = [_first(held, top)]
                full = held[0]["item"].to_numpy(), held[0]["score"].to_numpy()
                enough = np.bincount(full[0], minlength=items) >= top
                worst = np.full(items, np.iinfo(np.int64).max)
                np.minimum.at(worst, *full)
                least = np.where(enough, worst, 1)
            first = last
    if held:
        yield from _first(held, top).to_batches()


def _first(held: list[pa.Table], top: int) -> pa.Table:
    """The ``top`` rows of each item."""
    rows = pa.concat_tables(held).sort_by([("item", "ascending"), ("score", "descending"), ("doc", "ascending")]).combine_chunks()
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))
