"""Benchmark passages in training documents, searched in a full-text index of each shard.

A window is a run of ``window_words`` consecutive words of a benchmark item; a
shorter item is one window.  Every window is searched in every shard of
documents, whole texts; the document words under any occurrence form the spans
to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_slices
from quarry.llm.phrase_index import PhraseIndex

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of texts with A-Z in lower case
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SPANS = "array<struct<first:int,last:int,start:int,end:int>>"


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window_words: int = 10, block_chars: int = 4 << 20,
) -> DataFrame:
    """What each row's whole text shares with the benchmark.

    Returns ``<id_col>``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (ids, as strings, of the items with an occurring window)
    and ``spans``: the hit stretches by first and last word, and as code points
    from ``start`` to ``end`` (exclusive).  Null and empty texts have no words;
    items without words match nothing, and items without an id are searched but
    not listed.  The benchmark is the query set: it is sent to the executors in
    blocks of about ``block_chars``, one pass over the documents each.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].alias("text")).where("text is not null")
    blocks = 1 + int(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    if blocks > 1:
        rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        hits = _search(rows, Windows([(r.item, r.text) for r in part.collect()], window_words))
        found = hits if found is None else found.unionAll(hits)
    if blocks > 1:
        found = found.groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")).drop("row")
        found = found.mapInArrow(_merged, found.schema)
    return found.withColumnRenamed("id", id_col)


class Windows:
    """The distinct windows of benchmark items, as word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        texts = _word_lists(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = pc.unique(texts.flatten())
        number = {word: i + 1 for i, word in enumerate(self.vocabulary.to_pylist())}
        owners: dict[tuple[int, ...], set[str]] = {}
        for (item, _), words in zip(items, texts.to_pylist()):
            numbers = tuple(number[w] for w in words)
            for start in range(max(1, len(numbers) - window_words + 1) if numbers else 0):
                owners.setdefault(numbers[start:start + window_words], set()).update([item] if item is not None else [])
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for window in owners:
            by_length.setdefault(len(window), []).append(window)
        self.groups = [(np.array(group), [sorted(owners[w]) for w in group]) for group in by_length.values()]


def _search(rows: DataFrame, windows: Windows) -> DataFrame:
    extra = [c for c in rows.columns if c != "text"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = search_texts(batch.column("text"), windows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in extra), *found], names=[*extra, "n_words", "n_hit", "items", "spans"])

    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in extra)
    return rows.mapInArrow(search, f"{kinds}n_words bigint, n_hit bigint, items array<string>, spans {SPANS}")


def search_texts(texts: pa.Array, windows: Windows) -> list[pa.Array]:
    """``n_words``, ``n_hit``, ``items`` and ``spans`` of one shard's texts."""
    lists = _word_lists(texts)
    coded = lists.flatten().dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, windows.vocabulary), -1).to_numpy(zero_copy_only=False) + 1
    n_words = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(n_words) - n_words + np.arange(len(n_words))  # a break follows each text
    words = np.zeros(int(n_words.sum()) + len(n_words), np.int64)
    inside = np.ones(len(words), bool)
    inside[starts + n_words] = False
    if len(coded):
        words[inside] = known[coded.indices.to_numpy()]

    # Of neighbouring breaks one is enough.
    needed = (words > 0) | np.concatenate([[True], words[:-1] > 0])
    places = np.flatnonzero(needed)
    index = PhraseIndex(words[needed], len(windows.vocabulary) + 1)
    change, items = np.zeros(len(words) + 1, np.int64), [set() for _ in range(len(n_words))]
    for phrases, owners in windows.groups:
        low, high = index.search(phrases)
        count = high - low
        phrase = np.repeat(np.arange(len(phrases)), count)
        at = places[index.locate(np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum()))]
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.shape[1], -1)
        text = np.searchsorted(starts, at, "right") - 1
        for pair in np.unique(text << 32 | phrase).tolist():
            items[pair >> 32].update(owners[pair & 0xFFFFFFFF])
    hit = np.cumsum(change[:-1]) > 0
    n_hit = np.add.reduceat(hit, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    spans = [_spans(texts[i].as_py(), hit[starts[i]:starts[i] + n_words[i]]) if n_hit[i] else [] for i in range(len(n_words))]
    return [pa.array(n_words), pa.array(n_hit), pa.array([sorted(s) for s in items], pa.list_(pa.string())), _span_array(spans)]


def _word_lists(texts: pa.Array) -> pa.ListArray:
    """Words of each text, A-Z in lower case."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), NOT_WORD)
    words = lists.flatten()
    full = pc.not_equal(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(full))


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Stretches of hit words as (first, last, start, end)."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    places = [m.span() for m in WORD.finditer(text)]
    return [(a, b - 1, places[a][0], places[b - 1][1]) for a, b in edge.reshape(-1, 2).tolist()]


def _span_array(spans: list[list[tuple[int, int, int, int]]]) -> pa.Array:
    names = ("first", "last", "start", "end")
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in names]))
    return pa.array([[dict(zip(names, span)) for span in row] for row in spans], kind)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the touching spans that different blocks found, and count their words."""
    for batch in batches:
        rows = []
        for spans in batch.column("spans").to_pylist():
            out: list[tuple[int, int, int, int]] = []
            for s in spans:
                if out and s["first"] <= out[-1][1] + 1:
                    if s["last"] > out[-1][1]:
                        out[-1] = (out[-1][0], s["last"], out[-1][2], s["end"])
                else:
                    out.append((s["first"], s["last"], s["start"], s["end"]))
            rows.append(out)
        n_hit = pa.array([sum(s[1] - s[0] + 1 for s in row) for row in rows], pa.int64())
        items = pa.array([sorted(i) for i in batch.column("items").to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_words"), n_hit, items, _span_array(rows)],
                                         names=["id", "n_words", "n_hit", "items", "spans"])


def without_hits(docs: DataFrame, hits: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the hit spans cut out of their texts; ``hits`` has one row for each id."""
    cuts = hits.where("n_hit > 0").select(F.col(id_col).alias("id"), F.col("spans").alias("cuts"))
    whole, spans = docs[text_col], cuts["cuts"]
    # From the end of each span to the start of the next one.
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(whole)))
    parts = F.zip_with(starts, ends, lambda a, b: F.substring(whole, a + 1, b - a))
    text = F.when(spans.isNull(), whole).otherwise(F.array_join(parts, ""))
    return docs.join(cuts, docs[id_col] == cuts["id"], "left").select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
