"""Removal of long strings that the corpus repeats, within a document or across documents.

Every string of ``length`` bytes has an anchor: of the short grams in it, the
one with the least hash.  Equal strings have equal anchors at the same place,
so it is enough to compare passages with the same anchor gram, and only those
whose gram occurs again.  Passages are brought together by gram and aligned at
it; a column-wise suffix sort of the collection then gives the common prefixes,
and with them every string that occurs twice.  Grams only bring passages
together: what counts as equal is decided on the bytes.

A gram may stand in very many different passages, as a common short line does.
Its strings are then compared one by one, by a digest of the whole string, so
that only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.column_sort import ABSENT, repeated_starts
from quarry.llm.common import stored, text_slices

GRAM = 32
PIECE = 1 << 21  # bytes hashed at a time
COLLECTION = 1 << 15  # passages sorted together, about
DIGEST = 16  # bytes; passages are longer
STRINGS = 1 << 18  # strings digested at a time
PASSAGE = ["deal", "gram", "row", "first", "end", "left", "passage"]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, crowd: int = COLLECTION) -> DataFrame:
    """Cut every byte under a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; a null text is empty.  Returns one row for each input
    row: ``<id_col>``, ``n_bytes``, ``spans`` (the removed stretches, ``start``
    to ``end``, exclusive) and ``kept`` (the bytes that are left, in order; a cut
    may fall inside a character).  All occurrences go, the first one too.
    Repeated rows repeat each other's strings.  ``length`` is ``2 * GRAM`` or more.
    Strings of a gram that occurs more than ``crowd`` times are compared one by one.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[id_col], text).alias("row"), text.cast("binary").alias("text"))

    anchors = rows.select("row", "text").mapInArrow(lambda b: _anchor_rows(b, length), "gram bigint, row bigint, place bigint")
    # Written first, so that both sides of the join are shuffled for it and Spark can split a very common gram.
    again = stored(anchors.groupBy("gram").count().where("count > 1"), "repeated-grams")
    # Sets, as each copy of a repeated row brings the same anchors and, below, the same cuts.
    shared = anchors.join(again.select("gram", (F.col("count") > crowd).alias("crowded")), "gram").groupBy("row").agg(
        F.collect_set(F.struct("place", "gram", "crowded")).alias("anchors"))
    # Both joins with the texts take the same columns, so that Spark shuffles the texts once.
    passages = rows.join(shared, "row").select("id", "row", "text", "anchors").mapInArrow(
        lambda b: _passages(b, length), "deal bigint, gram bigint, row bigint, first bigint, end bigint, left int, passage binary")
    repeats = passages.repartition("deal").sortWithinPartitions("gram").mapInArrow(
        lambda b: _repeats(b, length), "row bigint, start bigint, end bigint")
    cuts = repeats.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.join(cuts, "row", "left").select("id", "row", "text", "cuts").mapInArrow(
        _cut, f"id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
    return out.withColumnRenamed("id", id_col)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    hashes = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    hashes ^= hashes >> np.uint64(29)
    step = 1
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9 + 2 * step) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        step *= 2
    return hashes


def anchors_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes in ``data``: gram, its place, and the first and last string start it stands for."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = gram_hashes(data)
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones the first
    width, count = length - GRAM + 1, len(data) - length + 1
    padded = np.full(-(-len(ranked) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    place = (np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], count) - 1
    return hashes[place[first]].view(np.int64), place[first], first, last


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``place`` packs the anchor's position and how far before it its first and last string start."""
    for batch in text_slices(batches):
        found = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for start in range(0, max(1, len(data) - length + 1), PIECE):
                gram, place, first, last = anchors_of(data[start:start + PIECE + length - 1], length)
                found.append((gram, np.full(len(gram), row), place + start << 20 | place - first << 10 | place - last))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["gram", "row", "place"])


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes under the strings of each shared anchor; ``left``: how far the anchor lies from their start.

    Copies are combined before the shuffle.  Where a slice of documents has a
    passage twice, all its strings are repeated: one copy goes on as a witness
    for other documents, without a row, and the rest are settled, without a
    gram or passage, and dealt out evenly.
    """
    for batch in text_slices(batches, size=4 << 20):
        lists = batch.column("anchors")
        places, grams, apart = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        count = np.diff(lists.offsets.to_numpy())
        at, left, right = places >> 20, places >> 10 & 1023, places & 1023
        first, end = at - left, at - right + length
        doc = np.repeat(np.arange(len(count)), count)
        rows = batch.column("row").to_numpy()[doc]
        texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
        if apart.any():
            yield from _strings(texts, doc[apart], rows[apart], first[apart], end[apart], length)
            doc, grams, rows, first, end, left = (c[~apart] for c in (doc, grams, rows, first, end, left))
        coded = pa.array([texts[d][a:b] for d, a, b in zip(doc.tolist(), first.tolist(), end.tolist())], pa.binary()).dictionary_encode()
        code = coded.indices.to_numpy()
        settled = np.bincount(code, minlength=len(coded.dictionary))[code] > 1
        one = np.sort(np.unique(code, return_index=True)[1])  # of each passage, the first copy
        columns = [grams[one], grams[one], rows[one], first[one], end[one], left[one].astype(np.int32)]
        columns = [pa.array(c, mask=settled[one] if i == 2 else None) for i, c in enumerate(columns)]
        yield pa.RecordBatch.from_arrays([*columns, coded.dictionary.take(pa.array(code[one]))], names=PASSAGE)
        yield _settled(rows[settled], first[settled], end[settled])


def _settled(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    none = lambda kind: pa.nulls(len(rows), kind)
    return pa.RecordBatch.from_arrays([pa.array(rows + first), none(pa.int64()), pa.array(rows), pa.array(first), pa.array(end),
                                       none(pa.int32()), none(pa.binary())], names=PASSAGE)


def _strings(texts: list[bytes], doc: np.ndarray, rows: np.ndarray, first: np.ndarray, end: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """The single strings of passages, each with a digest as its passage and gram; copies are combined like those of passages."""
    step = max(1, STRINGS // length)
    for at in range(0, len(doc), step):
        part = slice(at, at + step)
        count = end[part] - first[part] - length + 1
        start = np.repeat(first[part] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        text, row = np.repeat(doc[part], count), np.repeat(rows[part], count)
        coded = pa.array([blake2b(texts[d][a:a + length], digest_size=DIGEST).digest() for d, a in zip(text.tolist(), start.tolist())],
                         pa.binary()).dictionary_encode()
        code = coded.indices.to_numpy()
        settled = np.bincount(code)[code] > 1
        one = np.unique(code, return_index=True)[1]
        gram = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.int64)[::DIGEST // 8]
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram), pa.array(gram), pa.array(row[one], mask=settled[one]), pa.array(start[one]), pa.array(start[one] + length),
             pa.array(np.zeros(len(one), np.int32)), coded.dictionary], names=PASSAGE)
        text, row, start = text[settled], row[settled], start[settled]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))  # strings side by side are one stretch
        last = np.append(new[1:], len(start))[: len(new)] - 1
        yield _settled(row[new], start[new], start[last] + length)


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches that are repeated, from passages in order of their gram; a gram's passages are compared together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        settled = batch.filter(batch.column("gram").is_null())
        yield settled.select(["row", "first", "end"]).rename_columns(["row", "start", "end"])
        held.append(batch.slice(settled.num_rows))  # rows without a gram come first
        if sum(b.num_rows for b in held) >= COLLECTION:
            whole = pa.Table.from_batches(held).combine_chunks()
            gram = whole["gram"].to_numpy()
            done = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on in the next batch
            if done:
                yield from _repeats_of(whole.slice(0, done), length)
                held = whole.slice(done).to_batches()
    if held:
        yield from _repeats_of(pa.Table.from_batches(held), length)


def _repeats_of(passages: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    single = pc.equal(pc.binary_length(passages["passage"]), DIGEST)
    if pc.any(single).as_py():
        strings = passages.filter(single).combine_chunks()
        code = strings["passage"].combine_chunks().dictionary_encode().indices.to_numpy()
        found = strings.filter(pa.array(np.bincount(code)[code] > 1)).select(["row", "first", "end"]).rename_columns(["row", "start", "end"])
        yield from found.filter(found["row"].is_valid()).to_batches()
        passages = passages.filter(pc.invert(single))
    if not passages.num_rows:
        return
    passages = passages.combine_chunks()
    most = length - GRAM  # farthest that an anchor lies from its passage's start
    left, texts = passages["left"].to_numpy().astype(np.int64), passages["passage"].combine_chunks()
    data, offsets = np.frombuffer(texts.buffers()[2], np.uint8), np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    size = np.diff(offsets).astype(np.int64)
    table = np.full((most + length, len(size)), ABSENT, np.uint8)
    passage = np.repeat(np.arange(len(size)), size)
    column = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1] - (most - left), size)
    table[column, passage] = data[offsets[0]:offsets[-1]]
    own = np.arange(most + 1)[:, None] - (most - left)  # start within the passage
    found = repeated_starts(table, length) & (own >= 0) & (own <= size - length)
    edges = np.diff(found.T.astype(np.int8), axis=1, prepend=0, append=0)
    which, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    first = passages["first"].to_numpy()[which] - (most - left[which])
    rows = passages["row"].combine_chunks().take(pa.array(which))
    out = pa.RecordBatch.from_arrays([rows, pa.array(first + start), pa.array(first + end - 1 + length)], names=["row", "start", "end"])
    yield out.filter(rows.is_valid())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in text_slices(batches):
        spans, kept, sizes = [], [], []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted((c["start"], c["end"]) for c in cuts or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            bounds = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                         names=["id", "n_bytes", "spans", "kept"])
