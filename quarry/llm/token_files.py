"""Token ids of documents in flat binary files, with succinct document boundaries.

A folder of token files holds one long array of token ids, cut into segments
of whole documents in ascending document id.  Each file is one segment:

* ``HEAD``: magic and version, bytes per id, place among the segments,
  token ids, documents, documents without an id, smallest document id, and the
  bytes of the two coded sequences.  Its numbers are big-endian, so that SQL
  can read them with ``conv(hex(substring(...)))``;
* document ends (offsets into the array), Elias-Fano coded;
* document ids less the smallest, Elias-Fano coded;
* the ids, little-endian, and a closing newline.

Spark writes the files through its committed output, so a lost executor or a
repeated task leaves no partial or double segment, on any store.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import elias_fano
from quarry.llm.common import text_slices

MAGIC = b"QTF1"
HEAD = struct.Struct(">4sBQQQQqQQ")
# Ids of one segment, about; a longer document is still one segment.
SEGMENT_TOKENS = 16 << 20
# Words whose ids a task remembers.
KNOWN_WORDS = 1 << 20

# A text is cut before each single space between two visible characters.  Byte-level splitting puts a space at the
# start of a token, so these cuts never fall inside one.  Texts with other spacing are encoded in one piece.
ODD_SPACING = r"^ | $| [\s\pZ\x{85}\x{1c}-\x{1f}]|[\s\pZ\x{85}\x{1c}-\x{1f}] "


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode every row's whole text and write the ids, ``end_id`` after each document, to a new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read.  A null or empty text is just ``end_id``.  Rows without a document id
    come first; repeated document ids are kept as documents of their own.  An
    empty table gives an empty folder.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    ordered = rows.repartitionByRange(F.col("id")).sortWithinPartitions("id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)  # of this task only: workers live on, and its words would fill their memory
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        part, number, parts, held = TaskContext.get().partitionId(), 0, [], 0
        for batch in text_slices(batches):
            ids, lengths = encoder.encode(batch.column("text"), end_id)
            parts.append((batch.column("id"), lengths, ids.astype(f"<u{width}")))
            held += len(ids)
            if held >= segment_tokens:
                yield _row(segment(parts, width, part << 32 | number))
                number, parts, held = number + 1, [], 0
        if parts:
            yield _row(segment(parts, width, part << 32 | number))

    segments = ordered.mapInArrow(encode, "segment binary")
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids``: the document's ids as little-endian unsigned
    32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("bigint")
    # Where each segment begins in the whole array: two numbers a file, which the driver lists anyway.
    sizes = files.select(number(6).alias("segment"), number(14).alias("size")).orderBy("segment").toPandas()
    places = sizes["segment"].to_numpy(np.int64)
    before = sizes["size"].to_numpy(np.int64).cumsum() - sizes["size"].to_numpy(np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                part = Segment(content.as_buffer())
                yield from _documents(part, int(before[np.searchsorted(places, part.place)]))

    return files.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def segment(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]], width: int, place: int) -> bytes:
    """One file's bytes from batches of (document ids, tokens of each, token ids)."""
    doc_ids = pa.chunked_array([p[0] for p in parts]).combine_chunks()
    known = doc_ids.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
    least = int(known[0]) if len(known) else 0
    ends = elias_fano.encode(np.cumsum(np.concatenate([p[1] for p in parts])))
    names = elias_fano.encode((known - least).view(np.uint64))
    tokens = sum(len(p[2]) for p in parts)
    head = HEAD.pack(MAGIC, width, place, tokens, len(doc_ids), doc_ids.null_count, least, len(ends), len(names))
    return b"".join([head, ends, names, *(p[2].tobytes() for p in parts)])


class Segment:
    """Random access to the documents of one token file."""

    def __init__(self, data: bytes):
        magic, width, self.place, self.tokens, self.n, self.nulls, self.least, ends, names = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEAD.size
        self.ends = elias_fano.Sequence(memoryview(data)[at:at + ends])
        self.names = elias_fano.Sequence(memoryview(data)[at + ends:at + ends + names])
        self.ids = np.frombuffer(data, f"<u{width}", self.tokens, at + ends + names)

    def document(self, index: int) -> tuple[int | None, np.ndarray]:
        """Id and token ids of the document at ``index``."""
        start = self.ends[index - 1] if index else 0
        name = None if index < self.nulls else self.least + self.names[index - self.nulls]
        return name, self.ids[start:self.ends[index]]


def _documents(part: Segment, before: int) -> Iterator[pa.RecordBatch]:
    """A segment's documents, a few megabytes of ids at a time."""
    ends = part.ends.values().astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    known = (part.names.values().view(np.int64) + part.least).tolist()
    names = pa.array([None] * part.nulls + known, pa.int64())
    first = 0
    while first < part.n:
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + (2 << 20), "right")))
        ids = part.ids[starts[first]:ends[last - 1]].astype("<u4")
        bounds = (np.concatenate([[0], ends[first:last] - starts[first]]) * 4).astype(np.int32)
        blobs = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [names[first:last], pa.array(starts[first:last] + before), pa.array(ends[first:last] - starts[first:last]), blobs],
            names=["doc_id", "start", "n_tokens", "ids"])
        first = last


def _row(data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["segment"])


class Encoder:
    """Encodes batches of texts, each distinct word once while it is remembered.

    Remembered words are one Arrow array and their ids one flat array, a few dozen bytes a word.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        splitter = self.tokenizer.pre_tokenizer
        self.by_word = (self.tokenizer.normalizer is None and isinstance(splitter, pre_tokenizers.ByteLevel)
                        and not splitter.add_prefix_space and splitter.use_regex)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([ODD_SPACING, *added])  # texts that are encoded in one piece
        self.words, self.flat, self.lengths = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end_id`` after each text, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole) if self.by_word else pa.array([True] * len(texts))
        # A text that is not cut is one part; otherwise the first part lacks the space that the others begin with.
        parts = pc.split_pattern(texts, " ")
        sizes = np.diff(parts.offsets.to_numpy())
        if pc.any(whole).as_py():
            odd = whole.to_numpy(zero_copy_only=False)
            pieces = pa.chunked_array([pa.array([text.as_py()]) if o else p.values for text, o, p in zip(texts, odd, parts)]).combine_chunks()
            sizes = np.where(odd, 1, sizes)
        else:
            pieces = parts.flatten()
        firsts = np.cumsum(sizes) - sizes
        coded = pieces.dictionary_encode()
        index = coded.indices.to_numpy().astype(np.int64)
        # First parts have no space before them, so they are words of their own.
        lead, lead_index = np.unique(index[firsts], return_inverse=True)
        index[firsts] = len(coded.dictionary) + lead_index
        words = pa.concat_arrays([pc.binary_join_element_wise("", coded.dictionary, " "), coded.dictionary.take(pa.array(lead))])
        return _gather(*self._ids(words), index, firsts, sizes, end_id)

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A flat array of ids, and where in it each word's begin and how many they are."""
        place = pc.index_in(words, value_set=self.words)
        new = pc.is_null(place).to_numpy(zero_copy_only=False)
        at = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        if not new.any():
            return self.flat, (np.cumsum(self.lengths) - self.lengths)[at], self.lengths[at]
        at[new] = len(self.words) + np.arange(new.sum())
        fresh, flat, lengths = words.filter(pa.array(new)), [], []
        for start in range(0, len(fresh), 1 << 14):
            coded = self.tokenizer.encode_batch_fast(fresh[start:start + (1 << 14)].to_pylist(), add_special_tokens=False)
            ids = [c.ids for c in coded]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), "<u4", int(lengths[-1].sum())))
        flat, lengths = np.concatenate(flat), np.concatenate(lengths)
        all_flat, all_lengths = np.concatenate([self.flat, flat]), np.concatenate([self.lengths, lengths])
        short = pc.less(pc.binary_length(fresh), 64).to_numpy(zero_copy_only=False)  # others hardly come again
        if len(self.words) + short.sum() <= KNOWN_WORDS:
            self.words = pa.concat_arrays([self.words, fresh.filter(pa.array(short))])
            self.flat = np.concatenate([self.flat, flat[np.repeat(short, lengths)]])
            self.lengths = np.concatenate([self.lengths, lengths[short]])
        return all_flat, (np.cumsum(all_lengths) - all_lengths)[at], all_lengths[at]


def _gather(flat, starts, lengths, index, firsts, sizes, end_id):
    """Ids of the words at ``index`` in order, ``end_id`` after the last word of each text."""
    count = lengths[index]
    count[firsts + sizes - 1] += 1  # room for the end id
    ends = np.cumsum(count)
    at = np.repeat(starts[index] - (ends - count), count)
    at += np.arange(len(at))
    stops = ends[firsts + sizes - 1] - 1
    at[stops] = 0
    ids = flat[at] if len(flat) else np.zeros(len(at), "<u4")
    ids[stops] = end_id
    return ids, np.diff(stops, prepend=-1)
