"""Language identification by compression: the language whose dictionary compresses a text best.

Each language has a raw-content zstandard dictionary cut from sample texts.  A
text is compressed, in lower case, with every dictionary; words and endings of its own language
are found there and cost little.  The score is the relative saving of the best
over the second best; a narrow margin is a rejection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_slices

UNKNOWN = "und"
LETTER = r"\p{L}"


def language_dictionaries(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    samples: int = 256, dictionary_bytes: int = 400_000,
) -> dict[str, bytes]:
    """A raw-content dictionary for each language of the labelled ``docs``.

    The sample is bounded: for each of ``samples`` hash buckets of a language,
    the document with the least hash, cut to its share of
    ``dictionary_bytes``.  Rows without a language or text are left out.
    """
    rows = docs.where(docs[lang_col].isNotNull() & (F.length(docs[text_col]) > 0)).select(
        docs[lang_col].alias("lang"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    order = F.xxhash64(F.col("id"))
    chosen = (rows.groupBy("lang", F.pmod(order, F.lit(samples)).alias("bucket"))
              .agg(F.min(F.struct(order.alias("order"), "id")).alias("least")).select("lang", "least.id"))
    texts = (rows.join(F.broadcast(chosen), ["lang", "id"]).groupBy("lang", "id")  # ``samples`` rows a language
             .agg(F.min(F.substring("text", 1, 2 * dictionary_bytes // samples)).alias("text")).collect())
    found: dict[str, list[bytes]] = {}
    for row in sorted(texts, key=lambda r: (r.lang, r.id, r.text)):
        found.setdefault(row.lang, []).append(row.text.lower().encode()[: 2 * dictionary_bytes // samples])
    return {lang: b"\n".join(parts)[:dictionary_bytes] for lang, parts in found.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
    margin: float = 0.02, level: int = 6,
) -> DataFrame:
    """The language of every row's whole text.

    Returns ``<id_col>``, ``lang_pred`` (the best language, ``und`` for a text
    that is null or has no letters, or when there are no dictionaries),
    ``score`` (0 to 1) and ``accepted``: whether the best language leads by at
    least ``margin``.  Equal sizes go to the first language by name.
    """
    rows = docs.select(docs[id_col].alias("id"), F.when(has_letters(docs[text_col]), docs[text_col]).alias("text"))
    named = sorted(dictionaries.items())

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _classifier(named, level)
        for batch in text_slices(batches):
            found = [best(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double")
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= margin)
    return out.select(F.col("id").alias(id_col), "lang_pred", "score", accepted.alias("accepted"))


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(LETTER), F.lit(False))


def _classifier(named: list[tuple[str, bytes]], level: int):
    """A function from text to (language, relative margin)."""
    import zstandard

    coders = []
    for lang, content in named:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        coders.append((lang, zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False)))

    def best(text: str | None) -> tuple[str, float]:
        if text is None or not coders:
            return UNKNOWN, 0.0
        data = text.lower().encode()
        sizes = sorted((len(coder.compress(data)), lang) for lang, coder in coders)
        second = sizes[1][0] if len(sizes) > 1 else len(data) + 1
        return sizes[0][1], max(0.0, 1 - sizes[0][0] / second)

    return best
