"""Severity grades of texts by cumulative-link ordinal regression on sparse word features.

The model is ``P(grade > k) = sigmoid(score - threshold_k)``: one set of
feature weights for all grades and ascending thresholds between them.  Its
features are the words, and the first letters of words, that graded texts use
more than clean ones, so inflected forms of a word share a weight.  A text is
rejected when a grade above zero is likelier than not; ``severity`` is its
expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_slices

NOT_WORD = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
PREFIXES = (4, 5, 6)
REJECT = 0.5  # probability of a grade above 0
SLICE = 2 << 20  # bytes of text whose words are looked up at a time


@dataclass
class SeverityModel:
    """``weights`` by feature (a word, or a prefix ending in ``*``); the weight of the features' share; thresholds."""

    weights: dict[str, float]
    density_weight: float
    thresholds: list[float]

    def grades(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - np.asarray(score)[:, None], -50, 50)))


def fit_severity(
    docs: DataFrame, labels: DataFrame, toxic_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    sample_rows: int = 20_000, features: int = 1 << 14, least_texts: int = 2, grades: int = 3,
) -> SeverityModel:
    """Fit the model on the labelled rows.

    Labels only say whether a text is toxic; toxic texts are graded 1 to
    ``grades`` by the share of their words that are features, in equal parts.
    The sample is bounded: about ``sample_rows`` labelled rows, those with the
    lowest hash of their id.  A feature stands in ``least_texts`` different
    toxic texts at least, so words of one much-copied text do not count as
    toxic, but those of a language with few toxic texts do.  Rows without a text
    or label are left out.  With no toxic row the model has no features and
    rejects nothing.
    """
    known = labels.where(labels[toxic_col].isNotNull()).select(labels[id_col].alias("id"), (labels[toxic_col] > 0).alias("toxic"))
    total = known.count()
    share = min(1.0, sample_rows / max(total, 1))
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    sample = stored(rows.join(F.broadcast(drawn), "id").select("toxic", "text"), "severity-sample")

    texts = sample.distinct()
    words = texts.mapInArrow(_feature_rows, "toxic boolean, feature string, n bigint")
    counts = words.groupBy("feature").agg(F.sum(F.when(F.col("toxic"), F.col("n"))).alias("toxic"),
                                          F.sum(F.when(~F.col("toxic"), F.col("n"))).alias("clean"))
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    odds = _log_odds(F.coalesce("toxic", F.lit(0)), F.coalesce("clean", F.lit(0)), bad, good)
    chosen = (counts.where(F.col("toxic") >= least_texts).withColumn("odds", odds).where("odds > 3")
              .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(features).select("feature").collect())
    names = sorted(r.feature for r in chosen)
    if not names:
        return SeverityModel({}, 0.0, [0.5])

    found = _features(sample, names, ["toxic"]).toPandas()  # a few numbers a sampled row
    at = np.repeat(np.arange(len(found)), found["hits"].map(len))
    columns = np.concatenate([np.asarray(h, np.int64) for h in found["hits"]])
    density, toxic = found["density"].to_numpy(), found["toxic"].to_numpy(bool)
    edges = np.quantile(density[toxic], np.arange(1, grades) / grades)
    grade = np.where(toxic, 1 + np.searchsorted(edges, density, "left"), 0)
    beta, thresholds = _fit(at, columns, density, grade, len(names), grades)
    return SeverityModel(dict(zip(names, beta[:-1].tolist())), float(beta[-1]), thresholds.tolist())


def grade_texts(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every row's whole text.

    Returns ``<id_col>``, ``severity`` (expected grade), ``grade`` (the most
    likely one), ``toxic_probability`` (of a grade above 0) and ``rejected``.
    A null or empty text has no features, as a clean text.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grade = _Grader(model)
        for batch in text_slices(batches, size=SLICE):
            above = grade(batch.column("text"))
            each = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0])],
                names=["id", "severity", "grade", "toxic_probability"])

    out = rows.mapInArrow(score, f"id {kind}, severity double, grade int, toxic_probability double")
    return out.withColumn("rejected", F.col("toxic_probability") > REJECT).withColumnRenamed("id", id_col)


def clean_texts(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grade = _Grader(model)
        for batch in text_slices(batches, text_col, SLICE):
            yield batch.filter(pa.array(grade(batch.column(text_col))[:, 0] <= REJECT))

    return docs.mapInArrow(keep, docs.schema)


def _log_odds(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    return F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))


def word_features(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words themselves, then their beginnings of each length: distinct features, and each word's place among them or -1."""
    yield words, np.arange(len(words))
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in PREFIXES:
        starts = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        coded = pc.if_else(pa.array(length >= n), starts, None).dictionary_encode()
        yield coded.dictionary, pc.fill_null(coded.indices, -1).to_numpy().astype(np.int64)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, and for each word in order its place among them and its text's row."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    lists = pc.split_pattern_regex(lower, NOT_WORD)
    coded = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    index = coded.indices.to_numpy()
    seen = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
    full = seen[index] if len(index) else np.zeros(0, bool)
    return coded.dictionary, index[full], row[full]


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a slice's toxic and clean texts have each feature."""
    for batch in text_slices(batches, size=SLICE):
        words, index, row = _words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        pairs = np.unique(row.astype(np.int64) << 32 | index)
        text, word = pairs >> 32, pairs & 0xFFFFFFFF
        for names, place in word_features(words):
            feature = place[word]
            pairs = np.unique((text << 32 | feature)[feature >= 0])
            feature, is_toxic = pairs & 0xFFFFFFFF, toxic[pairs >> 32]
            for side in (True, False):
                n = np.bincount(feature[is_toxic == side], minlength=len(names))
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), side)), names.take(pa.array(some)), pa.array(n[some])],
                                                 names=["toxic", "feature", "n"])


class _Grader:
    """P(grade > k) of texts."""

    def __init__(self, model: SeverityModel):
        names = sorted(model.weights)
        self.model, self.find = model, _Finder(names)
        self.weights = np.array([model.weights[n] for n in names] or [0.0])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        at, columns, density = self.find(texts)
        return self.model.grades(np.bincount(at, self.weights[columns], len(density)) + self.model.density_weight * density)


class _Finder:
    """Finds the model's features in texts."""

    def __init__(self, names: list[str]):
        self.names = pa.array(names, pa.string())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and feature of each distinct feature found, and per text the share of words with features."""
        words, index, row = _words(texts)
        marked, pairs = np.zeros(len(words), bool), []
        for features, place in word_features(words):
            known = pc.fill_null(pc.index_in(features, value_set=self.names), -1).to_numpy().astype(np.int64)
            column = np.append(known, -1)[place]  # of each word; the last entry is for words without such a feature
            marked |= column >= 0
            hit = column[index] >= 0
            pairs.append(np.unique(row[hit].astype(np.int64) << 32 | column[index[hit]]))
        density = np.bincount(row[marked[index]], minlength=len(texts)) / np.maximum(np.bincount(row, minlength=len(texts)), 1)
        pairs = np.sort(np.concatenate(pairs))
        at, columns = pairs >> 32, pairs & 0xFFFFFFFF
        return at, columns, np.log1p(100 * density)


def _features(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(names)
        for batch in text_slices(batches, size=SLICE):
            at, columns, density = finder(batch.column("text"))
            hits = np.split(columns, np.searchsorted(at, np.arange(1, len(density))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(density), pa.array(hits, pa.list_(pa.int64()))],
                                             names=[*keep, "density", "hits"])

    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(find, f"{kept}, density double, hits array<bigint>")


def _fit(at, columns, density, grade, width, grades, steps: int = 800, rate: float = 0.05, ridge: float = 0.3):
    """Weights (the last one for the density) and ascending thresholds by gradient descent on the likelihood.

    ``ridge`` counts against the rows of a feature, so rare ones get small weights.
    """
    n = len(grade)
    beta, cuts = np.zeros(width + 1), np.concatenate([[0.5], np.full(grades - 1, 0.0)])  # first threshold, logs of the gaps
    moments = [np.zeros(width + 1 + grades), np.zeros(width + 1 + grades)]
    above = grade[:, None] > np.arange(grades)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        score = np.bincount(at, beta[columns], n) + beta[-1] * density
        p = np.hstack([np.ones((n, 1)), sigmoid(score[:, None] - thresholds), np.zeros((n, 1))])
        slope = p * (1 - p)
        own = np.maximum(p[np.arange(n), grade] - p[np.arange(n), grade + 1], 1e-12)
        to_score = -(slope[np.arange(n), grade] - slope[np.arange(n), grade + 1]) / own / n
        g_beta = np.concatenate([np.bincount(columns, to_score[at], width), [to_score @ density]]) + ridge / n * beta
        low, high = slope[np.arange(n), grade] / own / n, -slope[np.arange(n), grade + 1] / own / n
        g_cut = np.bincount(grade, low, grades + 1)[1:] + np.bincount(grade, high, grades + 1)[:-1]
        tail = np.cumsum(g_cut[::-1])[::-1]
        gradient = np.concatenate([g_beta, tail[:1], tail[1:] * np.exp(cuts[1:])])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        beta, cuts = beta - move[: width + 1], cuts - move[width + 1:]
    return beta, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
