"""Lexical search, quality rules and the Merkle manifest against plain Python, on given tables and on odd rows."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import lexical_search, merkle_manifest, quality_rules, queries
from quarry.sources.tables import read_table

ODD = [(1, "the cat sat on the mat"), (2, "The CAT-sat, on: it!"), (2, "The CAT-sat, on: it!"), (3, None), (4, ""), (5, " \n\t "), (6, "Ünïcödé cat 你好 X9"),
       (None, "cat cat cat"), (7, "catalog concat cat's"), (8, "mat " * 3000), (9, "a b c d e f g h a b c d e f g h i\nsame\nsame \nsame\n\n\n")]


@pytest.fixture(scope="module")
def odd(spark):
    """Columns named like the operators' working columns."""
    rows = [(i, t, "ab"[k % 2] if k % 5 else None, k, "s", "x") for k, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars int, source string, item string").repartition(3)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def best_documents(docs, items, top):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc, Counter(terms.findall(lower(text)))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, r in Counter(terms.findall(lower(text))).items() if c[t])
            found.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(f for f in found if f[0])[:top], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_search_ranks_odd_rows(spark, odd, block_bytes):
    items = [("q1", "Cat mat"), ("q2", "cat CAT 你好"), ("q3", None), ("q4", "nowhere"), ("q2", "cat CAT 你好")]
    got = lexical_search.rank_documents(odd, spark.createDataFrame(items, "item_id string, text string"), top=3, block_bytes=block_bytes)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, best_documents(ODD, items[:4], 3)))


def test_search_of_empty_tables(spark, odd):
    items = spark.createDataFrame([("q", "cat")], "item_id string, text string")
    assert lexical_search.rank_documents(odd.limit(0), items).collect() == []
    assert lexical_search.rank_documents(odd, items.limit(0)).collect() == []


def test_search_query(spark, small):
    pairs = lambda name, key: [(r[key], r.text) for r in read_table(spark, small, name).collect()]
    want = best_documents(pairs("documents", "doc_id"), pairs("benchmark", "item_id"), 20)
    assert sorted(map(tuple, queries.search_query(spark, small).collect())) == sorted(want)


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_of_odd_rows(odd):
    rows = quality_rules.measured(odd.select("doc_id", "text", F.lit("x").alias("n_words"))).collect()
    assert len(rows) == len(ODD)
    assert all(tuple(r[m] for m in MEASURES) == measures(r.text) for r in rows)


def test_quality_query(spark, small):
    texts = {r.doc_id: r.text for r in read_table(spark, small, "documents").collect()}
    rows = queries.quality_query(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.doc_id])
        assert tuple(r[m] for m in MEASURES) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed and r.rejected_by is None)


def test_each_rule_rejects_its_case_and_clean_text_passes(spark):
    clean = "Nobody had seen the letter before it was read aloud in the old house by the river, late in the evening."
    cases = {"short or long words": "a b c d e f g h i j", "symbols": clean + " ###", "repeated lines": "one line\n" * 9,
             "few words with letters": "12 34 56 78 90 " + clean[:20], "lines cut off": "read on...\nand on…", "bullet list": "- one thing\n* another",
             "placeholder text": clean + " Lorem Ipsum", "broken encoding": "��ber den Fluss"}
    assert set(cases) == set(quality_rules.RULES)
    rows = spark.createDataFrame([*cases.items(), ("clean", clean), ("empty", ""), ("null", None)], "name string, text string")
    measured = quality_rules.measured(rows)
    for name, rule in quality_rules.RULES.items():
        rejected = {r.name for r in measured.where(rule).collect()}
        assert name in rejected and not rejected & {"clean", "empty", "null"}
    assert {r.name for r in quality_rules.judged(rows).where("rejected_by is null").collect()} == {"clean", "empty", "null"}
    assert quality_rules.judged(rows.limit(0)).collect() == []


def test_rules_stop_at_the_first_rejection(spark):
    """A later rule that would fail with an error is not reached."""
    rules = {"all": "true", "error": "raise_error('reached') is null"}
    rows = spark.createDataFrame([("x",)], "text string")
    assert rows.select(quality_rules.first_failure(rules, ["all", "error"])).collect()[0][0] == "all"


def test_rules_run_without_python(spark, odd):
    plan = quality_rules.judged(odd)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def manifest(rows, altered):
    """Plain version: ``rows`` are (doc_id, source, lang, n_chars, text)."""
    leaf = lambda row: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
        return levels

    def proof(levels, at):
        for nodes in levels[:-1]:
            yield at & 1, nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
            at >>= 1

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g])]) for g in order}
    crown = tree([trees[g][-1][0] for g in order])
    for k, g in enumerate(order):
        for at, (_, _, own, row) in enumerate(sorted(groups[g])):
            steps = [*proof(trees[g], at), *proof(crown, k)]
            now = leaf((*row[:3], row[3] + 1, row[4])) if altered(row) else own
            for left, sibling in steps:
                now = digest(sibling, now) if left else digest(now, sibling)
            yield row[0], own, trees[g][-1][0], crown[-1][0], "".join(s for _, s in steps), now


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_of_odd_rows(odd, levels):
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    got = merkle_manifest.merkle_manifest(odd, fields, levels=levels).collect()
    rows = [tuple(r[f] for f in fields) for r in odd.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, manifest(rows, lambda row: False)))
    assert all(r.folded_root == r.root for r in got)


def test_manifest_of_one_row_and_of_none(odd):
    one = odd.where("doc_id = 4")
    row = merkle_manifest.merkle_manifest(one, ["text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("0:") and row.proof == ""
    assert merkle_manifest.merkle_manifest(odd.limit(0), ["text"]).collect() == []


def test_manifest_query_finds_altered_rows(spark, small):
    docs = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in read_table(spark, small, "documents").collect()]
    altered = lambda row: zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
    want = [(*r[:4], digest(r[4]), r[5], r[5] == r[3]) for r in manifest(docs, altered)]
    assert sorted(map(tuple, queries.manifest_query(spark, small).collect())) == sorted(want)
