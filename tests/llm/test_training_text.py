"""Training-text operators against brute force on small rows, odd ones included."""

import collections
import gc
import hashlib
import os
import random
import re
import tempfile
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    apportion, block_naming, column_sort, components, decontaminate, elias_fano, main_text, phrase_index, queries, repeats,
    secret_scan, severity, token_files, vantage_trees, zstd_language,
)

SCHEMA = "doc_id bigint, text string, source string, size int, row bigint"
OPENERS = ["the old house by the river was sold to a young couple", "a train left the station late in the evening and",
           "nobody had seen the letter before it was read aloud", "rain fell on the hills while the market stayed open"]


def _texts():
    rng = random.Random(5)
    words = [a + b for a in ("lo", "ma", "ti", "ru", "ve", "sha") for b in ("na", "rik", "dor", "s", "le")]
    passage = " ".join(rng.choice(words) for _ in range(70))
    texts = [rng.choice(OPENERS) + " " + " ".join(rng.choice(words) for _ in range(rng.randint(3, 160))) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", "  "), texts[1] + "\n", passage, "x " + passage + " y", texts[2] + " " + passage, "ab" * 300,
              None, "", " \t", "É ß 你好 " * 90, "one", texts[3].upper(), "a" * 20_000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Columns ``size`` and ``row`` share their names with working columns of the operators."""
    rows = [(i * 3, t, ("web", "books", None)[i % 3], 1, 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id():
    return {i * 3: t or "" for i, t in enumerate(_texts())}


def test_secrets_strong_and_linked(spark, nothing):
    # All credentials here are made up for the test.
    key = "aB3" * 11
    texts = ['x password = "abc" Token:abcdef9 secret=token:abcdefgh', "AKIA" + "Z" * 16 + " near " + key, key, None, "ſecret=abcdefgh",
             "AKIA" + "Z" * 16 + "\n\n" + key, "client_id=alpha1 " + key + " https://db.example.com:99/x", "client_id=alpha1 " + key, "f" * 24]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan_secrets(rows).collect()}
    assert found[0] == [("assign", 19, 32)]
    assert found[1] == [("access", 0, 20), ("key", 26, 59)]
    assert found[2] == found[3] == found[4] == found[7] == []
    assert found[5] == [("access", 0, 20)]  # the other part stands in another paragraph
    assert [f[0] for f in found[6]] == ["identifier", "key", "endpoint"]
    assert found[8] == [("hex", 0, 24)]
    assert secret_scan.scan_secrets(nothing).collect() == []


def test_secrets_in_settings_without_spaces():
    # All credentials here are made up for the test.
    kinds = lambda text: [(kind, text[start:end]) for start, kind, end, _ in secret_scan.find_secrets(text)]
    access, secret, long_key = "AKIA" + "Z" * 16, "aB3/" * 10, "xY7+" * 35
    assert kinds(f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={secret}\n") == [("access", access), ("key", secret)]
    found = kinds(f"AccountName=store1;AccountKey={long_key}==;BlobEndpoint=https://store1.example.com/")
    assert found == [("identifier", "store1"), ("key", long_key), ("endpoint", "store1.example.com")]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5] * 700, sorted(random.Random(1).choices(range(10**12), k=900))])
def test_elias_fano_round_trip(values):
    coded = elias_fano.Sequence(elias_fano.encode(np.array(values, np.uint64)))
    assert coded.values().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tokens")
    extra = spark.createDataFrame([(None, "no id", None, 0, 0), (3, "again", None, 0, 0)], SCHEMA)
    token_files.write_token_files(docs.unionAll(extra), path, queries.tokenizer_path(), 2, segment_tokens=500)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = collections.defaultdict(list, {i: [t] for i, t in by_id().items()})
    want[3].append("again")
    at = 0
    assert found[0].doc_id is None and len(found) == len(by_id()) + 2
    assert [r.doc_id for r in found[1:]] == sorted([*by_id(), 3])
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts = want[r.doc_id] if r.doc_id is not None else ["no id"]
        assert ids in [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    token_files.write_token_files(nothing, path + "-none", queries.tokenizer_path(), 2)
    assert token_files.read_token_files(spark, path + "-none").collect() == []


def test_main_text_rules():
    prose = "It was the end of the story and they were all in the house with the dog for the rest of the day."
    plain = (f'<div class="with-sidebar"><h2>Title</h2><p>{prose}<p>Yes &amp; no.</div><ul><li><a href=x>One</a><li><a>Two</a></ul>'
             f'<div id="comments"><p>{prose}</p></div><p class=notice>{prose}<p>{prose}')
    labels = [b for b, label in main_text.page_blocks(plain) if label == main_text.GOOD]
    assert labels == ["Title", prose, "Yes & no.", prose]
    article = '<nav><a>Home</a></nav><article><h1>T</h1><script>"</article>"</script><p>a&nbsp; <b>b</b>c<br>d</p><form>f</form></article><p>' + prose
    assert [b for b, label in main_text.page_blocks(article) if label == main_text.GOOD] == ["T", "a bc d"]
    assert main_text.page_blocks("") == [] and main_text.page_blocks("<p") == []


def test_only_the_hidden_attribute_hides():
    prose = "It was the end of the story and they were all in the house with the dog for the rest of the day."
    label = lambda attributes: main_text.page_blocks(f"<div {attributes}><p>{prose}</p></div>")[0][1]
    for shown in ('style="overflow:hidden"', 'aria-hidden="false"', 'title="The hidden lake"', "data-x='a hidden b' id=story", 'alt="id=footer"'):
        assert label(shown) == main_text.GOOD, shown
    for gone in ("hidden", 'HIDDEN=""', 'class="a" hidden', "title='x' id = footer", "role=navigation"):
        assert label(gone) == main_text.BAD, gone


def test_main_text_in_languages_without_stop_words():
    pages = {
        "pl": "Wczoraj wieczorem mieszkańcy miasta spotkali się przy rzece, żeby wspólnie posadzić drzewa wzdłuż nowej ścieżki.",
        "ru": "Вчера вечером жители города встретились у реки, чтобы вместе посадить деревья вдоль новой дорожки для прогулок.",
        "zh": "昨天晚上，城里的居民在河边集合，一起沿着新修的小路种树。" * 4,
    }
    for language, prose in pages.items():
        page = f"<ul><li><a href=x>{prose}</a></ul><h2>1</h2><p>{prose}</p><p>2</p><p>{prose}</p><div class=footer>{prose}</div>"
        assert [b for b, label in main_text.page_blocks(page) if label == main_text.GOOD] == ["1", prose, "2", prose], language
    prose = "It was the end of the story and they were all in the house with the dog for the rest of the day."
    words = "garden house stone paper light water street tree river bridge window table chair"
    assert [label for _, label in main_text.page_blocks(f"<p>{prose}<p>{words}")] == [main_text.GOOD, main_text.BAD]


def test_exact_duplicates(docs, nothing):
    groups = collections.defaultdict(list)
    texts = by_id()
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0d]", "", t)].append(i)
    found = {r.doc_id: r for r in block_naming.exact_duplicates(docs, block_bytes=64).collect()}
    for normal, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(ids), i == keep, hashlib.sha256(normal.encode()).hexdigest())
    assert block_naming.exact_duplicates(nothing).collect() == []
    twice = block_naming.exact_duplicates(docs.where("doc_id = 0").unionAll(docs.where("doc_id = 0"))).collect()
    assert [r.group_size for r in twice] == [2, 2] and sum(r.kept for r in twice) == 1


def test_near_duplicates(docs, nothing):
    prints = {i: vantage_trees.fingerprint(t, 3) for i, t in by_id().items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = vantage_trees.near_duplicates(docs, shard_rows=8).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert vantage_trees.near_duplicates(nothing).collect() == []


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 200, dtype=np.uint64)[rng.integers(0, 200, 2500)]
    for _ in range(4):
        points = points ^ np.where(rng.random(2500) < 0.6, np.uint64(1) << rng.integers(0, 64, 2500, dtype=np.uint64), np.uint64(0))
    points = np.unique(points)
    parent = np.arange(len(points))
    for i in range(len(points)):
        near = np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 3)
        vantage_trees.unite(parent, np.full(len(near), i), near)
    assert (vantage_trees.spanning_links(points, len(points), 3) == vantage_trees.find(parent, np.arange(len(points)))).all()


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a bigint, b bigint")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_phrase_index_counts_and_locates():
    words = np.random.default_rng(2).integers(0, 5, 3000)
    index = phrase_index.PhraseIndex(words, 5)
    for size in (1, 2, 5):
        phrases = np.array([words[i:i + size] for i in range(300) if words[i:i + size].all()])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            want = [i for i in range(len(words) - size + 1) if (words[i:i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_benchmark_hits_and_cuts(spark, docs, nothing):
    texts = by_id()
    items = [("a", " ".join(texts[6].split()[4:20]) + "!"), ("b", texts[3].upper()), ("c", "One"), (None, "rain fell"), ("d", None), ("e", " "),
             ("b", "letter before it")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for item, text in items:
        for k in range(max(1, len(low(text)) - 9) if low(text) else 0):
            windows[tuple(low(text)[k:k + 10])].add(item)
    for block_chars in (1 << 20, 100):
        hits = decontaminate.benchmark_hits(docs, benchmark, block_chars=block_chars)
        for r in hits.collect():
            words, hit, named = low(texts[r.doc_id]), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        named |= owners - {None}
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(named))
            assert sum(len(word.findall(texts[r.doc_id][s.start:s.end].lower())) for s in r.spans) == len(hit)
    left = decontaminate.without_hits(docs, hits)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert decontaminate.benchmark_hits(left, benchmark).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(nothing, benchmark).collect() == []
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_severity_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(9)
    calm = ["tree", "house", "water", "stone", "light", "paper", "garden", "street"]
    rude = ["grolvish", "grolving", "snarp"]  # made-up insults
    rows = []
    for i in range(600):
        words = [rng.choice(calm) for _ in range(40)]
        for _ in range(rng.randint(1, 12) if i % 5 == 0 else 0):
            words[rng.randrange(40)] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = severity.fit_severity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    assert model.thresholds == sorted(model.thresholds)
    found = {r.doc_id: r for r in severity.grade_texts(table, model).collect()}
    assert all(found[i].rejected == bool(toxic) for i, _, toxic in rows[400:])
    count = lambda text: sum(w in rude for w in text.split())
    few, many = ([found[i].severity for i, t, toxic in rows if toxic and count(t) in span] for span in (range(1, 4), range(9, 13)))
    assert np.mean(few) < np.mean(many)
    assert severity.clean_texts(table, model).columns == table.columns
    assert severity.grade_texts(docs, model).where("rejected").count() == 0
    assert severity.grade_texts(nothing, model).collect() == []
    empty = severity.fit_severity(nothing, table.select("doc_id", "toxic").limit(0))
    assert severity.grade_texts(docs, empty).where("rejected").count() == 0


def test_severity_features_of_a_slice():
    texts = ["Übermäßig übermut abc", "abcd ABCDE abcdef, abcd", "", None, "日本語の長い単語 abc", "übermut"]
    expected = collections.Counter()
    for i, text in enumerate(texts):
        words = {w for w in re.split(severity.NOT_WORD, (text or "").lower()) if w}
        expected.update((i % 2 == 1, f) for f in words | {w[:n] + "*" for w in words for n in severity.PREFIXES if len(w) >= n})
    count = lambda texts: severity._feature_rows(iter([pa.record_batch({"text": texts, "toxic": [i % 2 == 1 for i in range(len(texts))]})]))
    found = [((r["toxic"], r["feature"]), r["n"]) for batch in count(texts) for r in batch.to_pylist()]
    assert len(found) == len(expected) and dict(found) == expected

    letters = str.maketrans("0123456789", "abcdefghij")
    many = [" ".join(f"{i * 7919:010}"[::-1].translate(letters) for i in range(start, start + 1000)) for start in range(0, 100_000, 1000)]  # made-up words
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in count(many)) > 100_000
        assert tracemalloc.get_traced_memory()[1] < 150 * 100_000  # a Python object for each feature takes more
    finally:
        tracemalloc.stop()


def test_severity_in_a_language_with_few_toxic_texts(spark):
    rng = random.Random(4)
    calm = {"a": ["tree", "house", "water", "stone", "light", "paper"], "b": ["drevo", "hisha", "vodar", "kamen", "luchek", "papir"]}
    rude = {"a": ["grolvish", "snarp"], "b": ["zhmukol", "prdavec"]}  # made-up insults
    rows = []
    for i in range(3000):
        language, toxic = ("b", i % 20 == 1) if i % 10 == 1 and i < 100 or i >= 2900 else ("a", i % 4 == 0)
        words = rng.choices(calm[language], k=40)
        words[:6 * toxic] = rng.choices(rude[language], k=6 * toxic)
        rows.append((i, " ".join(words), int(toxic), language))
    rows += [(3000 + i, "lantern " + rows[0][1], 1, "a") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, lang string")
    held_out = F.col("doc_id").between(2800, 2999)
    model = severity.fit_severity(table, table.where(~held_out).select("doc_id", "toxic"))
    assert "lantern" not in model.weights
    found = {r.doc_id: r.rejected for r in severity.grade_texts(table.where(held_out), model).collect()}
    for language in ("a", "b"):
        assert all(found[i] == bool(toxic) for i, _, toxic, own in rows[2800:3000] if own == language), language


def test_column_sort_order_and_common_prefixes():
    table = np.random.default_rng(4).integers(97, 99, (12, 30)).astype(np.uint8)
    for column, order, common in column_sort.suffix_columns(table):
        suffixes = [table[column:, i].tobytes() for i in order]
        assert suffixes == sorted(suffixes)
        assert [len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])] == common[1:-1].tolist()


def test_repeated_strings(docs, nothing):
    texts, length = {i: t.encode() for i, t in by_id().items()}, 200
    seen = collections.Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for r in repeats.remove_repeats(docs).collect():
        text, covered = texts[r.doc_id], np.zeros(len(texts[r.doc_id]) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered[k:k + length] = True
        assert bytes(r.kept) == bytes(b for b, c in zip(text, covered) if not c)
        assert len(r.spans) == (np.diff(covered.astype(int), prepend=0) == 1).sum()
    assert repeats.remove_repeats(nothing).collect() == []


def test_repeated_strings_of_crowded_grams(docs):
    plain = lambda found: sorted((r.doc_id, r.n_bytes, r.spans, bytes(r.kept)) for r in found.collect())
    assert plain(repeats.remove_repeats(docs, crowd=1)) == plain(repeats.remove_repeats(docs))


def test_contexts_of_a_common_line_are_dealt_apart():
    rng = random.Random(3)
    noise = lambda: bytes(rng.choices(range(97, 123), k=300))
    texts = [noise() + b"All rights reserved. " * 9 + noise() for _ in range(60)]
    anchors = []
    for text in texts:
        found = zip(*(c.tolist() for c in repeats.anchors_of(np.frombuffer(text, np.uint8), 200)))
        anchors.append([{"place": place << 20 | place - first << 10 | place - last, "gram": gram} for gram, place, first, last in found])
    count = collections.Counter(a["gram"] for row in anchors for a in row)
    assert max(count.values()) > 20
    for anchor in (a for row in anchors for a in row):
        anchor["crowded"] = count[anchor["gram"]] > 1
    kind = pa.struct([("place", pa.int64()), ("gram", pa.int64()), ("crowded", pa.bool_())])
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(60)), pa.array(texts, pa.binary()), pa.array(anchors, pa.list_(kind))],
        names=["row", "text", "anchors"])
    dealt = collections.Counter(d for b in repeats._passages(iter([batch]), 200) for d in b.column("deal").to_pylist())
    assert max(dealt.values()) <= 2


def test_language_held_out_accuracy(spark, data_dir, nothing):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = queries.language_query(spark, os.path.join(data_dir, "sf0.01")).join(table.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    tested = [r for r in found if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in tested) > 0.95 * len(tested)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -")], "doc_id bigint, text string")
    assert {r.lang_pred for r in zstd_language.identify_language(odd, {"xx": b"abc" * 9}).collect()} == {"und"}
    assert zstd_language.language_dictionaries(nothing.withColumn("lang", F.lit("xx"))) == {}


def test_highest_quotients_equal_seat_by_seat():
    rng = random.Random(6)
    for _ in range(500):
        shares = [rng.choice([0, 1, 2, 7, 100, rng.random() * 50]) for _ in range(rng.randint(1, 8))]
        seats, given = rng.randint(0, 60), [0] * len(shares)
        for _ in range(seats if sum(shares) else 0):
            given[max(range(len(shares)), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))] += 1
        assert apportion.highest_quotients(shares, seats) == given


def test_mix_meets_targets(docs, nothing):
    mixed = apportion.mix_sources(docs, (5, 2, 1), block_words=8, shard_words=500)
    rows = mixed.collect()
    assert sorted(rows, key=repr) == sorted(apportion.mix_sources(docs, (5, 2, 1), block_words=8, shard_words=500).collect(), key=repr)
    total = sum(r.size for r in rows)
    targets = {}
    for source in ("books", "web", None):
        own = [r for r in rows if r.source == source]
        targets[source] = own[0].target
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    assert abs(sum(targets.values()) - total) < 1e-6 and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert apportion.mixed_documents(docs, mixed).columns == docs.columns
    assert apportion.mix_sources(nothing, (1,)).collect() == []


def test_mixed_documents_meet_targets_whatever_their_length(spark):
    rng = random.Random(8)
    rows = [(i if i % 50 else None, " ".join(["word"] * rng.choice((20, 400, 900))), ("a", "b", "c", None)[i % 10 % 4]) for i in range(6000)]
    table = spark.createDataFrame([*rows, (-1, " ", "a"), (-2, None, "b")], "doc_id bigint, text string, source string")
    mixed = apportion.mix_sources(table, (5, 2, 1, 3))
    words = F.size(F.split("text", " "))
    found = {(r.source, r.long): r.words for r in apportion.mixed_documents(table, mixed).groupBy("source", (words > 256).alias("long"))
             .agg(F.sum(words).alias("words")).collect()}
    for r in mixed.select("source", "target", "source_size").distinct().collect():
        assert abs(found[r.source, True] + found[r.source, False] - r.target) < 0.1 * r.target
        for long in (True, False):
            own = sum(len(t.split()) for _, t, s in rows if s == r.source and (len(t.split()) > 256) == long)
            assert abs(found[r.source, long] / own - r.target / r.source_size) < 0.1 * r.target / r.source_size


def test_copies_follow_what_the_mix_takes_of_each_document(spark):
    docs = spark.createDataFrame([(i if i % 5 else None, f"{i} " * (i + 1), "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    mixed = apportion.mix_sources(docs, (1,)).withColumn("taken", F.col("size") % 4 * F.col("size"))
    copies = collections.Counter(len(r.text.split()) for r in apportion.mixed_documents(docs, mixed).collect())
    assert copies == {size: size % 4 for size in range(1, 41) if size % 4}


def test_repeated_and_missing_ids_in_the_pipeline(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    item = next(r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect() if len((r.text or "").split()) > 12)
    calm = [" ".join(random.Random(i).choices("tree house water stone light paper garden street".split(), k=80)) for i in range(4)]
    rows = [(1, calm[0]), (1, calm[0]), (None, calm[0]), (2, f"{calm[1]} {item}"), (2, f"{item} {calm[2]}"), (None, f"{calm[3]} {item}"),
            (None, f"{calm[3]} {item}")]
    table = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, folder)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted({*rows} - {(None, calm[0])}, key=repr)
    left = corpus_pipeline.cut_benchmark_passages(spark, kept, folder).collect()
    assert sorted((r.doc_id or 0, r.text.strip(" .?!\n")) for r in left) == [(0, calm[3]), (1, calm[0]), (2, calm[1]), (2, calm[2])]


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 0, name
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, folder).count() == docs.count()


def test_named_token_in_a_text_is_encoded_as_the_library_does():
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.tokenizer_path()
    texts = ["one <|endoftext|> two", "<|endoftext|>", "one two", None]
    ids, lengths = token_files.Encoder(path).encode(pa.array(texts), 2)
    want = [[*e.ids, 2] for e in tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids.tolist() == [i for text in want for i in text] and lengths.tolist() == [len(text) for text in want]


def test_workers_keep_no_encoder_after_writing_token_files(spark, tmp_path):
    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), queries.tokenizer_path(), 2)

    def encoders(batches):
        for batch in batches:
            yield pa.record_batch({"n": [sum(type(o) is token_files.Encoder for o in gc.get_objects())] * batch.num_rows})

    assert docs.mapInArrow(encoders, "n bigint").where("n > 0").count() == 0


def test_encoder_forgets_no_id_when_its_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    encoder, other = token_files.Encoder(queries.tokenizer_path()), token_files.Encoder(queries.tokenizer_path())
    for texts in (["a b"], ["a b c d e", "b " + "x" * 90], ["c a", "e  f"]):
        monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
        ids = encoder.encode(pa.array(texts), 2)[0].tolist()
        assert ids == token_files.Encoder(queries.tokenizer_path()).encode(pa.array(texts), 2)[0].tolist()
    assert len(encoder.words) <= 3 and not len(other.words)


def test_copies_of_one_row_cost_no_more_than_other_rows(spark):
    """Rows equal in id and text: all strings are repeated, and the work grows with the rows only."""
    text = " ".join(f"{random.Random(3).random() * (i + 1):.6f}" for i in range(400))
    rows = spark.range(2000).select(F.lit(1).cast("bigint").alias("doc_id"), F.lit(text).alias("text")).repartition(8)
    found = repeats.remove_repeats(rows).select("n_bytes", F.length("kept").alias("kept"), F.size("spans").alias("spans"))
    assert found.groupBy("n_bytes", "kept", "spans").count().collect() == [(len(text), 0, 1, 2000)]


@pytest.mark.parametrize("most_bits", [0, 1, 3, 7])
def test_near_fingerprints_share_a_part(spark, most_bits):
    rng = random.Random(most_bits)
    pairs = []
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), most_bits):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a bigint, b bigint")
    parts = lambda c: vantage_trees.parts_of(F.col(c), most_bits)
    assert rows.where(F.arrays_overlap(parts("a"), parts("b"))).count() == 200


@pytest.mark.parametrize("shard_rows", [64, 1 << 18])
def test_links_connect_all_near_fingerprints(spark, shard_rows):
    """Crowded parts, split by trees, give the same groups as whole ones, and as comparing all pairs."""
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 1 << 63, 40, np.uint64)
    points = np.unique(np.concatenate([seeds, *(rng.choice(seeds, 400) ^ (np.uint64(1) << rng.integers(0, 60, 400).astype(np.uint64)) for _ in range(3))]))
    nodes = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint bigint")
    links = vantage_trees.near_links(nodes, 3, shard_rows).collect()
    place = {int(p): i for i, p in enumerate(points.view(np.int64))}
    got, want = np.arange(len(points)), np.arange(len(points))
    vantage_trees.unite(got, *np.array([(place[r.a], place[r.b]) for r in links]).T)
    vantage_trees.unite(want, *np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3))
    every = np.arange(len(points))
    assert (vantage_trees.find(got, every) == vantage_trees.find(want, every)).all()


def test_columns_named_like_working_columns_survive_the_stages(spark):
    docs = spark.createDataFrame([(1, "one two three four", "web", 5, 6, 7)], "doc_id bigint, text string, source string, spans int, _rate int, rate int")
    items = spark.createDataFrame([("q", "two three")], "item_id string, text string")
    left = decontaminate.without_hits(docs, decontaminate.benchmark_hits(docs, items))
    assert tuple(left.first()) == (1, "one  four", "web", 5, 6, 7)
    mixed = apportion.mixed_documents(docs, apportion.mix_sources(docs, [1]))
    assert tuple(mixed.first()) == (1, "one two three four", "web", 5, 6, 7)


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "w " * 60, f"s{i % 4}") for i in range(4)] + [(10 + i, "w " * 900, "s9") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for r in apportion.mix_sources(docs, [5, 2, 1]).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.1 * r.target + 2


def test_key_inside_a_strong_finding_is_not_reported_again():
    # All credentials here are made up for the test.
    text = "AKIA" + "Z" * 16 + " token=" + "0a" * 14 + "." + "aB3" * 11
    found = secret_scan.find_secrets(text)
    assert [kind for _, kind, _, _ in found] == ["access", "assign", "hex"]


def test_main_text_of_pages_without_an_article_tag(spark, data_dir):
    """Stop words, links and neighbours find what the tag tells."""
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet")).select("page_id", "html")
    bare = pages.withColumn("html", F.regexp_replace("html", r"<(/?)(article|main)\b", "<$1div"))
    text = lambda df: {r.page_id: [b.text for b in r.blocks if b.label == main_text.GOOD] for r in main_text.extract_main_text(df).collect()}
    with_tag, without = text(pages), text(bare)
    assert sum(with_tag[p] == without[p] for p in with_tag) >= 0.98 * len(with_tag)
    assert all(set(without[p]) <= set(with_tag[p]) for p in with_tag)


def test_main_text_of_odd_rows(spark):
    page = "<div>" + "The house was sold to the man who had seen it before and it is now his. " * 3 + "</div>"
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, page, 0), (3, page, 0), (None, "<nav>x</nav>", 0)], "page_id bigint, html string, blocks int")
    found = main_text.extract_main_text(rows).collect()
    assert sorted((r.page_id or 0, len(r.blocks)) for r in found) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert main_text.extract_main_text(rows.limit(0)).collect() == []
