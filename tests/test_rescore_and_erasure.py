"""Rescoring of stored events and erasure of users, against plain Python over the small and odd tables."""

import json
import os
import re
from collections import Counter
from decimal import Decimal

import pytest

import brute
from quarry.plans import erasure, rescore
from quarry.session import work_dir
from quarry.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
SHORT = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


def rescored(row):
    """(score, context, partition key) of a stored event under the present rules."""
    known, value = brute.strict_value(row["metadata"]) if row["metadata"] is not None else (True, None)
    score = brute.completeness({**row, "metadata": value if known else row["metadata"]})
    if score is None:
        return row["data_quality_score"], row["business_context"], row["partition_key"]
    return score, brute.prefix_context(row["event_type"]), f'{row["company_id"]}_{row["event_type"]}'


def compare_rescored(spark, gold, out):
    stored = {r["event_id"]: r.asDict() for r in gold.collect()}
    rescore.run_rescore(gold, out)
    after = spark.read.parquet(os.path.join(out, "gold_events"))
    assert after.columns == gold.columns and after.count() == len(stored)
    changes = {r.event_id: r.changed for r in rescore.rescore(gold).select("event_id", "changed").collect()}
    for row in after.collect():
        old, names = stored[row.event_id], ("data_quality_score", "business_context", "partition_key")
        new = dict(zip(names, rescored(old)))
        assert {n: row[n] for n in names} == new
        assert changes[row.event_id] == sorted(n for n in names if old[n] != new[n])
        same = set(old) - set(names) - ({"updated_at"} if changes[row.event_id] else set())
        assert all(row[c] == old[c] for c in same)
    assert rescore.rescore(after).where("size(changed) > 0").isEmpty()
    return after


@FOLDERS
def test_stored_events_get_the_present_scores_once(spark, data_dir, folder):
    out = work_dir(spark, "rescore")
    after = compare_rescored(spark, tables.gold_events(spark, os.path.join(data_dir, folder)), out)
    summary = spark.read.parquet(os.path.join(out, "hourly_summary")).collect()
    groups = Counter((r.company_id, r.event_type, r.business_context or "other", r.timestamp // 3_600_000) for r in after.collect())
    assert {(r.company_id, r.event_type, r.business_context, int(r.date_hour.timestamp()) // 3600): r.event_count for r in summary} == groups


def test_odd_metadata_counts_as_what_it_holds(spark, small):
    gold = tables.gold_events(spark, small).limit(1)
    row = gold.first().asDict()
    texts = [None, "", " ", "{}", "[]", "null", "0", "7", "true", "false", '""', '"x"', "{'a': 1}", '{"a": 1} x', '{"a": 1, "a": 2}', "1, 2"]
    rows = [{**row, "event_id": str(i), "metadata": text, "data_quality_score": Decimal("0.11"), "user_id": None if i % 2 else "u"}
            for i, text in enumerate(texts)]
    compare_rescored(spark, spark.createDataFrame(rows, gold.schema).coalesce(1), work_dir(spark, "rescore"))


def unescaped(text):
    return re.sub(r'\\(?:(["\\/])|([bfnrt])|u([0-9a-fA-F]{4}))',
                  lambda m: m[1] or (SHORT[m[2]] if m[2] else chr(int(m[3], 16))), text)


def names(value, users):
    if isinstance(value, (bytes, bytearray)):
        value = bytes(value).decode("utf-8", "replace")
    return isinstance(value, str) and (value in users or any(f'"{u}"' in unescaped(value) for u in users))


def expected_erasure(stores, users):
    touched = {}
    for store, rows in stores.items():
        separator, key = erasure.REFERENCES[store]
        for r in rows:
            if any(names(v, users) for v in r.values()):
                action = "deleted"
                if store == "landed_requests":
                    known, body = brute.strict_value(r["body"])
                    if known and isinstance(body, list) and not all(names(json.dumps(e), users) for e in body):
                        action = "trimmed"
                touched[store, separator.join(str(r[k]) for k in key)] = action
    return touched


@FOLDERS
def test_no_store_names_an_erased_user(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    stores = {name: tables.read_table(spark, base, name) for name in erasure.REFERENCES}
    rows = {name: [r.asDict() for r in df.collect()] for name, df in stores.items()}
    seen = Counter(r["user_id"] for r in rows["gold_events"] if r["user_id"])
    users = sorted(seen, key=lambda u: (-seen[u], u))[:10]
    assert erasure.most_active_users(stores["gold_events"]) == users
    out = work_dir(spark, "erasure")
    got = erasure.erase(stores, users, out).collect()
    expected = expected_erasure(rows, users)
    assert {(r.store, r.ref): r.action for r in got} == expected and len(got) == len(expected)
    left = {name: spark.read.parquet(os.path.join(out, name)) for name in stores}
    for name, df in left.items():
        gone = sum(1 for (store, _), action in expected.items() if store == name and action == "deleted")
        assert df.columns == stores[name].columns
        assert len({str(r) for r in df.collect()}) == len({str(tuple(r.items())) for r in rows[name]}) - gone
    bodies = {r.request_id: r.body for r in left["landed_requests"].collect()}
    for r in rows["landed_requests"]:
        action = expected.get(("landed_requests", str(r["request_id"])))
        if action == "trimmed":
            assert json.loads(bodies[r["request_id"]]) == [e for e in json.loads(r["body"]) if not names(json.dumps(e), users)]
        elif action is None:
            assert bodies[r["request_id"]] == r["body"]
    assert erasure.erase(left, users, work_dir(spark, "erasure")).isEmpty()


def test_ids_are_found_behind_escapes_and_only_whole(spark):
    # Made-up ids and texts.
    users = ["ann", "zoë", 'q"t', "back\\slash"]
    texts = [None, "", "ann", "Ann", "annie", '{"u":"ann"}', '{"u":"annie"}', '{"u":" ann"}', '{"raw":"{\\"u\\":\\"ann\\"}"}',
             '{"u":"zo\\u00eb"}', '{"u":"\\u0061nn"}', '{"u":"q\\"t"}', '{"u":"back\\\\slash"}', '{"u":"ann', '"ann" \\u12 \\x', "\\", '{"u":"ann\\\\"}',
             '{\n "u": "ann"\n}', "zoë", '\\"ann\\"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.named for r in df.select("i", erasure.names_any(df.t, users).alias("named")).collect()}
    assert got == {i: names(t, users) for i, t in enumerate(texts)}
    ordinary = ["ann", "zoë"]
    found = df.select("i", erasure.names_any(df.t, ordinary).alias("named"), erasure.may_name_any(df.t, ordinary).alias("maybe")).collect()
    assert {r.i: r.named for r in found} == {i: names(t, ordinary) for i, t in enumerate(texts)}
    assert [texts[r.i] for r in found if r.maybe is False] == [
        "", "Ann", "annie", '{"u":"annie"}', '{"u":" ann"}', '{"u":"q\\"t"}', '{"u":"back\\\\slash"}', '{"u":"ann', "\\", '{"u":"ann\\\\"}']
