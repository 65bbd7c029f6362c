"""Keyed merges of the strict and lenient flows against plain-Python versions over the small tables."""

import json
import os

import pytest

import brute
from quarry.plans import gold, lenient
from quarry.sources import tables


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_events_matches_brute_force(spark, data_dir, folder):
    small = os.path.join(data_dir, folder)
    raw = [r.asDict() for r in tables.raw_topic(spark, small).collect()]
    stored = {r.event_id: r.asDict() for r in tables.gold_events(spark, small).collect()}
    expected = {k: dict(v) for k, v in stored.items()}
    seen = set()
    for r in sorted(raw, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        obj, err = brute.route(bytes(r["value"]))
        if err is not None:
            continue
        eid, company = brute.text(obj.get("event_id")), brute.text(obj.get("company_id"))
        ts = brute.ts_int(obj.get("timestamp"))
        if eid is None or company is None or ts is None:
            continue
        score = brute.completeness(obj)
        context = brute.prefix_context(obj["event_type"]) if score is not None else None
        if eid in stored or eid in seen:
            expected[eid]["data_quality_score"] = score
            expected[eid]["business_context"] = context
        else:
            seen.add(eid)
            expected[eid] = {
                "event_type": obj["event_type"], "user_id": brute.text(obj.get("user_id")),
                "company_id": company, "timestamp": ts, "data_quality_score": score,
                "business_context": context,
                "partition_key": f"{company}_{obj['event_type']}" if score is not None else None,
                "metadata": json.dumps(obj.get("metadata", {})),
            }
    got = {r.event_id: r for r in gold.upsert_events_job(spark, small).collect()}
    assert set(got) == set(expected)
    for eid, e in expected.items():
        g = got[eid]
        for col in ("event_type", "user_id", "company_id", "timestamp", "data_quality_score",
                    "business_context", "partition_key"):
            assert getattr(g, col) == e[col], (eid, col)
        if eid in seen:
            assert json.loads(g.metadata) == json.loads(e["metadata"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_lenient_load_matches_brute_force(spark, data_dir, folder):
    small = os.path.join(data_dir, folder)
    objects = [r.asDict() for r in tables.archive_objects(spark, small).collect()]
    stored = {r.event_id: r.asDict() for r in tables.business_events(spark, small).collect()}
    expected = {k: dict(v) for k, v in stored.items()}
    for e in brute.lenient_events(objects):
        if e["event_id"] is None or e["company_id"] is None or e["timestamp"] is None:
            continue
        if e["event_id"] in expected:
            cur = expected[e["event_id"]]
            for col in ("event_type", "business_context", "data_quality_score"):
                cur[col] = e[col]
            cur["metadata"] = json.dumps(e["metadata"])
        else:
            expected[e["event_id"]] = {**e, "metadata": json.dumps(e["metadata"])}
    got = {r.event_id: r for r in lenient.lenient_archive_load_job(spark, small).collect()}
    assert set(got) == set(expected)
    for eid, e in expected.items():
        g = got[eid]
        for col in ("event_type", "company_id", "user_id", "timestamp", "business_context", "data_quality_score"):
            assert getattr(g, col) == e[col], (eid, col)
        assert (g.metadata is None and e["metadata"] is None) or \
            json.loads(g.metadata) == json.loads(e["metadata"]), eid


def test_constraint_dead_letters_name_the_broken_columns(spark):
    from decimal import Decimal

    rows = spark.createDataFrame(
        [("e1", "T", "c", 1, 0, 5, None, None, None, Decimal("0.5"), "ctx", "k"),
         (None, "T", None, 1, 0, 6, None, "x" * 60, None, None, "y" * 51, None)],
        "event_id string, event_type string, company_id string, timestamp bigint, kafka_partition int, "
        "kafka_offset bigint, user_id string, ip_address string, session_id string, "
        "data_quality_score decimal(3,2), business_context string, partition_key string")
    got = gold.constraint_dead_letters(rows).collect()
    assert len(got) == 1 and got[0].kafka_offset == 6
    assert got[0].error_type == "constraint_violation"
    assert got[0].error_message == "violates: business_context, company_id, event_id, ip_address"
