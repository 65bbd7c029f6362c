"""Whole runs and second passes against plain-Python versions over the small and odd tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from quarry.plans import replay, runs
from quarry.session import work_dir
from quarry.sources import tables
from quarry.streaming import gold_sink

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def flat_event(body):
    """The flat request in an events-route body, or None when it is rejected."""
    ok, value = brute.strict_value(body)
    if not ok or not isinstance(value, dict) or not all(isinstance(value.get(f), str) for f in ("event_type", "company_id")):
        return None
    if any(value.get(f) is not None and not isinstance(value[f], str) for f in ("user_id", "ip_address", "user_agent", "session_id")):
        return None
    m = value.get("metadata")
    return value if m is None or isinstance(m, dict) and all(isinstance(x, str) for x in m.values()) else None


@FOLDERS
def test_ingest_run_answers_every_request_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expected = {}
    requests = rows_of(tables.landed_requests(spark, base))
    for r in requests:
        expected[r["request_id"]] = ["accepted", 0, 0, 0]
        if r["route"] == "events":
            expected[r["request_id"]] = ["accepted", 1, 1, 0] if flat_event(r["body"]) else ["rejected", 0, 0, 0]
    for rid, _, error, _ in brute.collect_rows(requests):
        if error == "malformed_request":
            expected[rid][0] = "rejected"
        elif error is None:
            expected[rid] = [expected[rid][0], *(n + 1 for n in expected[rid][1:])]
    out = work_dir(spark, "runs")
    for _ in range(2):  # the second run adds nothing
        runs.run_ingest(tables.landed_requests(spark, base), out)
        got = runs.ingest_report(spark, out).collect()
        assert len(got) == len(requests)
        assert {r.request_id: list(r[1:]) for r in got} == expected


@FOLDERS
def test_requests_end_in_gold_or_among_dead_letters(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    requests = {r["request_id"]: r for r in rows_of(tables.landed_requests(spark, base))}
    events = {(rid, i): {**fields, "ip_address": requests[rid]["client_host"], "user_agent": requests[rid]["user_agent"]}
              for rid, i, error, fields in brute.collect_rows(requests.values()) if error is None}
    for r in requests.values():
        if r["route"] == "events" and flat_event(r["body"]):
            event = flat_event(r["body"])
            events[r["request_id"], 0] = {**event, "ip_address": event.get("ip_address") or r["client_host"]}
    expected = {}
    for key, event in events.items():
        sizes = {"event_type": 255, "user_id": 255, "company_id": 255, "session_id": 255, "ip_address": 45}
        if event["event_type"] not in brute.ALLOWED:
            expected[key] = ("dead_letter", "invalid_event_type", None, None)
        elif event["company_id"] is None or any(len(event.get(c) or "") > n for c, n in sizes.items()) \
                or len(f"{event['company_id']}_{event['event_type']}") > 255:
            expected[key] = ("dead_letter", "constraint_violation", None, None)
        else:
            expected[key] = ("gold", None, brute.completeness(event), brute.prefix_context(event["event_type"]))
    gold, summary = tables.gold_events(spark, base), tables.summary_state(spark, base)
    out = work_dir(spark, "runs")
    runs.run_requests_to_gold(tables.landed_requests(spark, base), gold, summary, out)
    got = runs.request_outcomes(spark, out).collect()
    assert {(r.request_id, r.element_index): tuple(r[4:]) for r in got} == expected and len(got) == len(expected)
    stored = sum(e[0] == "gold" for e in expected.values())
    after = spark.read.parquet(os.path.join(out, "gold"))
    assert after.count() == gold.count() + stored
    total = lambda df: df.agg({"event_count": "sum"}).first()[0] or 0
    first_summary = spark.read.parquet(os.path.join(out, "hourly_summary"))
    assert total(first_summary) == total(summary.dropDuplicates(["company_id", "event_type", "business_context", "date_hour"])) + stored
    again = work_dir(spark, "runs")
    runs.run_requests_to_gold(tables.landed_requests(spark, base), after, first_summary, again)
    assert spark.read.parquet(os.path.join(again, "gold")).count() == after.count()
    assert total(spark.read.parquet(os.path.join(again, "hourly_summary"))) == total(first_summary)


@FOLDERS
def test_silver_replayed_from_its_topic_keeps_every_field(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw = rows_of(tables.raw_topic(spark, base))
    value_at = {(r["kafka_partition"], r["kafka_offset"]): bytes(r["value"]) for r in raw}
    expected = brute.silver(raw)
    got = replay.silver_topic_replay_job(spark, base).collect()
    assert {r.event_id for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        e, original = expected[r.event_id], brute.strict_object(value_at[r.kafka_partition, r.kafka_offset])
        for c in ("event_type", "company_id", "timestamp", "kafka_partition", "kafka_offset", "data_quality_score", "business_context"):
            assert getattr(r, c) == e[c], (r.event_id, c)
        for c in ("user_id", "ip_address", "user_agent", "session_id"):
            assert getattr(r, c) == brute.text(original.get(c)), (r.event_id, c)
        assert (json.loads(r.metadata) if r.metadata is not None else None) == original.get("metadata")
        assert json.loads(r.extra_fields) == {k: v for k, v in original.items() if k not in replay.REPLAYED_COLUMNS}
        assert r.processed_at is not None


@FOLDERS
def test_dead_letters_that_pass_now_are_recovered_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    known = {r.event_id for r in tables.gold_events(spark, base).select("event_id").collect()}
    letters = [r for r in rows_of(tables.output_topics(spark, base)) if r["topic"] == "dead-letter"]
    expected = {}
    for r in sorted(letters, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        event = (brute.strict_object(bytes(r["value"])) or {}).get("raw_event")
        obj, error = brute.route(event.encode()) if isinstance(event, str) else (None, "malformed_json")
        eid = brute.text(obj.get("event_id")) if obj else None
        outcome = "rejected" if error else "duplicate" if eid in known else "recovered"
        if not error:
            known.add(eid)
        expected[r["kafka_partition"], r["kafka_offset"]] = (eid, error, outcome)
    got = replay.dead_letter_redrive_job(spark, base).collect()
    assert {(r.kafka_partition, r.kafka_offset): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert {"recovered", "rejected"} <= {e[2] for e in expected.values()}


@FOLDERS
def test_archive_table_has_each_event_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    objects, last, copies = rows_of(tables.archive_objects(spark, base)), {}, Counter()
    for o in sorted(objects, key=lambda o: (o["last_modified"], o["object_key"], o["bucket"])):
        event = brute.strict_object(o["content"].encode())
        if o["object_key"].startswith("raw-events/") and o["object_key"].endswith(".json") \
                and event and isinstance(event.get("event_id"), str) and event["event_id"]:
            last[event["event_id"]] = (o["object_key"], event)
            copies[event["event_id"]] += 1
    got = replay.archive_compaction_job(spark, base).collect()
    assert {r.event_id: r.copies for r in got} == copies and len(got) == len(copies)
    for r in got:
        key, event = last[r.event_id]
        try:
            day = dt.datetime.strptime(key[11:21], "%Y/%m/%d").date()
        except ValueError:
            day = None
        assert r.ingest_date == day and json.loads(r.event) == event
        assert (r.event_type, r.company_id, r.user_id) == tuple(brute.text(event.get(c)) for c in ("event_type", "company_id", "user_id"))
        assert r.timestamp == (event.get("timestamp") if type(event.get("timestamp")) is int else None)


@FOLDERS
def test_gold_sink_resumes_and_counts_new_events_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    starts = {}
    for r in sorted(rows_of(tables.output_offsets(spark, base)), key=lambda r: (r["committed_at"], r["committed_offset"])):
        if r["group_id"] == "gold-sink" and r["topic"] == "silver-events":
            starts[r["kafka_partition"]] = r["committed_offset"]
    key = ("company_id", "event_type", "business_context", "date_hour")
    values = ("event_count", "first_event_timestamp", "last_event_timestamp", "avg_data_quality_score")
    stored = {tuple(r[k] for k in key): [r[v] for v in values] for r in rows_of(tables.summary_state(spark, base))}
    known = {r.event_id for r in tables.gold_events(spark, base).select("event_id").collect()}
    batch = defaultdict(list)
    messages = [r for r in rows_of(tables.output_topics(spark, base))
                if r["topic"] == "silver-events" and r["kafka_offset"] >= starts.get(r["kafka_partition"], 0)]
    for r in sorted(messages, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        e = brute.strict_object(bytes(r["value"]))
        if not e or not all(isinstance(e.get(c), str) for c in ("event_id", "event_type", "company_id")) \
                or type(e.get("timestamp")) is not int or e["event_id"] in known:
            continue
        known.add(e["event_id"])
        hour = dt.datetime.fromtimestamp(e["timestamp"] // 3_600_000 * 3600, dt.timezone.utc)
        context = e["business_context"] if e.get("business_context") is not None else "other"
        score = brute.half_up(Decimal(repr(e.get("data_quality_score") or 0)))
        batch[e["company_id"], e["event_type"], context, hour].append((e["timestamp"], score))
    as_utc = lambda k: (*k[:3], k[3].astimezone(dt.timezone.utc))
    expected = {as_utc(k): v for k, v in stored.items()}
    for k, events in batch.items():
        n, total = len(events), sum(s for _, s in events)
        if k in expected:
            m, first, _, mean = expected[k]
            expected[k] = [m + n, first, events[-1][0], brute.half_up(((mean or 0) * m + total) / (m + n))]
        else:
            expected[k] = [n, events[0][0], events[-1][0], brute.half_up(total / n)]
    got = gold_sink.gold_sink_run_job(spark, base).collect()
    assert batch and len(got) == len(expected)
    assert {as_utc(tuple(r[k] for k in key)): [r[v] for v in values] for r in got} == expected
