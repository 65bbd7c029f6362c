"""Reports over the raw topic, gold table and archive against plain-Python versions over the small and odd tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from quarry.plans import gold, lenient, reports, strict
from quarry.sources import tables

FOLDERS = ["sf0.001", "odd"]


def utc(t):
    return t.astimezone(dt.timezone.utc)


def millis(t):
    return (utc(t) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module", params=FOLDERS)
def topic(spark, data_dir, request):
    """(tables folder, raw messages with their object, error and id as text)."""
    base = os.path.join(data_dir, request.param)
    rows = [r.asDict() for r in tables.raw_topic(spark, base).collect()]
    for r in rows:
        r["obj"], r["error"] = brute.route(bytes(r["value"]))
        r["id"] = brute.text(r["obj"].get("event_id")) if r["obj"] else None
    return base, rows


def test_dead_letter_report(spark, topic):
    base, rows = topic
    day = lambda r: utc(r["kafka_ts"]).date()
    messages, rejects = Counter(map(day, rows)), Counter((day(r), r["error"]) for r in rows if r["error"])
    got = reports.dead_letter_report_job(spark, base).collect()
    assert sorted(map(tuple, got)) == sorted((d, e, n, messages[d]) for (d, e), n in rejects.items())


def test_redelivery_audit(spark, topic):
    base, rows = topic
    by_id = defaultdict(list)
    for r in rows:
        if r["error"] is None and r["id"] is not None:
            by_id[r["id"]].append(r)
    expected = {k: (len(v), len({bytes(r["value"]) for r in v}), min(r["kafka_ts"] for r in v), max(r["kafka_ts"] for r in v))
                for k, v in by_id.items() if len(v) > 1}
    got = reports.redelivery_audit_job(spark, base).collect()
    assert expected and {r.event_id: tuple(r[1:]) for r in got} == expected


def test_late_arrival_report(spark, topic):
    base, rows = topic
    delays = defaultdict(list)
    for e in brute.silver(rows).values():
        if e["timestamp"] is not None:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=e["timestamp"])).date()
            delays[day].append(millis(e["kafka_ts"]) - e["timestamp"])
    got = {r.day: tuple(r[1:]) for r in reports.late_arrival_report_job(spark, base).collect()}
    assert got == {d: (len(v), sum(x > 3_600_000 for x in v), sum(x < 0 for x in v), max(v), sum(x > 3_600_000 for x in v) / len(v))
                   for d, v in delays.items()}


def test_ingest_metrics(spark, topic):
    base, rows = topic
    minute = lambda r: utc(r["kafka_ts"]).replace(second=0, microsecond=0)
    messages, valid = Counter(map(minute, rows)), Counter(minute(r) for r in rows if r["error"] is None)
    got = {utc(r.window_start): tuple(r[1:]) for r in reports.ingest_metrics_job(spark, base).collect()}
    assert got == {m: (n, valid[m], n - valid[m], n / 60, (n - valid[m]) / n) for m, n in messages.items()}


def test_latency_quantiles(spark, topic):
    base, rows = topic
    delays = defaultdict(list)
    for r in rows:
        if r["error"] is None and type(r["obj"]["timestamp"]) is int:
            delays[utc(r["kafka_ts"]).replace(minute=0, second=0, microsecond=0)].append(millis(r["kafka_ts"]) - r["obj"]["timestamp"])
    got = {utc(r.hour): tuple(r[1:]) for r in reports.ingest_latency_quantiles_job(spark, base).collect()}
    rank = lambda v, p: sorted(v)[math.ceil(p * len(v)) - 1]
    assert got == {h: (len(v), rank(v, 0.5), rank(v, 0.95), rank(v, 0.99)) for h, v in delays.items()}


def test_companies_of_valid_messages(spark, topic):
    base, rows = topic
    valid = [(r["obj"]["event_type"], brute.text(r["obj"]["company_id"])) for r in rows if r["error"] is None]
    named = [v for v in valid if v[1] is not None]
    got = {r.event_type: tuple(r[1:]) for r in reports.approx_companies_by_type_job(spark, base).collect()}
    assert got == {t: (n, len({c for e, c in named if e == t})) for t, n in Counter(t for t, _ in named).items()}
    heavy = {c: n for c, n in Counter(c for _, c in named).items() if n >= 0.01 * len(valid)}
    assert heavy and {r[0]: r[1] for r in reports.heavy_hitter_companies_job(spark, base).collect()} == heavy


def test_hourly_summary_by_arrival(spark, topic):
    base, rows = topic
    groups = defaultdict(list)
    for e in brute.silver(rows).values():
        if e["company_id"] is not None and e["timestamp"] is not None:
            hour = utc(e["kafka_ts"]).replace(minute=0, second=0, microsecond=0)
            groups[e["company_id"], e["event_type"], e["business_context"] or "other", hour].append(e)
    got = {(*r[:3], utc(r[3])): tuple(r[4:]) for r in strict.hourly_summary_by_arrival_job(spark, base).collect()}
    assert got == {k: (len(v), v[0]["timestamp"], v[-1]["timestamp"],
                       brute.half_up(sum(e["data_quality_score"] or 0 for e in v) / brute.Decimal(len(v)))) for k, v in groups.items()}


def test_jsonl_source_numbers_lines_in_topic_order(spark, topic, monkeypatch):
    monkeypatch.setattr(reports, "LINE_RANGE", 7)  # many ranges in a small topic
    base, rows = topic
    got = sorted(reports.jsonl_source_job(spark, base).collect())
    assert [r.line_no for r in got] == list(range(1, len(rows) + 1))
    for r, raw in zip(got, sorted(rows, key=lambda r: (r["kafka_partition"], r["kafka_offset"]))):
        line = bytes(raw["value"]).decode("utf-8", "replace").replace("\n", "").replace("\r", "")
        if "�" not in line:
            assert r.raw_line == line
            assert r.parsed == (brute.strict_object(line.encode()) is not None)


def test_gold_reconciliation_and_change_log(spark, topic):
    base, rows = topic
    stored = {r.event_id: (r.data_quality_score, r.business_context) for r in tables.gold_events(spark, base).collect()}
    silver = {k: (e["data_quality_score"], e["business_context"]) for k, e in brute.silver(rows).items() if k is not None}
    status = lambda k: "missing_in_gold" if k not in stored else "not_in_silver" if k not in silver else \
        "match" if stored[k] == silver[k] else "stale"
    got = {r.event_id: r.status for r in gold.gold_reconciliation_job(spark, base).collect()}
    assert got == {k: status(k) for k in {*stored, *silver}}
    last = {}
    for r in sorted(rows, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        o = r["obj"]
        if r["error"] is None and r["id"] is not None and o["company_id"] is not None and brute.ts_int(o["timestamp"]) is not None:
            score = brute.completeness(o)
            last[r["id"]] = (score, brute.prefix_context(o["event_type"]) if score is not None else None)
    action = lambda k: "inserted" if k not in stored else "unchanged" if stored[k] == last[k] else "updated"
    got = {r.event_id: (r.action, r.new_score, r.new_context) for r in gold.upsert_change_log_job(spark, base).collect()}
    assert got == {k: (action(k), *v) for k, v in last.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_analytics_after_the_archive_load(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = defaultdict(list)
    for r in lenient.lenient_archive_load_job(spark, base).collect():
        rows[r.company_id].append(r)
    got = {r.company_id: tuple(r[1:]) for r in lenient.company_analytics_refreshed_job(spark, base).collect()}
    for company, events in rows.items():
        scores = [r.data_quality_score for r in events if r.data_quality_score is not None]
        mean = brute.half_up(sum(scores) / len(scores)) if scores else None
        contexts = Counter(r.business_context for r in events if r.business_context is not None)
        assert got[company] == (len(events), max(r.timestamp for r in events), mean, contexts)
    assert len(got) == len(rows)
