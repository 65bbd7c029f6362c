"""Silver deduplication and the hourly rollup against plain-Python versions over the small tables."""

import datetime as dt
from decimal import Decimal

import brute
from quarry.operators import rollups
from quarry.plans import strict
from quarry.sources import tables


def _raw_rows(spark, small):
    return [r.asDict() for r in tables.raw_topic(spark, small).collect()]


def test_silver_matches_brute_force(spark, small):
    expected = brute.silver(_raw_rows(spark, small))
    got = {r.event_id: r for r in strict.silver(tables.raw_topic(spark, small)).collect()}
    assert set(got) == set(expected)
    for eid, e in expected.items():
        g = got[eid]
        assert (g.kafka_partition, g.kafka_offset) == (e["kafka_partition"], e["kafka_offset"])
        assert g.event_type == e["event_type"] and g.company_id == e["company_id"]
        assert g.timestamp == e["timestamp"]
        assert g.data_quality_score == e["data_quality_score"]
        assert g.business_context == e["business_context"]


def test_hourly_summary_matches_brute_force(spark, small):
    silver_rows = brute.silver(_raw_rows(spark, small)).values()
    groups = {}
    for r in sorted(silver_rows, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        if r["company_id"] is None or r["timestamp"] is None:
            continue
        hour = dt.datetime.fromtimestamp(r["timestamp"] // 1000, dt.timezone.utc).replace(
            minute=0, second=0, microsecond=0)
        key = (r["company_id"], r["event_type"], r["business_context"] or "other", hour)
        g = groups.setdefault(key, {"n": 0, "first": r["timestamp"], "s": Decimal(0)})
        g["n"] += 1
        g["last"] = r["timestamp"]
        g["s"] += r["data_quality_score"] or Decimal(0)
    got = rollups.hourly_summary(strict.silver(tables.raw_topic(spark, small))).collect()
    assert len(got) == len(groups)
    for row in got:
        key = (row.company_id, row.event_type, row.business_context,
               row.date_hour.replace(tzinfo=dt.timezone.utc) if row.date_hour.tzinfo is None else row.date_hour)
        g = groups[key]
        assert row.event_count == g["n"]
        assert row.first_event_timestamp == g["first"] and row.last_event_timestamp == g["last"]
        assert row.avg_data_quality_score == brute.half_up(g["s"] / g["n"])


def test_company_type_activity_first_and_last_by_arrival(spark):
    from conftest import topic_frame

    ev = '{{"event_id":"{i}","event_type":"USER_LOGIN","company_id":"c","timestamp":{t}}}'
    raw = topic_frame(spark, [
        (0, 0, 100, None, ev.format(i="a", t=5000)),   # arrives first, late event time
        (1, 0, 200, None, ev.format(i="b", t=1000)),
        (0, 1, 300, None, ev.format(i="a", t=1)),      # redelivery: dropped
    ])
    row = rollups.company_type_activity(strict.silver(raw)).first()
    assert (row.event_count, row.first_seen, row.last_seen) == (2, 5000, 1000)


def test_null_ids_form_one_key(spark):
    from conftest import topic_frame

    ev = '{"event_id":null,"event_type":"USER_LOGIN","company_id":"c","timestamp":1}'
    raw = topic_frame(spark, [(0, 0, 5, None, ev), (1, 0, 4, None, ev)])
    rows = strict.silver(raw).collect()
    assert len(rows) == 1 and rows[0].kafka_partition == 1
