"""Flat-request ingest and the hourly rollup merge against plain-Python versions."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

import brute
from quarry.plans import gold
from quarry.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_merge_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw = [r.asDict() for r in tables.raw_topic(spark, base).collect()]
    stored_ids = {r.event_id for r in tables.gold_events(spark, base).select("event_id").collect()}
    groups = {}
    silver = brute.silver(raw).values()
    for s in sorted(silver, key=lambda s: (s["kafka_ts"], s["kafka_partition"], s["kafka_offset"])):
        if s["event_id"] is None or s["event_id"] in stored_ids or s["company_id"] is None or s["timestamp"] is None:
            continue
        hour = dt.datetime.fromtimestamp(s["timestamp"] // 1000, dt.timezone.utc).replace(
            minute=0, second=0, microsecond=0, tzinfo=None)
        key = (s["company_id"], s["event_type"], s["business_context"] or "other", hour)
        g = groups.setdefault(key, {"n": 0, "first": s["timestamp"], "sum": Decimal(0)})
        g["n"] += 1
        g["last"] = s["timestamp"]
        g["sum"] += s["data_quality_score"] or Decimal(0)
    expected = {}
    for r in tables.summary_state(spark, base).collect():
        key = (r.company_id, r.event_type, r.business_context, r.date_hour.replace(tzinfo=None))
        expected[key] = (r.event_count, r.first_event_timestamp, r.last_event_timestamp, r.avg_data_quality_score)
    for key, g in groups.items():
        if key in expected:
            n0, f0, _, a0 = expected[key]
            n = n0 + g["n"]
            total = (a0 or Decimal(0)) * n0 + g["sum"]
            expected[key] = (n, f0, g["last"], brute.half_up(total / n))
        else:
            expected[key] = (g["n"], g["first"], g["last"], brute.half_up(g["sum"] / g["n"]))
    got = {(r.company_id, r.event_type, r.business_context, r.date_hour.replace(tzinfo=None)):
           (r.event_count, r.first_event_timestamp, r.last_event_timestamp, r.avg_data_quality_score)
           for r in gold.hourly_summary_merge_job(spark, base).collect()}
    assert got == expected
