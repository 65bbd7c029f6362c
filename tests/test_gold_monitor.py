"""The monitored gold load against plain Python, for one and for several micro-batches."""

import datetime as dt
import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

import brute
from conftest import topic_frame
from quarry.session import work_dir
from quarry.sources import tables
from quarry.streaming import gold_monitor
from quarry.streaming.keyed_store import KeyedStore
from quarry.streaming.pipelines import topic_file_stream


def expected_rows(messages, gold):
    """The monitor's rows for all messages, taken one by one in order of arrival."""
    before = {r["event_id"] for r in gold}
    table = {r["event_id"]: r["timestamp"] for r in gold}
    days, seen = defaultdict(lambda: defaultdict(int)), set()
    newest = {}
    for m in sorted(messages, key=lambda m: (m["kafka_ts"], m["kafka_partition"], m["kafka_offset"])):
        day = m["kafka_ts"].date()
        event, error = brute.route(bytes(m["value"]))
        event_id = brute.text(event["event_id"]) if error is None else None
        if error is not None:
            outcome = "rejected"
        elif event_id in seen:
            outcome = "duplicates"
        elif None in (event_id, brute.text(event["company_id"]), brute.ts_int(event["timestamp"])):
            outcome = "refused"
        else:
            outcome = "updated" if event_id in before else "inserted"
            table.setdefault(event_id, brute.ts_int(event["timestamp"]))
        if error is None:
            seen.add(event_id)
        days[day]["messages"] += 1
        days[day][outcome] += 1
        newest[day] = (len(table), sorted(table, key=lambda e: (-table[e], e.encode()))[:gold_monitor.NEWEST])
    counts = ("messages", "rejected", "duplicates", "refused", "updated", "inserted")
    return {day: (*(found[c] for c in counts), *newest[day]) for day, found in days.items()}


def monitored(spark, out):
    rows = gold_monitor.monitor_table(spark, out).collect()
    assert len({r.day for r in rows}) == len(rows)
    return {r.day: tuple(r)[1:] for r in rows}


def event(event_id, day, company="c", **more):
    return json.dumps({"event_id": event_id, "event_type": "USER_LOGIN", "company_id": company, "timestamp": 10**12 + day, **more})


def test_late_files_and_restarts_end_in_the_same_rows(spark, small):
    # Made-up messages.  The second file is late: it moves ids to earlier days.
    gold = tables.gold_events(spark, small).limit(3)
    stored = gold.first().event_id
    day = 86_400
    files = [
        [(0, 1, 2 * day, None, event("a", 1)), (0, 2, 2 * day + 1, None, event("a", 2)), (0, 3, 4 * day, None, event("b", 10**12)),
         (0, 4, 4 * day, None, event(stored, 3)), (0, 5, 4 * day, None, "no json"), (0, 6, 4 * day + 5, None, event(None, 3))],
        [(1, 1, 3 * day, None, event("b", 5, company=None)), (1, 2, 3 * day, None, event(None, 3)), (1, 3, day, None, event("a", 10**13))],
        [(0, 7, 5 * day, None, event("c", 10**12)), (0, 8, 5 * day, None, event(stored, 4)), (0, 9, 5 * day, None, event("d", 10**12))],
    ]
    folder, out = work_dir(spark, "topic"), work_dir(spark, "monitor")
    sent = []
    for rows in files:
        topic_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        sent += rows
        for _ in range(2):  # the second run finds nothing new
            gold_monitor.run(topic_file_stream(spark, folder), out, gold)
        messages = [r.asDict() for r in topic_frame(spark, sent).collect()]
        expected = expected_rows(messages, [r.asDict() for r in gold.collect()])
        assert monitored(spark, out) == expected
        assert KeyedStore(spark, os.path.join(out, "gold")).table().count() == max(expected.items())[1][-2]


def test_a_week_of_odd_messages(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    week = tables.raw_topic(spark, base).where(F.col("kafka_ts") < F.lit(dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)))
    gold = tables.gold_events(spark, base)
    folder, out = work_dir(spark, "topic"), work_dir(spark, "monitor")
    week.write.parquet(folder)
    gold_monitor.run(topic_file_stream(spark, folder), out, gold)
    assert monitored(spark, out) == expected_rows([r.asDict() for r in week.collect()], [r.asDict() for r in gold.collect()])
