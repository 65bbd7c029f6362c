"""Writers round-trip their rows, and date-partitioned outputs prune by date."""

import datetime as dt
import json
import os
import tempfile

from quarry.plans import lenient, publish
from quarry.sources import tables


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_archive_keeps_earlier_loads_and_last_versions(spark):
    path = os.path.join(_tmp(), "archive")
    day = dt.date(2025, 3, 3)
    for rows in ([("a", "1"), ("b", "1")], [("b", "2"), ("c", "2")]):
        publish.write_archive(spark.createDataFrame([(day, *r) for r in rows], "day date, event_id string, content string"), path, "day")
    found = publish.read_archive(spark, path, "day").collect()
    assert sorted((r.event_id, r.content) for r in found) == [("a", "1"), ("b", "2"), ("c", "2")]


def test_jsonl_export_round_trip(spark, small):
    lines = publish.jsonl_export(lenient.enriched(tables.archive_objects(spark, small)))
    folder = os.path.join(_tmp(), "export")
    names = publish.write_jsonl(lines, folder, "events", ".jsonl")
    assert names and names == sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))
    assert names[0] == f"events-00000-of-{len(names):05d}.jsonl"
    back = sorted(_without_clock(r.value) for r in spark.read.text(folder).collect())
    want = sorted(_without_clock(r.line) for r in lines.collect())
    assert back == want
    assert all("pipeline_version" in json.loads(x) for x in back)


def _without_clock(text):
    """JSON text without processed_at, which each evaluation stamps anew."""
    doc = json.loads(text)
    doc.pop("processed_at", None)
    return json.dumps(doc, sort_keys=True)


def test_topic_sink_round_trip(spark, small):
    msgs = publish.topic_sink_job(spark, small)
    path = os.path.join(_tmp(), "topics")
    publish.write_topic(msgs, path)
    back = spark.read.json(path).select("topic", "key", "value")
    rows = sorted(((r.topic, r.key, _without_clock(r.value)) for r in back.collect()), key=repr)
    assert rows == sorted(((r.topic, r.key, _without_clock(r.value)) for r in msgs.collect()), key=repr)
    topics = {r[0] for r in back.select("topic").distinct().collect()}
    assert topics == {"silver-events", "dead-letter"}
