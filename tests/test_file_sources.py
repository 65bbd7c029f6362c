"""Text lines with their places, objects found by name, and event files loaded once."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import publish
from quarry.sources import object_files, tables, text_lines
from quarry.streaming import file_drop


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_lines_keep_their_file_and_number(spark):
    folder = _tmp()
    texts = {"a.txt": "one\n\nthree\n", "b.txt": "x", "c.txt": "".join(f"line {i}\n" for i in range(5000))}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001b")  # the large file is read in several blocks
    try:
        found = sorted((r.file_name, r.line_no, r.raw_line) for r in text_lines.read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, i, line) for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1))


def test_exported_lines_are_read_back(spark):
    lines = spark.range(50).select(F.to_json(F.struct("id")).alias("line")).repartition(3)
    folder = os.path.join(_tmp(), "out")
    names = publish.write_jsonl(lines, folder, "events", ".jsonl")
    found = text_lines.read_lines(spark, folder).collect()
    assert {r.file_name for r in found} == set(names)
    assert sorted(json.loads(r.raw_line)["id"] for r in found) == list(range(50))


def test_objects_are_listed_and_found_by_exact_id(spark):
    root = _tmp()
    objects = {"raw-events/2025/03/03/a-1.json": "{}", "raw-events/2025/03/04/a-12.json": '{"x": 1}', "raw-events/2025/03/04/a-1.json": "[]",
               "tmp/upload.txt": "text", "raw-events/2025/03/04/b*[1].json": "1"}
    for key, content in objects.items():
        os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
        with open(os.path.join(root, key), "w") as file:
            file.write(content)
    listed = object_files.list_objects(spark, root)
    assert {r.object_key: r.size_bytes for r in listed.collect()} == {k: len(v) for k, v in objects.items()}
    assert "content" not in listed._jdf.queryExecution().optimizedPlan().output().toString()
    assert object_files.list_objects(spark, root, "raw-events/2025/03/03").count() == 1
    assert sorted(r.content for r in object_files.find_event(spark, root, "a-1").collect()) == ["[]", "{}"]
    assert [r.content for r in object_files.find_event(spark, root, "b*[1]").collect()] == ["1"]
    assert object_files.find_event(spark, root, "2025").count() == 0


def test_files_load_once_in_order_of_their_names(spark, small):
    """Made-up events; the file whose name comes first arrives last."""
    folder, out = _tmp(), _tmp()
    start = tables.business_events(spark, small).limit(0)
    event = lambda i, company, kind: json.dumps({"event_id": i, "event_type": kind, "company_id": company, "timestamp": 5})
    files = {"b.json": [event("x", "late", "UserB"), "{'a': 1}", "", event(None, "c", "T")], "a.json": [event("x", "early", "UserA"), event("y", "c", "T")]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write("\n".join(lines) + "\n")
        for _ in range(2):  # the second run finds nothing new
            file_drop.run(spark, folder, out, start)
    rows = {r.event_id: (r.company_id, r.event_type) for r in file_drop.business_events_table(spark, out).collect()}
    assert rows == {"x": ("early", "UserB"), "y": ("c", "T")}
    assert sorted(map(tuple, file_drop.file_report(spark, out).collect())) == [("a.json", 2, 0, 0, 2, 0), ("b.json", 4, 2, 1, 0, 1)]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r.file_name, r.line_no, r.status) for r in bad) == [("b.json", 2, "malformed"), ("b.json", 3, "malformed"), ("b.json", 4, "rejected")]
