"""Topic messages of the ingest routes, archive-load rejects and resumable consumption."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import lenient, reports
from quarry.sources import tables


def test_archive_rejects_have_reasons(spark, small):
    rej = lenient.rejects(tables.archive_objects(spark, small))
    reasons = {r[0] for r in rej.select("error_type").distinct().collect()}
    assert reasons <= {"malformed_json", "missing_fields", "invalid_event_type", "constraint_violation"}
    assert rej.filter(F.col("error_message").isNull()).count() == 0


def test_consume_then_commit_resumes_where_it_stopped(spark, small):
    raw = tables.raw_topic(spark, small)
    offsets = tables.group_offsets(spark, small)
    group = offsets.agg(F.min("group_id")).first()[0]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    commits = os.path.join(out, "commits")
    seen = []
    reports.consume_from_commits(raw, offsets, group, lambda df: seen.append(df.count()), commits)
    log = offsets.unionByName(spark.read.parquet(commits).select(*offsets.columns))
    again = reports.resume_from_committed_offsets(raw, log, group)
    assert seen[0] > 0 and again.count() == 0


def test_kafka_starting_offsets_follow_latest_commits(spark, small):
    from quarry.streaming import pipelines

    offsets = tables.group_offsets(spark, small)
    group = offsets.agg(F.min("group_id")).first()[0]
    text = pipelines.committed_starting_offsets(offsets, group, partitions=[0, 1, 2, 99])
    positions = json.loads(text)["raw-events"]
    latest = {r.kafka_partition: r.committed_offset for r in
              reports.latest_commits(offsets).filter(F.col("group_id") == group).collect()}
    assert positions["99"] == -2
    assert all(positions[str(p)] == o for p, o in latest.items())
