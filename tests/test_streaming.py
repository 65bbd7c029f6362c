"""The streaming jobs equal the batch jobs for any micro-batch split and across restarts."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from quarry.operators import validate
from quarry.plans import strict
from quarry.sources import tables
from quarry.streaming import health
from quarry.streaming import pipelines as streams


def _split_topic(spark, small, parts):
    """Write the small raw topic as ``parts`` files in arrival-position order (one micro-batch each)."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = tables.raw_topic(spark, small).withColumn("_b", F.col("kafka_offset") % parts)
    paths = []
    for b in range(parts):
        p = os.path.join(src, f"part{b}")
        raw.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return src, paths


def _stage(paths, upto, feed):
    """Expose the first ``upto`` part files in the folder the stream reads."""
    import glob
    import shutil

    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            dst = os.path.join(feed, f"b{i}.parquet")
            if not os.path.exists(dst):
                shutil.copy(f, dst)


def test_stream_equals_batch_across_restart(spark, small):
    _, paths = _split_topic(spark, small, 3)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # First run sees one file; a restart picks up the rest from the checkpoint.
    _stage(paths, 1, feed)
    streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out)
    _stage(paths, 3, feed)
    streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out)

    batch = strict.silver(tables.raw_topic(spark, small)).select(*strict.SILVER_COLUMNS).drop("processed_at")
    stream = streams.silver_table(spark, out).select(*strict.SILVER_COLUMNS).drop("processed_at")
    assert sorted(stream.collect()) == sorted(batch.collect())

    # Each micro-batch left one row with its counts.
    found = health.health_table(spark, out).collect()
    parts = [strict.routed(spark.read.parquet(p)).agg(F.count("*"), F.count_if(~F.col("is_valid")), F.max("kafka_ts")).first() for p in paths]
    assert sorted((r.messages, r.rejected, r.newest_arrival) for r in found) == sorted(tuple(p) for p in parts)

    dl_batch = validate.dead_letters(strict.routed(tables.raw_topic(spark, small)))
    dl_stream = streams.dead_letter_rows(spark, out)
    assert sorted(dl_stream.collect()) == sorted(dl_batch.collect())


@pytest.mark.parametrize("snapshot_every", [20, 1])
def test_incremental_rollups_and_gold_equal_batch(spark, small, monkeypatch, snapshot_every):
    from quarry.operators import rollups
    from quarry.plans import gold
    from quarry.streaming import incremental

    monkeypatch.setattr(incremental, "SNAPSHOT_EVERY", snapshot_every)

    # A split where later files carry earlier arrivals of ids seen before
    # (offset modulo the number of parts), so corrections happen.
    _, paths = _split_topic(spark, small, 3)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = tables.gold_events(spark, small)
    _stage(paths, 2, feed)
    streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out, start)
    _stage(paths, 3, feed)
    streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out, start)

    raw = tables.raw_topic(spark, small)
    silver = strict.silver(raw)
    pairs = [
        (streams.company_type_activity_table(spark, out), rollups.company_type_activity(silver)),
        (streams.hourly_summary_table(spark, out), rollups.hourly_summary(silver)),
        (streams.hourly_merge_table(spark, out, tables.summary_state(spark, small)),
         gold.merge_summary(tables.summary_state(spark, small), rollups.hourly_summary_partials(
             gold.new_silver(gold.loadable(silver), start)))),
        (streams.gold_table(spark, out).drop("processed_at"),
         gold.merge_gold(start, silver).select("event_id", *gold.GOLD_COLUMNS).drop("processed_at")),
    ]
    for got, expected in pairs:
        assert sorted(got.collect(), key=repr) == sorted(expected.select(*got.columns).collect(), key=repr)


def test_replayed_micro_batch_adds_nothing(spark, small):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, paths = _split_topic(spark, small, 2)
    _stage(paths, 2, feed)
    streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out)
    before = sorted(streams.dead_letter_rows(spark, out).collect())
    # Replay: run the last micro-batch's write again, as a restart after a failed commit would.
    stream_df = streams.topic_file_stream(spark, feed)
    batch_df = spark.read.parquet(os.path.join(feed, "b1.parquet"))
    rejects = validate.dead_letters(strict.routed(batch_df)).withColumn("created_at", F.current_timestamp())
    streams._batch_writer(os.path.join(out, "dead_letters"))(rejects, 1)
    after = sorted(streams.dead_letter_rows(spark, out).collect())
    assert before == after
    assert stream_df.isStreaming


def test_business_rollups_stream_equals_batch(spark, small):
    from quarry.plans import lenient
    from quarry.streaming import business_rollups as br

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects = tables.archive_objects(spark, small)
    # Split so that later files hold objects that load earlier than ones already seen.
    parts = []
    for b in range(3):
        p = os.path.join(src, f"part{b}")
        objects.filter(F.abs(F.hash("object_key")) % 3 == b).coalesce(1).write.parquet(p)
        parts.append(p)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = tables.business_events(spark, small)
    _stage(parts, 2, feed)
    br.run(br.archive_file_stream(spark, feed, files_per_trigger=1), out, stored)
    _stage(parts, 3, feed)
    br.run(br.archive_file_stream(spark, feed, files_per_trigger=1), out, stored)

    got = br.company_analytics_table(spark, out)
    want = lenient.incremental_rollups_job(spark, small)
    assert sorted(got.collect(), key=repr) == sorted(want.select(*got.columns).collect(), key=repr)
    got = br.event_type_summary_table(spark, out)
    want = lenient.incremental_type_rollups_job(spark, small)
    assert sorted(got.collect(), key=repr) == sorted(want.select(*got.columns).collect(), key=repr)


def test_topic_copy_lands_every_message_once(spark, small):
    _, paths = _split_topic(spark, small, 3)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(paths, 2, feed)
    streams.run_topic_copy(streams.topic_file_stream(spark, feed, files_per_trigger=1), out)
    _stage(paths, 3, feed)
    path = streams.run_topic_copy(streams.topic_file_stream(spark, feed, files_per_trigger=1), out)
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "topic"]
    got = streams.read_batches(spark, path).select(*cols)
    want = tables.raw_topic(spark, small).select(*cols)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_lenient_archive_stream_equals_batch_load(spark, small):
    from quarry.plans import lenient, publish
    from quarry.streaming import business_rollups as br
    from quarry.streaming import lenient_archive as la

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects = tables.archive_objects(spark, small)
    parts = []
    for b in range(3):
        p = os.path.join(src, f"part{b}")
        objects.filter(F.abs(F.hash("object_key", F.lit("x"))) % 3 == b).coalesce(1).write.parquet(p)
        parts.append(p)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = tables.business_events(spark, small)
    _stage(parts, 1, feed)
    la.run(br.archive_file_stream(spark, feed, files_per_trigger=1), out, stored)
    _stage(parts, 3, feed)
    la.run(br.archive_file_stream(spark, feed, files_per_trigger=1), out, stored)
    cols = ["event_id", *lenient.BUSINESS_COLUMNS]
    got = la.business_events_table(spark, out).select(*cols)
    want = lenient.lenient_archive_load_job(spark, small).select(*cols)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    # The archive does not depend on how the objects were split either.
    got = la.archive_table(spark, out).drop("object_key")
    want = publish.enriched_archive_job(spark, small).select(*got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_gold_drops_an_id_whose_earlier_message_cannot_be_loaded(spark, small):
    import json

    from conftest import topic_frame

    feed, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    start = tables.gold_events(spark, small).limit(0)
    event = {"event_id": "made-up", "event_type": "USER_LOGIN", "user_id": "u", "timestamp": 1, "metadata": {}}
    allowed = spark.read.parquet(os.path.join(small, "gold_events.parquet")).select("event_type").first()[0]
    # The message that arrives in the second micro-batch stands earlier in the topic and has no company.
    for offset, company, expected in ((5, "c", ["made-up"]), (1, None, [])):
        value = json.dumps({**event, "event_type": allowed, "company_id": company})
        topic_frame(spark, [(0, offset, offset, None, value)]).coalesce(1).write.mode("append").parquet(feed)
        streams.run_bronze_to_silver(streams.topic_file_stream(spark, feed, files_per_trigger=1), out, start)
        assert [r.event_id for r in streams.gold_table(spark, out).collect()] == expected
