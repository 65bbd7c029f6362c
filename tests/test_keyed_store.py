"""Tables kept as changes, dated folders that expire, and deliveries to an outside table."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import delivery, gold, strict
from quarry.sources import tables
from quarry.sources.dated_store import DatedStore
from quarry.streaming.keyed_store import KeyedStore


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_store_keeps_the_newest_row_of_each_key(spark, compact_every):
    store = KeyedStore(spark, os.path.join(_tmp(), "t"), key="k", buckets=4, compact_every=compact_every)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    held = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert store.table() is None and store.lookup(rows(("a", 0))) is None
    store.start(rows(("a", 1), ("b", 1), (None, 1)), 0)
    for _ in range(2):  # a replay writes the same version again
        store.start(rows(("a", 1), ("b", 1), (None, 1)), 0)
        store.append(rows(("a", 2), ("c", None)), 0)
    store.append(rows((None, 3)), 1, gone=rows(("b", 0), ("x", 0)))
    store.append(rows(("b", 4)), 2)
    store.append(rows(("b", 4)).limit(0), 3)
    assert held(store.table()) == sorted([("a", 2), ("b", 4), ("c", None), (None, 3)], key=repr)
    assert held(store.table(before=2)) == sorted([("a", 2), ("c", None), (None, 3)], key=repr)
    assert held(store.table(before=0)) == sorted([("a", 1), ("b", 1), (None, 1)], key=repr)
    assert held(store.lookup(rows(("b", 0), (None, 0), ("y", 0)))) == sorted([("b", 4), (None, 3)], key=repr)


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_a_repeated_write_replaces_the_first_one(spark, compact_every):
    store = KeyedStore(spark, os.path.join(_tmp(), "t"), key="k", buckets=4, compact_every=compact_every)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v int")
    store.append(rows(("a", 1), ("b", 1)), 0)
    store.append(rows(("a", 2), ("c", 2)), 1)
    store.append(rows(("b", 3)), 1)
    assert sorted(tuple(r) for r in store.table().collect()) == [("a", 1), ("b", 3)]


def test_a_write_and_a_lookup_cost_as_much_as_their_keys(spark):
    path = os.path.join(_tmp(), "t")
    store = KeyedStore(spark, path, key="k", buckets=64)
    store.start(spark.range(20_000).select(F.col("id").cast("string").alias("k"), "id"), 0)
    few = spark.range(3).select(F.col("id").cast("string").alias("k"), (F.col("id") + 1).alias("id"))
    store.append(few, 0)
    assert spark.read.parquet(os.path.join(path, "batch_id=0")).count() == 3
    found = store.lookup(few)
    assert sorted(map(tuple, found.collect())) == [("0", 1), ("1", 2), ("2", 3)]
    buckets = {f.rsplit("bucket=", 1)[1].split("/")[0] for f in store._changes(None).where(
        F.col("bucket").isin([r[0] for r in few.select(store._bucket()).distinct().collect()])).inputFiles()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert buckets and "PartitionFilters: [bucket" in plan


def test_expired_dates_are_deleted_and_stay_away(spark):
    day = lambda n, hour=0: dt.datetime(2025, 3, n, hour, tzinfo=dt.timezone.utc)
    rows = [("a", day(n, hour)) for n in range(1, 6) for hour in (0, 12)] + [("b", day(1)), ("c/d", day(1))]
    store = DatedStore(spark, spark.createDataFrame(rows, "topic string, kafka_ts timestamp"), "messages")
    week = {"a": dt.timedelta(days=7)}
    left = lambda: sorted((r.topic, r.kafka_ts.astimezone(dt.timezone.utc)) for r in store.messages().collect())
    assert store.expire(day(10, 6), week) == ["a/2025-03-01", "a/2025-03-02"]
    want = sorted(r for r in rows if r[0] != "a" or r[1] >= day(3, 6))
    assert left() == want
    folders = sorted(os.listdir(os.path.join(store.path.removeprefix("file:"), "stored_topic=a")))
    assert folders == ["day=2025-03-03", "day=2025-03-04", "day=2025-03-05"]
    # An earlier time brings nothing back, and the same time again changes nothing.
    assert store.expire(day(8), week) == store.expire(day(10, 6), week) == []
    assert left() == want


STATEMENT = '''INSERT INTO "sales"."t" ("id", "name", "doc", "score")
SELECT staged."id", staged."name", CAST(staged."doc" AS jsonb), staged."score"
FROM "t_staging" AS staged
ON CONFLICT ("id") DO UPDATE SET "doc" = EXCLUDED."doc", "score" = EXCLUDED."score"'''
MYSQL_STATEMENT = '''INSERT INTO `t` (`id`, `name`)
SELECT staged.`id`, staged.`name`
FROM `t_staging` AS staged
ON DUPLICATE KEY UPDATE `name` = staged.`name`'''


def test_upsert_statements():
    assert delivery.upsert_statement("sales.t", "t_staging", "id", ["name", "doc", "score"], ["doc", "score"], types={"doc": "jsonb"}) == STATEMENT
    assert delivery.upsert_statement("t", "t_staging", "id", ["name"], ["name"], "mysql") == MYSQL_STATEMENT
    with pytest.raises(ValueError):
        delivery.upsert_statement("t", "s", "id", ["name"], ["name"], "other")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staging_table_against_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip("no such tables")
    out = _tmp()
    events = strict.strict_events(tables.raw_topic(spark, base))
    delivery.write_delivery(events, os.path.join(out, "d"))
    limits = {"ip_address": 45, **{c: 255 for c in ("event_id", "event_type", "user_id", "company_id", "session_id", "partition_key")}}
    first, last, refused = {}, {}, 0
    for r in sorted(events.collect(), key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset)):
        if None in (r.event_id, r.company_id, r.timestamp) or any(len(r[c] or "") > n for c, n in limits.items()):
            refused += 1
            continue
        first.setdefault(r.event_id, r)
        last[r.event_id] = r
    want = {i: tuple((last if c in gold.UPDATE_COLUMNS else first)[i][c] for c in gold.GOLD_COLUMNS if c != "processed_at") for i in first}
    rows = spark.read.parquet(os.path.join(out, "d", "staging")).collect()
    assert {r.event_id: tuple(r[c] for c in gold.GOLD_COLUMNS if c != "processed_at") for r in rows} == want and len(rows) == len(want)
    assert spark.read.parquet(os.path.join(out, "d", "dead_letters")).count() == refused > 0
    text = "\n".join(r.value for r in spark.read.text(os.path.join(out, "d", "statement"), wholetext=True).collect())
    assert text.strip() == delivery.upsert_statement("gold_events", "gold_events_staging", "event_id", gold.GOLD_COLUMNS, gold.UPDATE_COLUMNS)
