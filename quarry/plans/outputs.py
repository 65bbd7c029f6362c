"""The topics and stores that earlier runs wrote: retention, consumer lag, and the stored summary against the gold table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources import tables
from quarry.sources.dated_store import DatedStore

OUTPUT_TOPICS = ("silver-events", "dead-letter", "analytics")
OUTPUT_RETENTION = dt.timedelta(days=30)
DEFAULT_AS_OF = dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc)


def is_retained(as_of: dt.datetime):
    """Whether a message is still inside the retention of its topic at ``as_of``; other topics keep everything."""
    return ~F.col("topic").isin(*OUTPUT_TOPICS) | (F.col("kafka_ts") >= F.lit(as_of - OUTPUT_RETENTION))


def output_retention_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messages that a 30-day retention keeps.

    The messages are stored by topic and date; dates that have expired as a
    whole are deleted there, and the cut inside the first kept date is exact.
    """
    store = DatedStore(spark, tables.output_topics(spark, base_dir), "output_topics")
    store.expire(as_of, {topic: OUTPUT_RETENTION for topic in OUTPUT_TOPICS})
    return store.messages().select("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def output_lag_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per consumer group, topic and partition: messages left to read, and those that expired unread.

    Messages are first counted between neighbouring commits, so each is read
    once however many groups there are.
    """
    place = ["topic", "kafka_partition"]
    commits = tables.output_offsets(spark, base_dir).groupBy("group_id", *place).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_last")).select(
        "group_id", *place, F.col("_last.committed_offset").alias("committed_offset"))
    marks = commits.groupBy(*place).agg(F.array_sort(F.collect_set("committed_offset")).alias("marks"))  # one a group
    messages = tables.output_topics(spark, base_dir).select(*place, "kafka_offset", "kafka_ts")
    passed = F.size(F.filter("marks", lambda m: m <= F.col("kafka_offset")))
    steps = messages.join(F.broadcast(marks), place).groupBy(*place, passed.alias("passed"), F.col("marks")).agg(
        F.max("kafka_offset").alias("last"), F.count_if(is_retained(as_of)).alias("kept"), F.count_if(~is_retained(as_of)).alias("expired"),
        F.min(F.when(is_retained(as_of), F.col("kafka_ts"))).alias("oldest"))
    joined = commits.join(steps, place, "left")
    unread = F.col("passed") >= F.array_position("marks", F.col("committed_offset"))
    total = lambda c: F.coalesce(F.sum(F.when(unread, F.col(c))), F.lit(0)).cast("bigint")
    out = joined.groupBy("group_id", *place, "committed_offset").agg(
        F.coalesce(F.max("last") + 1, F.lit(0)).cast("bigint").alias("end_offset"),
        total("kept").alias("unread"), total("expired").alias("lost"), F.min(F.when(unread, F.col("oldest"))).alias("oldest_unread"))
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)).cast("bigint")
    return out.select("group_id", *place, "committed_offset", "end_offset", lag.alias("lag"), "unread", "lost", "oldest_unread")


def summary_rebuild_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly summary rebuilt from the gold table and written anew, next to what is stored."""
    keys = ["company_id", "event_type", "business_context", "date_hour"]
    gold = tables.gold_events(spark, base_dir).select(
        "company_id", "event_type", F.coalesce("business_context", F.lit("other")).alias("business_context"),
        F.date_trunc("hour", F.timestamp_millis("timestamp")).alias("date_hour"), "data_quality_score")
    # Scores have two decimals: an integer sum of hundredths keeps the mean exact until it is rounded once.
    hundredths = F.sum((F.coalesce("data_quality_score", F.lit(0)) * 100).cast("bigint"))
    rebuilt = gold.groupBy(*keys).agg(F.count(F.lit(1)).alias("rebuilt_count"), hundredths.alias("_sum"))
    mean = F.floor((F.col("_sum") * 2 + F.col("rebuilt_count")) / (F.col("rebuilt_count") * 2))
    rebuilt = rebuilt.select(*keys, "rebuilt_count", (mean.cast("decimal(18,0)") / 100).cast("decimal(3,2)").alias("rebuilt_avg"))
    path = work_dir(spark, "hourly_summary")
    rebuilt.write.parquet(path)
    now = spark.read.parquet(path)
    then = tables.summary_state(spark, base_dir).select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("event_count").alias("stored_count"),
        F.col("avg_data_quality_score").alias("stored_avg"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    same = (F.col("stored_count") == F.col("rebuilt_count")) & F.coalesce(F.col("stored_avg") == F.col("rebuilt_avg"), F.lit(False))
    status = (F.when(F.col("stored_count").isNull(), "missing").when(F.col("rebuilt_count").isNull(), "orphaned")
              .when(same, "match").otherwise("drifted"))
    return now.join(then, same_key, "full_outer").select(
        *(F.coalesce(k, f"_{k}").alias(k) for k in keys), status.alias("status"), "stored_count", "rebuilt_count", "stored_avg", "rebuilt_avg")


OUTPUT_RETENTION_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts FROM output_topics
WHERE topic NOT IN ('silver-events', 'dead-letter', 'analytics') OR kafka_ts >= TIMESTAMP '2025-03-16 00:00:00'
"""

OUTPUT_LAG_SQL = """
WITH c AS (SELECT group_id, topic, kafka_partition, max_by(committed_offset, (committed_at, committed_offset)) AS committed_offset
           FROM output_offsets GROUP BY ALL),
     m AS (SELECT *, topic NOT IN ('silver-events', 'dead-letter', 'analytics') OR kafka_ts >= TIMESTAMP '2025-03-16 00:00:00' AS kept
           FROM output_topics)
SELECT group_id, c.topic, c.kafka_partition, committed_offset, coalesce(max(kafka_offset) + 1, 0) AS end_offset,
       greatest(coalesce(max(kafka_offset) + 1, 0) - committed_offset, 0) AS lag,
       count(*) FILTER (kafka_offset >= committed_offset AND kept) AS unread,
       count(*) FILTER (kafka_offset >= committed_offset AND NOT kept) AS lost,
       min(kafka_ts) FILTER (kafka_offset >= committed_offset AND kept) AS oldest_unread
FROM c LEFT JOIN m ON c.topic = m.topic AND c.kafka_partition = m.kafka_partition
GROUP BY group_id, c.topic, c.kafka_partition, committed_offset
"""

SUMMARY_REBUILD_SQL = """
WITH r AS (SELECT company_id, event_type, coalesce(business_context, 'other') AS business_context,
                  date_trunc('hour', epoch_ms("timestamp")) AS date_hour, count(*) AS rebuilt_count,
                  CAST(floor(sum(coalesce(data_quality_score, 0)) * 100 / count(*) + 0.5) / 100 AS DECIMAL(3, 2)) AS rebuilt_avg
           FROM gold_events GROUP BY ALL),
     s AS (SELECT company_id, event_type, business_context, date_hour, event_count AS stored_count,
                  avg_data_quality_score AS stored_avg FROM summary_state)
SELECT coalesce(r.company_id, s.company_id) AS company_id, coalesce(r.event_type, s.event_type) AS event_type,
       coalesce(r.business_context, s.business_context) AS business_context, coalesce(r.date_hour, s.date_hour) AS date_hour,
       CASE WHEN stored_count IS NULL THEN 'missing' WHEN rebuilt_count IS NULL THEN 'orphaned'
            WHEN stored_count = rebuilt_count AND stored_avg IS NOT DISTINCT FROM rebuilt_avg THEN 'match' ELSE 'drifted' END AS status,
       stored_count, rebuilt_count, stored_avg, rebuilt_avg
FROM r FULL JOIN s ON r.company_id IS NOT DISTINCT FROM s.company_id AND r.event_type IS NOT DISTINCT FROM s.event_type
  AND r.business_context = s.business_context AND r.date_hour = s.date_hour
"""
