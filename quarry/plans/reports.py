"""Reports and lookups over the gold table, the raw topic, the archive and offsets.

Parameters (a company, a user, a consumer group, a time) default to values the
data itself supplies -- the busiest company, the latest arrival and so on --
resolved with one bounded aggregate so that the job stays a single plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import ordered, rollups, schema_check, validate
from quarry.plans import strict
from quarry.sources import tables
from quarry.sources.dated_store import DatedStore

GOLD_ALL_COLUMNS = (
    "event_id", "event_type", "user_id", "company_id", "timestamp", "processed_at", "ip_address",
    "user_agent", "session_id", "data_quality_score", "partition_key", "business_context", "metadata",
    "created_at", "updated_at",
)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_topic(spark, base_dir)


# --------------------------------------------------------------------------- gold table

# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of these reports return; tests compare the jobs with it.

TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM gold_events"

CONTEXT_DISTRIBUTION_SQL = (
    "SELECT business_context, count(*) AS event_count FROM gold_events GROUP BY business_context"
)

OVERVIEW_STATS_SQL = """
SELECT count(*) AS total_events,
       count(DISTINCT company_id) AS unique_companies,
       count(DISTINCT event_type) AS event_types,
       coalesce(avg(CAST(data_quality_score AS DOUBLE)), 0) AS avg_quality_score
FROM gold_events
"""

RECENT_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, event_id) AS INTEGER) AS rank,
       event_id, event_type, company_id, make_timestamp("timestamp" * 1000) AS event_time,
       data_quality_score
FROM gold_events
ORDER BY "timestamp" DESC, event_id
LIMIT 5
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, kafka_partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM group_offsets WHERE topic = 'raw-events'
  GROUP BY group_id, kafka_partition
), ends AS (
  SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM raw_topic GROUP BY kafka_partition
)
SELECT l.group_id, l.kafka_partition, l.committed_offset,
       CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       CAST(greatest(coalesce(e.end_offset, 0) - l.committed_offset, 0) AS BIGINT) AS lag
FROM latest l LEFT JOIN ends e USING (kafka_partition)
"""

TABLE_PREVIEW_SQL = "SELECT * FROM gold_events"

INGEST_GROWTH_SQL = """
WITH w AS (
  SELECT to_timestamp((epoch_us(created_at) // 2000000) * 2) AS window_start, count(*) AS new_events
  FROM gold_events WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT window_start, new_events,
       sum(new_events) OVER (ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS running_total
FROM w
"""

TOPIC_SOURCE_SQL = "SELECT msg_key, value, topic, kafka_partition, kafka_offset, kafka_ts FROM raw_topic"

RETENTION_EXPIRE_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts FROM raw_topic
WHERE kafka_ts >= (SELECT max(kafka_ts) FROM raw_topic) - INTERVAL 7 DAY
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH g AS (SELECT min(group_id) AS group_id FROM group_offsets),
latest AS (
  SELECT o.kafka_partition, arg_max(o.committed_offset, (o.committed_at, o.committed_offset)) AS start_at
  FROM group_offsets o JOIN g USING (group_id)
  WHERE o.topic = 'raw-events' GROUP BY o.kafka_partition
)
SELECT r.kafka_partition, r.kafka_offset, r.kafka_ts, r.msg_key, r.value
FROM raw_topic r LEFT JOIN latest l USING (kafka_partition)
WHERE l.start_at IS NULL OR r.kafka_offset >= l.start_at
"""

ARCHIVE_LISTING_SQL = """
WITH o AS (
  SELECT DISTINCT ON (bucket, object_key) object_key, size_bytes, last_modified
  FROM archive_objects WHERE starts_with(object_key, 'raw-events/')
)
SELECT object_key, size_bytes, last_modified, count(*) OVER () AS total_objects FROM o
"""

COMPANY_TIME_RANGE_SCAN_SQL = """
WITH company AS (
  SELECT company_id FROM gold_events WHERE company_id IS NOT NULL
  GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1
), range AS (
  SELECT min("timestamp") AS lo, min("timestamp") + 7 * 24 * 3600 * 1000 AS hi FROM gold_events
)
SELECT g.event_id, g.event_type, g.user_id, g."timestamp", g.business_context, g.data_quality_score
FROM gold_events g, company c, range r
WHERE g.company_id = c.company_id AND g."timestamp" >= r.lo AND g."timestamp" < r.hi
"""

USER_EVENT_HISTORY_SQL = """
WITH u AS (
  SELECT user_id FROM gold_events WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY g."timestamp", g.event_id) AS INTEGER) AS seq,
       g.event_id, g.event_type, g.company_id, g."timestamp"
FROM gold_events g JOIN u USING (user_id)
"""

EVENT_LOOKUP_SQL = r"""
WITH arch AS (
  SELECT object_key, content, regexp_extract(object_key, '/([^/]*)\.json$', 1) AS event_id
  FROM archive_objects
  WHERE starts_with(object_key, 'raw-events/') AND ends_with(object_key, '.json')
)
SELECT a.event_id, min(a.object_key) AS object_key, arg_min(a.content, a.object_key) AS content,
       coalesce(json_valid(arg_min(a.content, a.object_key))
                AND json_type(arg_min(a.content, a.object_key)) = 'OBJECT', false) AS parsed
FROM arch a
WHERE a.event_id IN (SELECT event_id FROM business_events WHERE event_id IS NOT NULL)
GROUP BY a.event_id
"""

ARCHIVE_DUPLICATES_SQL = r"""
WITH o AS (
  SELECT DISTINCT ON (bucket, object_key) object_key, content,
         regexp_extract(object_key, '/([^/]*)\.json$', 1) AS event_id
  FROM archive_objects
  WHERE starts_with(object_key, 'raw-events/') AND ends_with(object_key, '.json')
)
SELECT event_id, count(*) AS copies, list(object_key ORDER BY object_key) AS object_keys,
       count(DISTINCT content) = 1 AS same_content
FROM o GROUP BY event_id HAVING count(*) >= 2
"""

DAILY_ROLLUP_FROM_HOURLY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (company_id, event_type, business_context, date_hour) * FROM summary_state
)
SELECT company_id, event_type, business_context, CAST(timezone('UTC', date_hour) AS DATE) AS day,
       sum(event_count) AS event_count, count(*) AS hours,
       CAST(CASE WHEN sum(CASE WHEN avg_data_quality_score IS NOT NULL THEN event_count END) > 0 THEN
         ((2 * sum(CASE WHEN avg_data_quality_score IS NOT NULL
                        THEN CAST(avg_data_quality_score * 100 AS BIGINT) * event_count END)
           + sum(CASE WHEN avg_data_quality_score IS NOT NULL THEN event_count END))
          // (2 * sum(CASE WHEN avg_data_quality_score IS NOT NULL THEN event_count END))) / 100
       END AS DECIMAL(3, 2)) AS avg_data_quality_score
FROM s
GROUP BY company_id, event_type, business_context, CAST(timezone('UTC', date_hour) AS DATE)
"""


def total_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.total_events(tables.gold_events(spark, base_dir))


def context_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.context_distribution(tables.gold_events(spark, base_dir))


def overview_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.overview_stats(tables.gold_events(spark, base_dir))


def recent_events(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest events by timestamp (ties: smaller id first), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a final
    merge of at most ``k`` rows per partition, never a full sort.
    """
    top = gold.orderBy(F.col("timestamp").desc(), F.col("event_id").asc()).limit(k)
    w = Window.orderBy(F.col("timestamp").desc(), F.col("event_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "event_id", "event_type", "company_id",
        F.timestamp_millis(F.col("timestamp")).alias("event_time"),
        "data_quality_score",
    )


def recent_events_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return recent_events(tables.gold_events(spark, base_dir), k)


def ingest_growth(gold: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """New rows per epoch-aligned window of ``created_at`` with the running total."""
    start = F.timestamp_seconds(
        F.floor(F.unix_micros(F.col("created_at")) / F.lit(1_000_000 * interval_seconds)) * interval_seconds
    )
    counts = gold.filter(F.col("created_at").isNotNull()).groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("new_events"))
    return ordered.running_sum(counts, ["window_start"], F.col("new_events"), "running_total")


def ingest_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_growth(tables.gold_events(spark, base_dir))


def table_preview(gold: DataFrame, n: int | None = None) -> DataFrame:
    """All rows, or the ``n`` smallest by ``event_id`` (binary order)."""
    rows = gold.select(*GOLD_ALL_COLUMNS)
    return rows if n is None else rows.orderBy("event_id").limit(n)


def table_preview_job(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    return table_preview(tables.gold_events(spark, base_dir), n)


def busiest(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of ``column`` (ties: smallest); one bounded row."""
    row = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column)).select(column).first())
    return row[0] if row else None


def company_time_range_scan(gold: DataFrame, company_id: str, from_ms: int, to_ms: int) -> DataFrame:
    """Events of one company with ``from_ms <= timestamp < to_ms`` (pushed to the scan)."""
    return gold.filter(
        (F.col("company_id") == company_id) & (F.col("timestamp") >= from_ms) & (F.col("timestamp") < to_ms)
    ).select("event_id", "event_type", "user_id", "timestamp", "business_context", "data_quality_score")


def company_time_range_scan_job(spark: SparkSession, base_dir: str, company_id: str | None = None,
                                from_ms: int | None = None, to_ms: int | None = None) -> DataFrame:
    """Defaults: the busiest company over the first seven days of the table's event time."""
    gold = tables.gold_events(spark, base_dir)
    company_id = company_id if company_id is not None else busiest(gold, "company_id")
    if from_ms is None:
        from_ms = gold.agg(F.min("timestamp")).first()[0] or 0
    if to_ms is None:
        to_ms = from_ms + 7 * 24 * 3600 * 1000
    return company_time_range_scan(gold, company_id, from_ms, to_ms)


def user_event_history(gold: DataFrame, user_id: str | None) -> DataFrame:
    """One user's events in timestamp order (ties by id), numbered from 1."""
    rows = gold.filter(F.col("user_id") == F.lit(user_id)).select(
        "event_id", "event_type", "company_id", "timestamp")
    rows = ordered.row_number(rows, ["timestamp", "event_id"], "seq")
    return rows.select(F.col("seq").cast("int").alias("seq"), "event_id", "event_type", "company_id", "timestamp")


def user_event_history_job(spark: SparkSession, base_dir: str, user_id: str | None = None) -> DataFrame:
    """Default: the user with the most gold events."""
    gold = tables.gold_events(spark, base_dir)
    return user_event_history(gold, user_id if user_id is not None else busiest(gold, "user_id"))


def daily_rollup_from_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    state = tables.summary_state(spark, base_dir).dropDuplicates(list(rollups.SUMMARY_KEY))
    return rollups.daily_rollup_from_hourly(state)


# --------------------------------------------------------------------------- topic


def topic_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_topic(spark, base_dir).select(
        "msg_key", "value", "topic", "kafka_partition", "kafka_offset", "kafka_ts")


def latest_commits(offsets: DataFrame, topic: str = "raw-events") -> DataFrame:
    """Per (group, partition): the offset of the latest commit (ties: greater offset)."""
    last = offsets.filter(F.col("topic") == topic).groupBy("group_id", "kafka_partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
    return last.select("group_id", "kafka_partition", F.col("_c.committed_offset").alias("committed_offset"))


def consumer_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    commits = latest_commits(tables.group_offsets(spark, base_dir))
    ends = tables.raw_topic(spark, base_dir).groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("end_offset"))
    j = commits.join(ends, "kafka_partition", "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return j.select("group_id", "kafka_partition", "committed_offset", end.alias("end_offset"),
                    F.greatest(end - F.col("committed_offset"), F.lit(0)).alias("lag"))


def unread(offsets: DataFrame, group_id: str, topic: str = "raw-events") -> Column:
    """Whether a message is at or after the group's latest commit in its partition; without a commit all are.

    One offset per partition is read on the driver, so that the scan itself
    can leave out what the group has read.
    """
    commits = latest_commits(offsets, topic).filter(F.col("group_id") == group_id).collect()
    partition = F.col("kafka_partition")
    out = ~partition.isin([c.kafka_partition for c in commits]) if commits else F.lit(True)
    for c in commits:
        out = out | ((partition == c.kafka_partition) & (F.col("kafka_offset") >= c.committed_offset))
    return out


def resume_from_committed_offsets(raw: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after the group's restart point per partition (earliest without a commit)."""
    return raw.filter(unread(offsets, group_id)).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")


def consume_from_commits(raw: DataFrame, offsets: DataFrame, group_id: str, process, commits_path: str) -> None:
    """Resume ``group_id``: process the unread messages, then log the group's new commits.

    The end offsets are fixed first, and only messages before them are
    processed; later ones wait for the next run.  ``process(df)`` must write
    the outputs of the messages it is given.  The new offsets are appended to
    the commit log only after it returns, so a failure in between re-reads the
    messages rather than losing them.
    """
    spark = raw.sparkSession
    todo = resume_from_committed_offsets(raw, offsets, group_id)
    ends = todo.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end")).collect()  # one row a partition
    before = F.lit(False)
    for e in ends:
        before = before | ((F.col("kafka_partition") == e.kafka_partition) & (F.col("kafka_offset") < e.end))
    process(todo.filter(before))
    commits = [(group_id, "raw-events", e.kafka_partition, e.end) for e in ends]
    spark.createDataFrame(commits, "group_id string, topic string, kafka_partition int, committed_offset bigint").withColumn(
        "committed_at", F.current_timestamp()).write.mode("append").parquet(commits_path)


def resume_from_committed_offsets_job(spark: SparkSession, base_dir: str, group_id: str | None = None) -> DataFrame:
    """Default group: the first group id in code-point order."""
    offsets = tables.group_offsets(spark, base_dir)
    if group_id is None:
        group_id = offsets.agg(F.min("group_id")).first()[0]
    return resume_from_committed_offsets(tables.raw_topic(spark, base_dir), offsets, group_id)


RAW_TOPIC = "raw-events"
RAW_RETENTION = dt.timedelta(days=7)
DERIVED_RETENTION = dt.timedelta(days=30)


def retention_keep(ts_col: str, as_of: dt.datetime, keep_for: dt.timedelta):
    """Predicate of rows kept: newer than ``as_of - keep_for`` (and anything after ``as_of``)."""
    return F.col(ts_col) >= F.lit(as_of - keep_for)


def retention_expire_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw-topic messages kept by a 7-day retention at ``as_of`` (default: the latest arrival).

    The topic is stored by date, and dates that have expired as a whole are deleted there.
    """
    raw = tables.raw_topic(spark, base_dir)
    if as_of is None:
        as_of = raw.agg(F.max("kafka_ts")).first()[0]
        if as_of is None:
            return raw.select("kafka_partition", "kafka_offset", "kafka_ts")
        as_of = as_of.astimezone(dt.timezone.utc)
    store = DatedStore(spark, raw, "raw_topic")
    store.expire(as_of, {RAW_TOPIC: RAW_RETENTION})
    return store.messages().select("kafka_partition", "kafka_offset", "kafka_ts")


# Offsets of one partition that are numbered together.
LINE_RANGE = 100_000


def jsonl_lines(raw: DataFrame) -> DataFrame:
    """The topic as JSON-lines text: one line per message, numbered in (partition, offset) order.

    Messages are counted by ranges of offsets; the counts before a range give
    its first number, so the text itself is shuffled once.
    """
    place = ["kafka_partition", "_range"]
    ranged = raw.withColumn("_range", F.floor(F.col("kafka_offset") / LINE_RANGE))
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranged.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).select(
        *place, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("value").cast("string")), r"[\r\n]", "")
    lines = ranged.select(*place, "kafka_offset", text.alias("raw_line")).join(starts, place)
    number = F.col("_start") + F.row_number().over(Window.partitionBy(*place).orderBy("kafka_offset"))
    return lines.select(number.alias("line_no"), "raw_line")


def parse_jsonl(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Mark lines that are strict JSON objects and read the flat event keys from them.

    With ``fail_fast`` the job stops at the first line that does not parse
    (the task fails with the line number) instead of marking it.
    """
    d = lines.withColumn("doc", J.strict_object(F.col("raw_line")))
    if fail_fast:
        d = d.withColumn("doc", F.when(F.col("doc").isNotNull(), F.col("doc")).otherwise(
            F.raise_error(F.concat(F.lit("line does not parse as a JSON object: "),
                                   F.col("line_no").cast("string")))))
    d = J.extract(validate.observe_decode(d), ("event_id", "event_type", "company_id", "timestamp"))
    return d.select(
        "line_no", "raw_line", F.col("doc").isNotNull().alias("parsed"),
        J.string_value("event_id").alias("event_id"),
        J.string_value("event_type").alias("event_type"),
        J.string_value("company_id").alias("company_id"),
        J.integer_value("timestamp").alias("timestamp"),
    )


def jsonl_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic rendered as JSON-lines text and parsed line by line."""
    return parse_jsonl(jsonl_lines(tables.raw_topic(spark, base_dir)))


def dead_letter_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = strict.routed(_raw(spark, base_dir)).withColumn("day", F.to_date("kafka_ts"))
    per_type = r.groupBy("day", "error_type").agg(F.count(F.lit(1)).alias("rejects"))
    messages = F.sum("rejects").over(Window.partitionBy("day"))  # a few rows a day
    return per_type.withColumn("messages", messages).filter(F.col("error_type").isNotNull()).select(
        "day", "error_type", "rejects", "messages")


def redelivery_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids delivered two or more times, with distinct payload count and arrival span.

    Distinct payloads are counted by grouping (id, payload hash) first, so a
    hot id never gathers its payloads into one list.
    """
    v = strict.routed(_raw(spark, base_dir)).filter(F.col("is_valid") & F.col("event_id").isNotNull())
    per_payload = v.groupBy("event_id", F.sha2(F.col("value"), 256).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_ts").alias("a"), F.max("kafka_ts").alias("b"))
    out = per_payload.groupBy("event_id").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_payloads"),
        F.min("a").alias("first_arrival"), F.max("b").alias("last_arrival"))
    return out.filter(F.col("messages") >= 2)


def late_arrival_report_job(spark: SparkSession, base_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    s = strict.silver(_raw(spark, base_dir), strict.ROLLUP_PAYLOAD).filter(F.col("timestamp").isNotNull())
    delay = F.unix_millis(F.col("kafka_ts")) - F.col("timestamp")
    s = s.withColumns({"delay": delay, "day": F.to_date(F.timestamp_millis(F.col("timestamp")))})
    out = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > threshold_ms).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").alias("max_delay_ms"),
    )
    return out.withColumn("late_share", F.col("late") / F.col("events"))


def ingest_metrics(routed: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per epoch-aligned window of arrival: messages, valid, rejected, rate and error rate."""
    start = F.timestamp_seconds(
        F.floor(F.unix_micros(F.col("kafka_ts")) / F.lit(1_000_000 * window_seconds)) * window_seconds)
    g = routed.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_valid")).alias("valid"))
    return finish_metrics(g, window_seconds)


def finish_metrics(g: DataFrame, window_seconds: int = 60) -> DataFrame:
    return g.select(
        "window_start", "messages", "valid", (F.col("messages") - F.col("valid")).alias("rejected"),
        (F.col("messages") / F.lit(float(window_seconds))).alias("events_per_second"),
        ((F.col("messages") - F.col("valid")) / F.col("messages")).alias("error_rate"),
    )


def ingest_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_metrics(strict.routed(_raw(spark, base_dir)))


def ingest_latency_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: exact count and approximate p50/p95/p99 of arrival delay.

    ``percentile_approx`` keeps a mergeable sketch per group; accuracy 10000
    bounds the rank error at 0.01% of the group's rows.
    """
    v = strict.routed(_raw(spark, base_dir)).filter(F.col("is_valid"))
    ts = J.integer_value("timestamp")
    v = v.filter(ts.isNotNull()).withColumns({
        "delay": F.unix_millis(F.col("kafka_ts")) - ts, "hour": F.date_trunc("hour", F.col("kafka_ts"))})
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000)
    out = v.groupBy("hour").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return out.select("hour", "messages", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                      F.col("q")[2].alias("p99_ms"))


def approx_companies_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type: message count and distinct companies.

    The distinct count is computed exactly from the (type, company) pairs,
    which is within any error bound; the pair table is as small as the
    number of companies per type and combines map-side.
    """
    v = strict.routed(_raw(spark, base_dir)).filter(F.col("is_valid") & F.col("company_id_text").isNotNull())
    pairs = v.groupBy(F.col("event_type_text").alias("event_type"), F.col("company_id_text").alias("c")).agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("event_type").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("approx_companies"))


def heavy_hitter_companies_job(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    """Companies with at least ``phi`` of all valid messages, with their counts.

    Counts per company combine map-side, so even a company holding a third of
    all events costs one partial row per task.
    """
    v = strict.routed(_raw(spark, base_dir)).filter(F.col("is_valid"))
    per = v.groupBy(F.col("company_id_text").alias("company_id")).agg(F.count(F.lit(1)).alias("approx_count"))
    # The number of valid messages is the sum of the company counts (null companies included).  The null company
    # is left out by its count: a filter on the company would be pushed below the counts, which both sides share.
    least = per.agg(F.sum("approx_count") * phi).scalar()
    return per.filter(F.when(F.col("company_id").isNotNull(), F.col("approx_count")) >= least)


# --------------------------------------------------------------------------- archive


def archive_listing(objects: DataFrame, prefix: str = "raw-events/") -> DataFrame:
    """Objects whose key starts with ``prefix``, with the total on every row."""
    listed = objects.filter(F.col("object_key").startswith(prefix))
    total = F.coalesce(listed.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    return listed.select("object_key", "size_bytes", "last_modified", total.alias("total_objects"))


def archive_listing_job(spark: SparkSession, base_dir: str, prefix: str = "raw-events/") -> DataFrame:
    return archive_listing(tables.archive_objects(spark, base_dir), prefix)


def event_lookup(objects: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested id, the archived raw event with the smallest key ending ``<id>.json``."""
    arch = objects.filter(validate.archive_event_keys(objects)).withColumn(
        "event_id", F.regexp_extract(F.col("object_key"), r"/([^/]*)\.json$", 1))
    wanted = ids.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    hits = arch.join(wanted, "event_id", "left_semi")
    first = hits.groupBy("event_id").agg(F.min(F.struct("object_key", "content")).alias("_o"))
    return first.select("event_id", F.col("_o.object_key").alias("object_key"),
                        F.col("_o.content").alias("content"),
                        J.strict_object(F.col("_o.content")).isNotNull().alias("parsed"))


def event_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Looks up every id stored in ``business_events``."""
    return event_lookup(tables.archive_objects(spark, base_dir), tables.business_events(spark, base_dir))


def archive_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    objects = tables.archive_objects(spark, base_dir)
    arch = objects.filter(validate.archive_event_keys(objects)).select(
        "bucket", "object_key", F.sha2("content", 256).alias("content"),  # a digest is enough to compare copies
        F.regexp_extract(F.col("object_key"), r"/([^/]*)\.json$", 1).alias("event_id"))
    g = arch.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("object_key")).alias("object_keys"),
        (F.countDistinct("content") == 1).alias("same_content"),
    )
    return g.filter(F.col("copies") >= 2)


# --------------------------------------------------------------------------- schema registry

SCHEMA_SUBJECT = "raw-events-value"
SCHEMA_VERSION = 1


def schema_checked(spark: SparkSession, base_dir: str, subject: str = SCHEMA_SUBJECT,
                   version: int = SCHEMA_VERSION) -> DataFrame:
    schema = schema_check.load_schema(tables.schema_subjects(spark, base_dir), subject, version)
    return schema_check.check(validate.decode_messages(_raw(spark, base_dir)), schema)


def validate_against_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded raw events checked against the registered schema, basic and full modes."""
    c = schema_checked(spark, base_dir)
    return c.filter(F.col("is_decoded")).select("kafka_partition", "kafka_offset", "valid_basic", "valid_full")


def validation_tally_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = schema_checked(spark, base_dir)
    return c.agg(F.count(F.lit(1)).alias("total"), F.count_if("valid_basic").alias("valid_basic"),
                 F.count_if("valid_full").alias("valid_full"))
