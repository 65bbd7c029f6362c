"""Reports and rollups compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from quarry.plans import lenient, outputs, reports

CASES = [
    ("output_retention", outputs.OUTPUT_RETENTION_SQL, outputs.output_retention_job),
    ("output_lag", outputs.OUTPUT_LAG_SQL, outputs.output_lag_job),
    ("summary_rebuild", outputs.SUMMARY_REBUILD_SQL, outputs.summary_rebuild_job),
    ("total_events", reports.TOTAL_EVENTS_SQL, reports.total_events_job),
    ("context_distribution", reports.CONTEXT_DISTRIBUTION_SQL, reports.context_distribution_job),
    ("overview_stats", reports.OVERVIEW_STATS_SQL, reports.overview_stats_job),
    ("recent_events", reports.RECENT_EVENTS_SQL, reports.recent_events_job),
    ("consumer_lag", reports.CONSUMER_LAG_SQL, reports.consumer_lag_job),
    ("daily_rollup_from_hourly", reports.DAILY_ROLLUP_FROM_HOURLY_SQL, reports.daily_rollup_from_hourly_job),
    ("table_preview", reports.TABLE_PREVIEW_SQL, reports.table_preview_job),
    ("ingest_growth", reports.INGEST_GROWTH_SQL, reports.ingest_growth_job),
    ("topic_source", reports.TOPIC_SOURCE_SQL, reports.topic_source_job),
    ("retention_expire", reports.RETENTION_EXPIRE_SQL, reports.retention_expire_job),
    ("resume_from_committed_offsets", reports.RESUME_FROM_COMMITTED_OFFSETS_SQL,
     reports.resume_from_committed_offsets_job),
    ("archive_listing", reports.ARCHIVE_LISTING_SQL, reports.archive_listing_job),
    ("company_time_range_scan", reports.COMPANY_TIME_RANGE_SCAN_SQL, reports.company_time_range_scan_job),
    ("user_event_history", reports.USER_EVENT_HISTORY_SQL, reports.user_event_history_job),
    ("event_lookup", reports.EVENT_LOOKUP_SQL, reports.event_lookup_job),
    ("archive_duplicates", reports.ARCHIVE_DUPLICATES_SQL, reports.archive_duplicates_job),
    ("company_context_counts", lenient.COMPANY_CONTEXT_COUNTS_SQL, lenient.company_context_counts_job),
    ("company_analytics", lenient.COMPANY_ANALYTICS_SQL, lenient.company_analytics_job),
    ("event_type_summary", lenient.EVENT_TYPE_SUMMARY_SQL, lenient.event_type_summary_job),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("gold_events", "business_events", "summary_state", "group_offsets", "raw_topic",
                 "archive_objects", "output_topics", "output_offsets"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql, job):
    path = os.path.join(data_dir, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, path).collect()), key=repr)
    assert got == sorted(_duck(path, sql), key=repr)
