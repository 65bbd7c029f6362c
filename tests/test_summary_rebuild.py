"""The hourly summary rebuilt from a few made-up gold events, held against a stored one."""

import datetime as dt
import os
from decimal import Decimal

from quarry.plans import outputs
from quarry.session import work_dir

HOUR = dt.datetime(2025, 3, 1, 10)
MS = int(HOUR.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000


def test_stored_groups_are_compared_with_the_gold_events(spark):
    base = work_dir(spark, "tables")
    events = [("match", None, 0, "0.80"), ("match", "other", 3_599_999, "0.81"), ("drifted", "auth", 5, None), ("missing", "auth", 7, "1.00")]
    spark.createDataFrame([(company, "LOGIN", context, MS + at, score and Decimal(score)) for company, context, at, score in events],
                          "company_id string, event_type string, business_context string, timestamp bigint, data_quality_score decimal(3,2)",
                          ).write.parquet(os.path.join(base, "gold_events.parquet"))
    stored = [("match", "other", 2, "0.81"), ("drifted", "auth", 1, None), ("orphaned", "auth", 4, "0.50")]
    spark.createDataFrame([(company, "LOGIN", context, HOUR.replace(tzinfo=dt.timezone.utc), n, score and Decimal(score))
                           for company, context, n, score in stored],
                          "company_id string, event_type string, business_context string, date_hour timestamp, event_count bigint, "
                          "avg_data_quality_score decimal(3,2)").write.parquet(os.path.join(base, "summary_state.parquet"))
    rows = outputs.summary_rebuild_job(spark, base).selectExpr("company_id", "status", "stored_count", "rebuilt_count", "cast(rebuilt_avg as string)")
    assert {tuple(r) for r in rows.collect()} == {
        ("match", "match", 2, 2, "0.81"), ("drifted", "drifted", 1, 1, "0.00"), ("missing", "missing", None, 1, "1.00"),
        ("orphaned", "orphaned", 4, None, None)}
