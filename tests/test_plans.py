"""Physical plans: no Python in the hot path, one JSON parse per message, predicates at the scan."""

import importlib

import pytest

from quarry.plans import lenient, publish, reports

MODULES = ("quarry.plans.strict", "quarry.plans.lenient", "quarry.plans.ingest", "quarry.plans.gold",
           "quarry.plans.reports", "quarry.plans.publish")


def _batch_jobs():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_job"):
                yield f"{name.rsplit('.', 1)[1]}.{attr}", getattr(module, attr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=[n for n, _ in _batch_jobs()])
def test_no_python_evaluation(spark, small, name, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_one_parse_per_message_before_filters(spark, small):
    from quarry.plans import strict

    plan = _plan(strict.enrich_strict_job(spark, small))
    # The strict parse appears in the decode projection only (its check and its value share it).
    assert plan.count("parseJson") <= 2
    assert "CollectMetrics" in plan


def test_lookup_predicates_reach_the_scan(spark, small):
    plan = _plan(reports.company_time_range_scan_job(spark, small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(company_id), IsNotNull(timestamp), EqualTo(company_id" in scan
    assert "ReadSchema: struct<event_id:string,event_type:string,user_id:string,company_id:string," in scan


@pytest.mark.parametrize("job, scans, parses", [
    (publish.topic_sink_job, 1, 1),
    (reports.jsonl_source_job, 2, 1),
    (lenient.incremental_rollups_job, 3, 1),
    (lenient.company_analytics_refreshed_job, 2, 1),
])
def test_each_job_decodes_its_input_once(spark, small, job, scans, parses):
    df = job(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("CollectMetrics")) == (scans, parses)


def test_committed_offsets_reach_the_scan(spark, small):
    df = reports.resume_from_committed_offsets_job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(kaf" in plan.split("PushedFilters")[1] and "Join" not in plan


def test_heavy_hitters_share_their_counts_with_the_total(spark, small):
    df = reports.heavy_hitter_companies_job(spark, small)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()
