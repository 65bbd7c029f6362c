"""Scores and contexts, exact in tenths, on rows built here."""

from decimal import Decimal

from conftest import topic_frame
from quarry.functions.rules import context_by_keyword
from quarry.plans import lenient, strict

BASE = '"event_id":"e{i}","event_type":"{t}","company_id":"c","timestamp":1'
FULL = '"user_id":"u","ip_address":"1.2.3.4","user_agent":"ua","session_id":"s"'

META_CASES = [
    ('"metadata":{"a":"b"}', Decimal("1.00")),
    ('"metadata":{}', Decimal("0.90")),
    ('"metadata":[]', Decimal("0.90")),
    ('"metadata":""', Decimal("0.90")),
    ('"metadata":"x"', Decimal("1.00")),
    ('"metadata":null', Decimal("0.90")),
    ('"metadata":false', Decimal("0.90")),
    ('"metadata":0', Decimal("0.90")),
    ('"metadata":7', None),
    ('"metadata":true', None),
]


def _msg(i, extra, t="USER_LOGIN"):
    parts = [BASE.format(i=i, t=t)] + [e for e in extra if e]
    return "{" + ",".join(parts) + "}"


def test_completeness_metadata_rules(spark):
    msgs = [(0, i, 1, None, _msg(i, [FULL, meta])) for i, (meta, _) in enumerate(META_CASES)]
    rows = {r.kafka_offset: r for r in strict.strict_events(topic_frame(spark, msgs)).collect()}
    for i, (meta, score) in enumerate(META_CASES):
        assert rows[i].data_quality_score == score, meta
        if score is None:
            assert rows[i].partition_key is None and rows[i].business_context is None
        else:
            assert rows[i].partition_key == "c_USER_LOGIN"
            assert rows[i].business_context == "user_activity"


def test_completeness_missing_fields(spark):
    msgs = [
        (0, 0, 1, None, _msg(0, ['"user_id":""', '"ip_address":null'])),   # '' is present
        (0, 1, 1, None, _msg(1, [])),
    ]
    rows = {r.kafka_offset: r.data_quality_score for r in
            strict.strict_events(topic_frame(spark, msgs)).collect()}
    assert rows[0] == Decimal("0.60")   # ip, agent, session, metadata missing
    assert rows[1] == Decimal("0.50")


def test_prefix_context_per_type(spark):
    expected = {"USER_LOGOUT": "user_activity", "INVOICE_DELETED": "billing",
                "PAYMENT_RECEIVED": "payments", "CUSTOMER_CREATED": "customer_management",
                "PRODUCT_CREATED": "product_management"}
    msgs = [(0, i, 1, None, _msg(i, [], t)) for i, t in enumerate(expected)]
    got = {r.event_type: r.business_context for r in strict.strict_events(topic_frame(spark, msgs)).collect()}
    assert got == expected


def test_keyword_context(spark):
    df = spark.createDataFrame([(t,) for t in [
        "Orbis\\Wallet\\Domain\\Transaction\\Events\\X", "AccountHolder", "UserTransaction",
        "USER_LOGIN", "Subscription",
    ]], "t string")
    got = [r[0] for r in df.select(context_by_keyword(df.t)).collect()]
    assert got == ["financial", "account_management", "financial", "other", "other"]


def test_identity_score_and_lenient_key(spark):
    objects = spark.createDataFrame([
        ("raw-events/2025/03/03/a.json", '{"event_id":"a","event_type":"T","company_id":"c"}'),
        ("raw-events/2025/03/03/b.json", '{"event_id":"","event_type":"T"}'),
        ("raw-events/2025/03/03/c.json", '{"event_id":"c","event_type":"T","company_id":null}'),
        ("raw-events/2025/03/03/d.json", '{"event_id":"d","event_type":5}'),
        ("raw-events/2025/03/03/e.json", '{"event_id":"e"'),
        ("tmp/x.json", "text"),
    ], "object_key string, content string").selectExpr(
        "object_key", "'b' as bucket", "0L as size_bytes", "timestamp'2025-03-03' as last_modified", "content")
    rows = {r.object_key.split("/")[-1]: r for r in lenient.enriched(objects).collect()}
    assert set(rows) == {"a.json", "b.json", "c.json"}
    assert rows["a.json"].data_quality_score == Decimal("1.00")
    assert rows["b.json"].data_quality_score == Decimal("0.70")
    assert rows["b.json"].partition_key == "unknown"
    assert rows["c.json"].data_quality_score == Decimal("0.90")
    assert rows["c.json"].partition_key is None
    v = {r.object_key.split("/")[-1]: r.error_type for r in lenient.validated(objects).collect()}
    assert v["d.json"] == "invalid_event_type" and v["e.json"] == "malformed_json"
    assert "x.json" not in v
