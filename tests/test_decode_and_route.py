"""Strict decoding, required keys, allowed types and routing on rows built here."""

from pyspark.sql import functions as F

from conftest import topic_frame
from quarry.operators import validate
from quarry.plans import strict

GOOD = '{"event_id":"e1","event_type":"USER_LOGIN","company_id":"c1","timestamp":1741000000000}'

CASES = [
    # (value, decoded, error_type)
    (GOOD, True, None),
    ('{"event_id":"e1","event_id":"e2","event_type":"USER_LOGIN","company_id":"c","timestamp":1}', False, "malformed_json"),
    ("{'event_id': 'abc'}", False, "malformed_json"),
    (GOOD + " trailing", False, "malformed_json"),
    (GOOD + GOOD, False, "malformed_json"),
    ('[{"event_id":"x"}]', False, "malformed_json"),
    ('"USER_LOGIN"', False, "malformed_json"),
    ("", False, "malformed_json"),
    ('{"event_id":"e1","event_type":"USER_LOGIN"', False, "malformed_json"),
    (b'{"event_id":"\xff","event_type":"USER_LOGIN","company_id":"c","timestamp":1}', False, "malformed_json"),
    ('{"event_id":null,"event_type":"USER_LOGIN","company_id":null,"timestamp":null}', True, None),
    ('{"event_id":"e3","event_type":"USER_LOGIN","timestamp":1}', True, "missing_fields"),
    ('{"event_id":"e4","event_type":"user_login","company_id":"c","timestamp":1}', True, "invalid_event_type"),
    ('{"event_id":"e5","event_type":" USER_LOGIN","company_id":"c","timestamp":1}', True, "invalid_event_type"),
    ('{"event_id":"e6","event_type":"USER_LOGIN​","company_id":"c","timestamp":1}', True, "invalid_event_type"),
    ('{"event_id":"e7","event_type":null,"company_id":"c","timestamp":1}', True, "invalid_event_type"),
    ('  {"event_id":"e8","event_type":"PRODUCT_UPDATED","company_id":"c","timestamp":"17"}  ', True, None),
]


def test_route_events_first_failing_check(spark):
    raw = topic_frame(spark, [(0, i, 1_741_000_000 + i, None, v) for i, (v, _, _) in enumerate(CASES)])
    rows = {r.kafka_offset: r for r in strict.routed(raw).select(
        "kafka_offset", "is_decoded", "error_type", "is_valid", "processed_at").collect()}
    for i, (_, decoded, error) in enumerate(CASES):
        assert rows[i].is_decoded == decoded, (i, CASES[i][0])
        assert rows[i].error_type == error, (i, CASES[i][0])
        assert rows[i].is_valid == (error is None)
        assert (rows[i].processed_at is not None) == (error is None)


def test_missing_lists_required_keys_in_order(spark):
    raw = topic_frame(spark, [(0, 0, 1, None, '{"timestamp":null,"event_type":"X"}')])
    d = validate.require_fields(validate.decode_messages(raw))
    row = d.select("missing", "has_required").first()
    assert row.missing == ["event_id", "company_id"]
    assert row.has_required is False


def test_keys_sorted_and_raw_text_replaces_invalid_bytes(spark, tmp_path):
    raw = topic_frame(spark, [
        (0, 0, 1, None, '{"b":1,"a":2,"É":3}'),
        (0, 1, 1, None, b'{"a":"\xff"}'),
    ])
    d = validate.decode_messages(raw)
    rows = {r.kafka_offset: r for r in d.select(
        "kafka_offset", "raw_text", F.when(F.col("is_decoded"), F.array_sort(
            F.map_keys(F.try_variant_get("doc", "$[0]", "map<string,variant>")))).alias("keys")).collect()}
    assert rows[0].keys == ["a", "b", "É"]
    assert rows[1].keys is None
    assert rows[1].raw_text == '{"a":"�"}'


def test_dead_letters_id_falls_back_to_message_key(spark):
    raw = topic_frame(spark, [
        (0, 0, 1, "k0", "not json"),
        (0, 1, 1, "k1", '{"event_id":5,"event_type":"NOPE","company_id":"c","timestamp":1}'),
        (0, 2, 1, "k2", GOOD),
    ])
    rows = {r.kafka_offset: r for r in validate.dead_letters(strict.routed(raw)).collect()}
    assert set(rows) == {0, 1}
    assert rows[0].event_id == "k0" and rows[0].error_type == "malformed_json"
    assert rows[1].event_id == "k1" and rows[1].error_type == "invalid_event_type"
    assert rows[1].error_message
