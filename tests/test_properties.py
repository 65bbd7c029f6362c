"""Property checks: strict decoding agrees with Python's strict JSON reader; merges are idempotent."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from conftest import topic_frame
from quarry.operators import validate

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=8)


TAILS = {6: "]}", 7: "] , {}", 8: ", 1", 9: ",[", 10: "}"}


def _mutate(text: str, how: int, cut: int) -> str:
    """Made-up damage of the kinds seen on the topic: cuts, trailing text, quotes, repeated keys."""
    if how == 0:
        return text
    if how == 1:
        return text[: max(0, len(text) - 1 - cut % max(1, len(text)))]
    if how == 2:
        return text + " x"
    if how == 3:
        return text.replace('"', "'")
    if how == 4 and text.startswith("{") and len(text) > 2:
        return '{"k":1,"k":2,' + text[1:]
    if how in TAILS:
        return text + TAILS[how]
    return "  " + text + "\n"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, st.integers(0, 10), st.integers(0, 50)), min_size=20, max_size=40))
def test_decoding_agrees_with_python(spark, cases):
    texts = [_mutate(json.dumps(v, ensure_ascii=False), how, cut) for v, how, cut in cases]
    raw = topic_frame(spark, [(0, i, 1, None, t) for i, t in enumerate(texts)])
    got = {r.kafka_offset: r.is_decoded for r in validate.decode_messages(raw).select(
        "kafka_offset", "is_decoded").collect()}
    for i, t in enumerate(texts):
        assert got[i] == (brute.strict_object(t.encode("utf-8")) is not None), t


def test_gold_merge_twice_changes_nothing(spark, small):
    from quarry.plans import gold, strict
    from quarry.sources import tables

    events = strict.strict_events(tables.raw_topic(spark, small)).drop("processed_at")
    events = events.withColumn("processed_at", events.kafka_offset)
    once = gold.merge_gold(tables.gold_events(spark, small), events).drop("_action")
    twice = gold.merge_gold(once, events).drop("_action")
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


def test_every_message_is_silver_dead_letter_or_duplicate(spark, small):
    from pyspark.sql import functions as F

    from quarry.operators import rollups
    from quarry.plans import strict
    from quarry.sources import tables

    raw = tables.raw_topic(spark, small)
    routed = strict.routed(raw)
    valid = routed.filter(F.col("is_valid")).count()
    silver = strict.silver(raw)
    assert raw.count() == routed.filter(~F.col("is_valid")).count() + valid
    assert silver.count() <= valid
    summary = rollups.hourly_summary(silver).agg(F.sum("event_count")).first()[0]
    assert summary == silver.filter(F.col("company_id").isNotNull() & F.col("timestamp").isNotNull()).count()
