"""Registered-schema checks against a plain-Python version over the small and odd tables."""

import json
import os

import pytest

import brute
from quarry.plans import reports
from quarry.sources import tables


def _basic(event, schema):
    fields = schema["fields"]
    if any(f["name"] not in event for f in fields if "default" not in f):
        return False
    for f in fields:
        if f["name"] not in event:
            continue
        v, t = event[f["name"]], f["type"]
        if t == "string" and not isinstance(v, str):
            return False
        if t == "long" and not isinstance(v, int):
            return False
        if t == ["null", "string"] and v is not None and not isinstance(v, str):
            return False
    return True


def _type_ok(v, t):
    if isinstance(t, list):
        return any(_type_ok(v, x) for x in t)
    if isinstance(t, dict):
        kind = t["type"]
        if kind == "enum":
            return isinstance(v, str) and v in t["symbols"]
        if kind == "map":
            return isinstance(v, dict) and (t.get("values") != "string" or all(isinstance(x, str) for x in v.values()))
        return _type_ok(v, kind)
    return {
        "null": v is None,
        "string": isinstance(v, str),
        "long": isinstance(v, int) and not isinstance(v, bool),
        "int": isinstance(v, int) and not isinstance(v, bool),
        "boolean": isinstance(v, bool),
        "double": isinstance(v, (int, float)) and not isinstance(v, bool),
    }.get(t, True)


def _full(event, schema):
    return _basic(event, schema) and all(
        _type_ok(event[f["name"]], f["type"]) for f in schema["fields"] if f["name"] in event)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_modes_match_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    text = tables.schema_subjects(spark, base).filter("subject = 'raw-events-value' AND version = 1").first()
    schema = json.loads(text.schema_text)
    expected = {}
    for r in tables.raw_topic(spark, base).collect():
        obj = brute.strict_object(bytes(r.value))
        if obj is not None:
            expected[(r.kafka_partition, r.kafka_offset)] = (_basic(obj, schema), _full(obj, schema))
    got = {(r.kafka_partition, r.kafka_offset): (r.valid_basic, r.valid_full)
           for r in reports.validate_against_schema_job(spark, base).collect()}
    assert got == expected
