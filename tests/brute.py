"""Plain-Python versions of the jobs, used to check the Spark results."""

import json
from decimal import ROUND_HALF_UP, Decimal

ALLOWED = {"USER_LOGIN", "USER_LOGOUT", "INVOICE_CREATED", "INVOICE_UPDATED", "INVOICE_DELETED",
           "PAYMENT_RECEIVED", "CUSTOMER_CREATED", "CUSTOMER_UPDATED", "PRODUCT_CREATED", "PRODUCT_UPDATED"}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _bad_constant(x):
    raise ValueError(x)


def strict_object(data: bytes):
    try:
        text = data.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def route(value: bytes):
    obj = strict_object(value)
    if obj is None:
        return None, "malformed_json"
    if not all(k in obj for k in ("event_id", "event_type", "company_id", "timestamp")):
        return obj, "missing_fields"
    if not (isinstance(obj["event_type"], str) and obj["event_type"] in ALLOWED):
        return obj, "invalid_event_type"
    return obj, None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def completeness(obj):
    tenths = 10
    for f in ("user_id", "ip_address", "user_agent", "session_id"):
        if obj.get(f) is None:
            tenths -= 1
    m = obj.get("metadata")
    if not m:
        tenths -= 1
    elif not isinstance(m, (str, dict, list)):
        return None
    return Decimal(max(tenths, 0)) / 10


def prefix_context(t):
    for p, c in (("USER_", "user_activity"), ("INVOICE_", "billing"), ("PAYMENT_", "payments"),
                 ("CUSTOMER_", "customer_management"), ("PRODUCT_", "product_management")):
        if t.startswith(p) and len(t) > len(p):
            return c
    return "other"


def ts_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    return None


def silver(raw_rows):
    """raw_rows: dicts with kafka_partition, kafka_offset, kafka_ts, value."""
    first = {}
    for r in sorted(raw_rows, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        obj, err = route(bytes(r["value"]))
        if err is not None:
            continue
        eid = text(obj.get("event_id"))
        if eid in first:
            continue
        score = completeness(obj)
        first[eid] = {
            "event_id": eid, "event_type": obj["event_type"], "company_id": text(obj.get("company_id")),
            "timestamp": ts_int(obj.get("timestamp")), "kafka_ts": r["kafka_ts"],
            "kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
            "data_quality_score": score,
            "business_context": prefix_context(obj["event_type"]) if score is not None else None,
        }
    return first


def half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def truthy(v):
    return bool(v)


def keyword_context(t):
    for w, c in (("Transaction", "financial"), ("Account", "account_management"), ("User", "user_management")):
        if w in t:
            return c
    return "other"


def lenient_events(objects):
    """objects: dicts with object_key, last_modified, content; passing events in load order."""
    out = []
    for o in sorted(objects, key=lambda o: (o["last_modified"], o["object_key"])):
        key = o["object_key"]
        if not (key.startswith("raw-events/") and key.endswith(".json")):
            continue
        obj = strict_object(o["content"].encode("utf-8"))
        if obj is None or "event_id" not in obj or "event_type" not in obj:
            continue
        if not isinstance(obj["event_type"], str):
            continue
        tenths = 5 + 2 * truthy(obj.get("event_id")) + 2 * truthy(obj.get("event_type")) \
            + 1 * truthy(obj.get("company_id"))
        ts = obj.get("timestamp")
        out.append({
            "event_id": text(obj.get("event_id")), "event_type": obj["event_type"],
            "company_id": text(obj.get("company_id")), "user_id": text(obj.get("user_id")),
            "timestamp": ts if isinstance(ts, int) and not isinstance(ts, bool) else None,
            "business_context": keyword_context(obj["event_type"]),
            "data_quality_score": Decimal(min(tenths, 10)) / 10,
            "metadata": json.loads(json.dumps(obj.get("metadata", {}))),
        })
    return out


def strict_value(text):
    """(ok, value) for text holding exactly one strict JSON value."""
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, TypeError):
        return False, None


STAMPS = {
    "context": "X-Message-Stamp-Orbis\\Shared\\Infrastructure\\Messenger\\Stamp\\NewContextStamp",
    "time": "X-Message-Stamp-Orbis\\Core\\Messaging\\Messenger\\Stamp\\TimestampStamp",
    "message": "X-Message-Stamp-Orbis\\Core\\Messaging\\Messenger\\Stamp\\MessageIdStamp",
    "tracking": "X-Message-Stamp-Orbis\\Shared\\Infrastructure\\Messenger\\Stamp\\AmplitudeTrackStamp",
}


def envelope(element):
    """Collected-event fields of an element, or None when it is rejected."""
    if not isinstance(element, dict):
        return None
    headers = element.get("headers", {}) if "headers" in element else {}
    if not isinstance(headers, dict):
        return None
    stamps = {}
    for role, key in STAMPS.items():
        if key in headers:
            if not isinstance(headers[key], dict):
                return None
            stamps[role] = headers[key]
    ctx = stamps.get("context", {})
    return {
        "event_type": text(headers["type"]) if "type" in headers else "UNKNOWN",
        "user_id": text(ctx.get("userId")),
        "company_id": text(ctx["accountId"]) if "accountId" in ctx else "unknown",
        "message_id": text(stamps.get("message", {}).get("id")),
    }


def collect_rows(requests):
    """requests: dicts with request_id, route, body; rows (request_id, index, error_type, fields)."""
    rows = []
    for r in requests:
        if r["route"] != "collect":
            continue
        ok, value = strict_value(r["body"])
        if not ok or not isinstance(value, (dict, list)):
            rows.append((r["request_id"], None, "malformed_request", None))
            continue
        elements = [value] if isinstance(value, dict) else value
        for i, el in enumerate(elements):
            fields = envelope(el)
            rows.append((r["request_id"], i, None if fields else "invalid_element", fields))
    return rows
