"""Erasure of users from every store that holds their events, as a privacy request demands.

A record names a user if one of its texts is the user's id, or holds the id
between double quotes, also in JSON that another JSON text quotes.  Such records go;
of a request that carries many events, only the events that name a user go.
"""

from __future__ import annotations

import functools
import operator
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.session import stored, work_dir
from quarry.sources import tables

# What identifies a record of each store; the parts are joined by the separator.
REFERENCES = {
    "raw_topic": (":", ("kafka_partition", "kafka_offset")),
    "landed_requests": (":", ("request_id",)),
    "archive_objects": ("/", ("bucket", "object_key")),
    "gold_events": (":", ("event_id",)),
    "business_events": (":", ("event_id",)),
    "output_topics": (":", ("topic", "kafka_partition", "kafka_offset")),
}
DELETED, TRIMMED = "deleted", "trimmed"
SHORT_ESCAPED = '"\\/\b\f\n\r\t'  # what JSON may write as a backslash and one character


def unescaped(text: Column) -> Column:
    """The text with each JSON escape replaced by the character it stands for; broken escapes stay as they are."""
    one = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))  # from here on, a backslash always begins an escape
    one = F.regexp_replace(one, r'\\(?!["/bfnrt]|u[0-9a-fA-F]{4})', r"\\u005c")
    body = F.replace(F.replace(one, F.lit('\\"'), F.lit('"')), F.lit('"'), F.lit('\\"'))
    parsed = F.from_json(F.concat(F.lit('["'), body, F.lit('"]')), "array<string>", {"allowUnquotedControlChars": "true"})
    return F.when(text.contains("\\"), parsed[0]).otherwise(text)


def names_any(text: Column, user_ids: Sequence[str]) -> Column:
    """Whether ``text`` is one of the ids or holds one directly between double quotes (false for a null text).

    The text is cut at its quotes and each piece looked up in the set of ids,
    so the time does not depend on how many ids there are.  Escapes are only
    replaced in texts that may name an id behind them.
    """
    plain = unescaped(text)
    pieces = F.split(plain, '"')
    quoted = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))
    found = text.isin(*user_ids) | F.exists(quoted, lambda piece: piece.isin(*user_ids))
    for user_id in user_ids:
        if '"' in user_id:  # such an id is cut apart itself
            found = found | plain.contains(f'"{user_id}"')
    return F.coalesce(may_name_any(text, user_ids) & found, F.lit(False))


def may_name_any(text: Column, user_ids: Sequence[str]) -> Column:
    """False only for texts that ``names_any`` does not find, told without replacing escapes.

    Without ``\\u`` escapes, an id of ordinary characters stands in the text as it
    is, right after a quote and right before one, which may have a backslash.
    """
    if any(c in user_id for user_id in user_ids for c in SHORT_ESCAPED):
        return F.lit(True)
    pieces = F.regexp_extract_all(text, F.lit(r'(?<=")[^"\\]++(?=\\?")'), F.lit(0))
    return text.isin(*user_ids) | text.contains("\\u") | F.exists(pieces, lambda piece: piece.isin(*user_ids))


def record_names_any(records: DataFrame, user_ids: Sequence[str]) -> Column:
    """Whether any text or binary column of a record names one of the users."""
    texts = [F.make_valid_utf8(F.col(c).cast("string")) for c, kind in records.dtypes if kind in ("string", "binary")]
    return functools.reduce(operator.or_, (names_any(t, user_ids) for t in texts))


def without_elements(body: Column, user_ids: Sequence[str]) -> Column:
    """A JSON array's text without the elements that name a user; NULL if none is left or the text is no array.

    What stays keeps its order, its keys and their values.
    """
    values = F.try_variant_get(J.strict_value(body), J.ROOT, "array<variant>")
    pairs = F.arrays_zip(values.alias("value"), F.from_json(body, "array<string>").alias("wording"))
    is_text = lambda pair: F.schema_of_variant(pair["value"]) == "STRING"
    worded = F.transform(pairs, lambda p: F.when(is_text(p), F.to_json(p["value"])).otherwise(F.coalesce(p["wording"], F.lit("null"))))
    kept = F.filter(worded, lambda element: ~names_any(element, user_ids))
    return F.when(F.size(kept) > 0, F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]")))


def mark(records: DataFrame, user_ids: Sequence[str], array_text: str | None = None) -> DataFrame:
    """Records with ``action``: ``deleted`` if they name a user, ``trimmed`` if it is enough to shorten
    the JSON array in the column ``array_text`` (done here), NULL if they stay as they are.
    """
    marked = records.withColumn("_named", record_names_any(records, user_ids))
    if array_text is None:
        return marked.withColumn("action", F.when(F.col("_named"), DELETED)).drop("_named")
    shorter = F.when(F.col("_named"), without_elements(F.col(array_text), user_ids))
    marked = marked.withColumn("_shorter", shorter)
    # A record whose other columns name a user goes as a whole.
    rest = record_names_any(marked.select(*(c for c in records.columns if c != array_text), "_shorter"), user_ids)
    action = F.when(F.col("_named"), F.when(F.col("_shorter").isNotNull() & ~rest, TRIMMED).otherwise(DELETED))
    marked = marked.withColumn("action", action)
    text = F.when(F.col("action") == TRIMMED, F.col("_shorter")).otherwise(F.col(array_text))
    return marked.withColumn(array_text, text).drop("_named", "_shorter")


def erase(stores: Mapping[str, DataFrame], user_ids: Sequence[str], out_dir: str) -> DataFrame:
    """Write each store without the users to ``out_dir/<store>``, and return what was done to which record.

    ``user_ids`` is the request's own list; empty ids are left out.  The new
    stores are searched again, and an error is raised if one still names a user.
    """
    ids = sorted({u for u in user_ids if u})
    reports = []
    for store, records in stores.items():
        separator, key = REFERENCES[store]
        ref = F.concat_ws(separator, *(F.col(c).cast("string") for c in key))
        marked = mark(records, ids, "body" if store == "landed_requests" else None) if ids else records.withColumn(
            "action", F.lit(None).cast("string"))
        marked = marked.persist()  # searched once, for the new store and for the report
        path = os.path.join(out_dir, store)
        marked.where(F.coalesce(F.col("action") != DELETED, F.lit(True))).drop("action").write.parquet(path)
        left = records.sparkSession.read.parquet(path)
        if ids and not left.where(record_names_any(left, ids)).isEmpty():
            raise RuntimeError(f"{store} still names an erased user")
        reports.append(stored(marked.where("action is not null").select(F.lit(store).alias("store"), ref.alias("ref"), "action"), "erased"))
        marked.unpersist()
    return functools.reduce(DataFrame.unionByName, reports).distinct()


def most_active_users(gold: DataFrame, count: int = 10) -> list[str]:
    """The users with most gold events; the smaller id first among equals."""
    users = gold.where("user_id != ''").groupBy("user_id").count()
    return [r.user_id for r in users.orderBy(F.desc("count"), "user_id").limit(count).collect()]


def erase_users_job(spark: SparkSession, base_dir: str, user_ids: Sequence[str] | None = None) -> DataFrame:
    """Every record that the erasure of ``user_ids`` (by default, the ten most active users) touched."""
    stores = {name: tables.read_table(spark, base_dir, name) for name in REFERENCES}
    if user_ids is None:
        user_ids = most_active_users(stores["gold_events"])
    return erase(stores, user_ids, work_dir(spark, "erasure"))
