"""Delivery of gold rows to a table in an outside database: a staging table and one upsert statement.

The database runs the statement itself, so it takes one round trip and one
transaction however many rows there are.  Its rules are those of the gold
merge: a new id is inserted whole, a stored one only takes the columns that an
update may change.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import upsert
from quarry.operators.dedup import ARRIVAL
from quarry.plans import gold, strict
from quarry.session import stored, work_dir
from quarry.sources import tables

TARGET = "gold_events"
STAGING = "gold_events_staging"
QUOTES = {"postgresql": '"', "mysql": "`"}


def upsert_statement(
    target: str, staging: str, key: str, columns: Sequence[str], update_columns: Sequence[str], dialect: str = "postgresql",
    types: Mapping[str, str] | None = None,
) -> str:
    """One statement that merges ``staging`` (one row for each ``key``) into ``target``.

    Ids that the target lacks are inserted; of stored ones only
    ``update_columns`` change, to null too.  Run twice, it changes nothing more.
    ``types`` names columns that the target keeps as another type than the
    staging table, such as ``{"metadata": "jsonb"}``.
    """
    if dialect not in QUOTES:
        raise ValueError(f"dialect must be one of {', '.join(QUOTES)}")
    mark = QUOTES[dialect]
    name = lambda n: ".".join(mark + part.replace(mark, mark * 2) + mark for part in n.split("."))
    every = [key, *columns]
    values = [f"CAST(staged.{name(c)} AS {types[c]})" if types and c in types else f"staged.{name(c)}" for c in every]
    lines = [f"INSERT INTO {name(target)} ({', '.join(map(name, every))})",
             f"SELECT {', '.join(values)}",
             f"FROM {name(staging)} AS staged"]
    if dialect == "postgresql":
        changes = ", ".join(f"{name(c)} = EXCLUDED.{name(c)}" for c in update_columns)
        lines.append(f"ON CONFLICT ({name(key)}) DO UPDATE SET {changes}")
    else:
        taken = dict(zip(every, values))
        lines.append("ON DUPLICATE KEY UPDATE " + ", ".join(f"{name(c)} = {taken[c]}" for c in update_columns))
    return "\n".join(lines)


def staging_rows(events: DataFrame) -> DataFrame:
    """One row for each id of ``events``: identity columns from its first row, updatable ones from its last."""
    rows = upsert.collapse_batch(events, "event_id", ARRIVAL, gold.INSERT_FIRST, gold.UPDATE_COLUMNS)
    return rows.select("event_id", *gold.GOLD_COLUMNS)


def write_delivery(events: DataFrame, out_dir: str, dialect: str = "postgresql") -> None:
    """Write what a delivery of ``events`` needs: ``staging`` rows, the ``statement`` and ``dead_letters``.

    Rows that break the target's constraints are left out before the batch is
    collapsed, so another row of their id can take their place.
    """
    columns = ["event_id", *ARRIVAL, *gold.GOLD_COLUMNS]
    checked = stored(gold.conform(events.select(*dict.fromkeys(columns))), "delivery", "conforms")
    staging_rows(checked.where("conforms")).write.parquet(os.path.join(out_dir, "staging"))
    gold.constraint_dead_letters(checked.where("not conforms")).write.parquet(os.path.join(out_dir, "dead_letters"))
    statement = upsert_statement(TARGET, STAGING, "event_id", gold.GOLD_COLUMNS, gold.UPDATE_COLUMNS, dialect)
    events.sparkSession.range(1).select(F.lit(statement).alias("value")).write.text(os.path.join(out_dir, "statement"))


def jdbc_publish_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging table of all valid topic messages."""
    out = work_dir(spark, "gold_delivery")
    write_delivery(strict.strict_events(tables.raw_topic(spark, base_dir)), out)
    return spark.read.parquet(os.path.join(out, "staging"))
