"""Stored gold events brought up to the present rules, after a rule has changed.

Score, context and partition key are derived columns.  When their rules change,
stored rows keep the old values until an event happens to come again, and
reports mix both.  This pass derives them anew from the stored columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays
from quarry.functions import json as J
from quarry.functions.rules import COMPLETENESS_FIELDS, context_by_prefix, strict_partition_key, tenths_to_score
from quarry.operators import rollups
from quarry.operators.enrich import completeness_tenths
from quarry.session import work_dir
from quarry.sources import tables

DERIVED = ("business_context", "data_quality_score", "partition_key")


def stored_fields(gold: DataFrame) -> DataFrame:
    """Stored rows with the ``<name>_kind`` and ``<name>_text`` columns that the score reads.

    ``metadata`` is the JSON value that its text holds, or a string if the text is not strict JSON.
    """
    rows = gold.withColumn("_metadata", F.try_variant_get(J.strict_value(F.col("metadata")), J.ROOT, "variant"))
    is_json = F.col("_metadata").isNotNull()
    kinds = {f"{c}_kind": F.when(F.col(c).isNotNull(), "string") for c in COMPLETENESS_FIELDS}
    return rows.withColumns({
        **kinds,
        "metadata_kind": F.when(is_json, J.kind(F.col("_metadata"))).when(F.col("metadata").isNotNull(), "string"),
        "metadata_text": F.when(is_json, J.as_text(F.col("_metadata"))).otherwise(F.col("metadata")),
    })


def rescore(gold: DataFrame) -> DataFrame:
    """Gold rows under the present rules, with ``changed``: the derived columns that have a new value.

    A row that cannot be scored keeps all it has.  ``updated_at`` moves in
    changed rows only, so a second run changes nothing.
    """
    rows = stored_fields(gold).withColumn("_tenths", completeness_tenths())
    now = {
        "data_quality_score": tenths_to_score(F.col("_tenths")),
        "business_context": context_by_prefix(F.col("event_type")),
        "partition_key": strict_partition_key(F.col("company_id"), F.col("event_type")),
    }
    rows = rows.withColumns({f"_new_{c}": F.when(F.col("_tenths").isNull(), F.col(c)).otherwise(v) for c, v in now.items()})
    changed = arrays.present(*(F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in DERIVED))
    rows = rows.withColumn("changed", changed)
    values = {c: F.col(f"_new_{c}") for c in DERIVED}
    values["updated_at"] = F.when(F.size("changed") > 0, F.current_timestamp()).otherwise(F.col("updated_at"))
    return rows.select(*(values.get(c, F.col(c)).alias(c) for c in gold.columns), "changed")


def run_rescore(gold: DataFrame, out_dir: str) -> None:
    """Write ``gold_events`` under the present rules, and ``hourly_summary`` rebuilt from it."""
    path = os.path.join(out_dir, "gold_events")
    rescore(gold).drop("changed").write.parquet(path)
    rollups.hourly_summary_of_gold(gold.sparkSession.read.parquet(path)).write.parquet(os.path.join(out_dir, "hourly_summary"))


def gold_rescore_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The derived columns of every gold event after the run, and which of them it changed."""
    gold = tables.gold_events(spark, base_dir)
    run_rescore(gold, work_dir(spark, "gold_rescore"))
    # Scoring needs no shuffle, so the report reads the old table once more instead of joining old and new.
    return rescore(gold).select("event_id", "data_quality_score", "business_context", "partition_key", "changed")
