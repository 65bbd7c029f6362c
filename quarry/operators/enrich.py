"""Enrichment: quality scores, business context and partition keys.

Scores are computed in integer tenths and cast once to decimal(3,2), so they
are exact (no 0.7000000000000001) and compare equal across batch and stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.rules import (
    COMPLETENESS_FIELDS,
    IDENTITY_BASE_TENTHS,
    IDENTITY_WEIGHTS_TENTHS,
    PIPELINE_VERSION,
    context_by_keyword,
    context_by_prefix,
    strict_partition_key,
    tenths_to_score,
)


def completeness_tenths() -> Column:
    """Tenths left of 10 after deductions for missing optional fields and empty metadata.

    Reads ``extract`` columns.  NULL when metadata is a non-empty value that
    has no length (a non-zero number or ``true``): such an event cannot be
    scored.
    """
    off = F.lit(0)
    for name in COMPLETENESS_FIELDS:
        k = F.col(f"{name}_kind")
        off = off + F.when(k.isNull() | (k == "null"), 1).otherwise(0)
    has_length = F.col("metadata_kind").isin("string", "object", "array")
    meta_off = F.when(~J.truthy("metadata"), F.lit(1)).when(has_length, F.lit(0))
    # greatest() skips NULLs, so keep an unscorable row NULL explicitly.
    return F.when(meta_off.isNotNull(), F.greatest(F.lit(10) - off - meta_off, F.lit(0)))


def score_completeness() -> Column:
    return tenths_to_score(completeness_tenths())


def enrich_strict(valid: DataFrame) -> DataFrame:
    """Append ``data_quality_score``, ``partition_key`` and ``business_context``.

    A row that cannot be scored passes through with the three columns NULL.
    """
    tenths = completeness_tenths()
    etype = F.col("event_type_text")
    company = F.col("company_id_text")
    ok = tenths.isNotNull()
    return valid.withColumns({
        "data_quality_score": tenths_to_score(tenths),
        "partition_key": F.when(ok, strict_partition_key(company, etype)),
        "business_context": F.when(ok, context_by_prefix(etype)),
    })


def identity_tenths() -> Column:
    total = F.lit(IDENTITY_BASE_TENTHS)
    for name, weight in IDENTITY_WEIGHTS_TENTHS:
        total = total + F.when(J.truthy(name), F.lit(weight)).otherwise(F.lit(0))
    return F.least(total, F.lit(10))


def score_identity() -> Column:
    return tenths_to_score(identity_tenths())


def lenient_partition_key() -> Column:
    """Company id as text; 'unknown' when the key is absent; NULL when JSON null."""
    return F.when(~J.present("company_id"), F.lit("unknown")).otherwise(F.col("company_id_text"))


def enrich_lenient(valid: DataFrame) -> DataFrame:
    """Append processing time, pipeline version, identity score, keyword context, partition key."""
    return valid.withColumns({
        "processed_at": F.col("clock_ms"),
        "pipeline_version": F.lit(PIPELINE_VERSION),
        "data_quality_score": score_identity(),
        "business_context": context_by_keyword(F.col("event_type_text")),
        "partition_key": lenient_partition_key(),
    })
