"""Array helpers that stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(*items: Column) -> Column:
    """Array of the non-NULL ``items`` in their order.

    ``array_except`` against ``[NULL]`` drops the NULLs without a lambda
    (higher-order functions are interpreted and would take whole-stage code
    generation away from the operator); the items must be distinct.
    """
    return F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))
