"""Arrival-order deduplication.

The first row per key is found with a grouped ``min`` over a struct that leads
with the arrival order.  Unlike a window with ``row_number``, the aggregate
combines partially before the shuffle, so a hot key (for example every event
with a null id) reaches its reducer as one row per map task instead of all its
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of raw-topic messages: broker time, then position.
ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    last: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` (and ``order``) of the first row by ``order``.

    With ``last=True`` the last row is kept instead.  Payload columns must be
    orderable (no VARIANT or MAP); ties on ``order`` are broken by the payload.
    """
    payload = [c for c in payload if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    agg = (F.max if last else F.min)(packed).alias("_row")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in [*order, *payload]])
