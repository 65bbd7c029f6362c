"""Helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.session import work_dir

# Rows are handed to numpy and regular expressions in slices of about this many bytes of text.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Cuts the lineage, so later steps (and retries after a lost executor) all
    see the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into row slices of bounded text volume (one row at least).

    After the last one, Arrow's free memory goes back to the system: Python
    workers stay alive between tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_offsets(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = start + 1
            limit = offsets[start] + size
            while stop < batch.num_rows and offsets[stop + 1] <= limit:
                stop += 1
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def text_offsets(column: pa.Array):
    """Byte offsets of a string or binary column's values, one more than it has rows."""
    import numpy as np

    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * np.dtype(kind).itemsize)
