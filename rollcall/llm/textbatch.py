"""Arrow helpers shared by the operators that read whole texts in Python.

Spark hands a task batches of up to ten thousand rows.  The operators work on
slices of a few megabytes of text, so a task's memory follows its longest
text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``slice_bytes`` of UTF-8 text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = utf8(batch[column])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(starts, starts[first] + slice_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them.

    The column must hold no nulls.
    """
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), starts
    whole = np.frombuffer(data, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def with_text(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``text`` of ``docs``, a null text read as the empty one."""
    return docs.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
