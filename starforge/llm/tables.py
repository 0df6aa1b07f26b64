"""Row keys and Arrow batch helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The words of a text: runs of anything but space and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a document row: rows that agree in id and text are one document."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def free_name(name: str, columns: list[str]) -> str:
    """``name`` with as many underscores before it as tell it from all columns."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = "_" + name
    return name


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of a text column;
    only a single longer text makes a larger one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, end - row)
            row = end


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column: row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
