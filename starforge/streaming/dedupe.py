"""Dropping repeated payment ids from the staged payments stream.

The first micro-batch that holds an id emits its first row, by file position
(file_modified, then source_file) and then feed columns (NULL first); later
rows of the id are dropped. Files arrive oldest first, so the first batch
holding an id holds its first arrival.

Each batch is dealt by id and cut to the first row of every id, many ids at a
time. What is left goes through Spark's own deduplication, whose checkpointed
state holds the ids seen so far and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.sources.feeds import PAYMENTS
from starforge.streaming.staged import read_staged_stream, staged_schema, state_on_disk

_ORDER = [PAYMENTS.id_column, "file_modified", "source_file", *[c for c in PAYMENTS.names if c != PAYMENTS.id_column]]
# Rows gathered before they are cut to one per id.
_GATHERED_ROWS = 200_000


def _first_rows(rows: pa.Table) -> pa.Table:
    """The first row of each id."""
    if not len(rows):
        return rows
    order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in _ORDER], null_placement="at_start")
    ids = rows.column(PAYMENTS.id_column).to_numpy()[order.to_numpy()]
    return rows.take(order.filter(pa.array(np.append(True, ids[1:] != ids[:-1]))))


def _first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each id in a partition that holds all rows of its ids."""
    held: list[pa.RecordBatch] = []
    n, limit = 0, _GATHERED_ROWS
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n > limit:
            held = _first_rows(pa.Table.from_batches(held)).to_batches()
            n = sum(map(len, held))
            limit = n + max(n, _GATHERED_ROWS)
    if held:
        yield from _first_rows(pa.Table.from_batches(held)).to_batches(max_chunksize=10_000)


def start_dedupe(spark: SparkSession, payments_dir: str, checkpoint: str, sink_path: str,
                 max_files_per_trigger: int = 16) -> StreamingQuery:
    """Start the stream; first arrivals are appended to the Parquet table at
    ``sink_path`` by the exactly-once file sink."""
    stream = read_staged_stream(spark, payments_dir, PAYMENTS, max_files_per_trigger)
    firsts = (stream.where(F.col("payment_id").isNotNull())
              .repartition("payment_id").mapInArrow(_first_arrivals, staged_schema(PAYMENTS))
              .dropDuplicates(["payment_id"])
              .select(*PAYMENTS.names, "source_file"))
    with state_on_disk(spark):
        return (firsts.writeStream.format("parquet").option("path", sink_path)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(availableNow=True).start())
