"""Removal of blocks of lines that repeat across the corpus.

A line goes if a run of ``min_lines`` consecutive lines covering it also occurs
earlier in the corpus (smaller id, then earlier in the text). So a repeated block
goes whole, from its first line to its last, and stays where it occurs first. A
run that overlaps its own first occurrence does not count as a repeat. All runs
are judged on the input.

Hashes only propose repeats; a run counts after its bytes have been compared with
those of the first occurrence.

Single lines are left alone, as are NULL and empty texts. A document may end up
empty; it is returned all the same. Rows that agree in id and text are one
document and get the same result. A NULL id counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.sketch import key_bitmap, perhaps_in
from starforge.llm.tables import free_name, row_key
from starforge.llm.words import TextGroup, hash_ranges, ngram_hashes, run_starts, signed, text_groups
from starforge.sources.tables import read_table

_LAST = 2**63 - 1


def find_lines(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each line of a text group; the lines of row i lie
    between bounds[i] and bounds[i + 1]."""
    breaks = np.flatnonzero(group.data == 0x0A) + 1
    starts = np.union1d(group.offsets[:-1], breaks)
    starts = starts[starts < len(group.data)]
    ends = np.append(starts[1:], len(group.data))[:len(starts)].astype(np.int64)
    # The break after a line is not part of it, so a last line equals an inner one.
    ends -= group.data[ends - 1] == 0x0A
    return starts, ends, np.searchsorted(starts, group.offsets)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_lines: int = 2) -> DataFrame:
    """``docs`` with repeated blocks of at least ``min_lines`` lines taken out of
    the text, and the number of lines removed in ``n_removed_lines``."""
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Runs of lines: group, hash, row in the batch, number of the first line
        within its text, first byte and end."""
        for group in text_groups(batch.column("text")):
            starts, ends, bounds = find_lines(group)
            first = run_starts(bounds, min_lines)
            hashes = ngram_hashes(hash_ranges(group.data, starts, ends), min_lines)[first] if len(first) else np.zeros(
                0, np.uint64)
            rows = np.searchsorted(bounds, first, side="right") - 1
            yield (group, hashes, rows + group.first, (first - bounds[rows]).astype(np.int32), starts[first],
                   ends[first + min_lines - 1])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for _, hashes, rows, number, _, _ in runs(batch):
                yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)), pa.array(keys[rows]), pa.array(number)],
                                                 names=["run", "key", "no"])

    # Copies of a row are one document, so they do not make a run repeated.
    repeated = (keyed.select("key", "text").mapInArrow(list_runs, "run long, key long, no int").groupBy("run")
                .agg(F.min("key").alias("a"), F.max("key").alias("b"), (F.max("no") - F.min("no")).alias("apart"))
                .where((F.col("a") < F.col("b")) | (F.col("apart") >= min_lines)))
    bitmap = spark.sparkContext.broadcast(key_bitmap(repeated, "run"))

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for group, hashes, rows, number, starts, ends in runs(batch):
                hit = np.flatnonzero(perhaps_in(bitmap.value, hashes))
                data = group.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows[hit]]), pa.array(keys[rows[hit]]), pa.array(number[hit]),
                     pa.array([data[a:b] for a, b in zip(starts[hit], ends[hit])], pa.binary())],
                    names=["id", "key", "no", "bytes"])

    places = keyed.mapInArrow(cut_runs, "id long, key long, no int, bytes binary")
    place = F.struct("id", "key", "no")
    # Grouped by size as well, this is dealt anew for the join, which lets Spark
    # split the places of a very common run over several tasks.
    first = (places.groupBy("bytes", F.length("bytes").alias("size"))
             .agg(F.min(place).alias("low"), F.max(place).alias("high"))
             .where("low != high").select("bytes", "low"))
    dropped = (places.join(first, "bytes")
               .where((F.col("key") != F.col("low.key")) | (F.col("no") - F.col("low.no") >= min_lines))
               .groupBy("key").agg(F.collect_set("no").alias("dropped")))

    schema = T.StructType([f for f in docs.schema.fields if f.name != "n_removed_lines"]
                          + [T.StructField("n_removed_lines", T.LongType())])
    names = schema.fieldNames()[:-1]
    key, gone_lines = free_name("_key", names), free_name("_dropped", names)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_col)
            kept, removed = [], []
            for group in text_groups(column):
                gone = batch.column(gone_lines).slice(group.first, len(group.offsets) - 1)
                if gone.null_count == len(gone):
                    kept.append(column.slice(group.first, len(gone)))
                    removed.extend([0] * len(gone))
                    continue
                starts, ends, bounds = find_lines(group)
                data, out = group.data.tobytes(), []
                for i, (text, numbers) in enumerate(zip(column.slice(group.first, len(gone)), gone)):
                    if numbers.is_valid:
                        stays = np.ones(bounds[i + 1] - bounds[i], dtype=bool)
                        for line in range(min_lines):
                            stays[numbers.values.to_numpy() + line] = False
                        removed.append(int((~stays).sum()))
                        own = np.flatnonzero(stays) + bounds[i]
                        out.append(b"\n".join([data[a:b] for a, b in zip(starts[own], ends[own])]).decode())
                    else:
                        removed.append(0)
                        out.append(text.as_py())
                kept.append(pa.array(out, column.type))
            columns = {c: batch.column(c) for c in names}
            columns[text_col] = pa.concat_arrays(kept) if kept else column
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(removed, pa.int64())], names=schema.fieldNames())

    return (docs.select(*names, row_key(id_col, text_col).alias(key))
            .join(dropped.select(F.col("key").alias(key), F.col("dropped").alias(gone_lines)), key, "left").drop(key).mapInArrow(rebuild, schema))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier one has."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
