"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph (line) of a text is hashed to a wide vector of integers, and a
text's fingerprint is the sum of its paragraphs' vectors modulo powers of two.
Sums do not depend on order, so equal multisets of paragraphs have equal
fingerprints, and a paragraph can be inserted or deleted by adding or
subtracting its own fingerprint (:func:`combine`) without the rest of the text.

A vector has two parts. The first, 16 lanes modulo 2^64, is uniform and serves
equality. The second, 256 lanes modulo 2^32, counts the paragraph's runs of three
words with random signs and serves likeness: the cosine of two such parts estimates
that of the texts' counts of word runs, within 0.15 for 99 of 100 pairs. Texts made of
few, often repeated runs may be further off.

NULL is read as an empty text, whose fingerprint is the sum of nothing.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import small_batches
from starforge.llm.words import find_words, hash_ranges, mix, ngram_hashes, run_hashes, run_starts, text_groups
from starforge.sources.tables import read_table

_EQUAL_LANES = 16
_LIKE_LANES = 256
_RUN = 3
_LANE_KEYS = mix(np.arange(1, _EQUAL_LANES + 1, dtype=np.uint64))
_LOWEST = -(2**63)


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of each text's fingerprint, one row per text."""
    equal, like = [], []
    for group in text_groups(texts):
        rows = len(group.offsets) - 1
        breaks = np.flatnonzero(group.data == 0x0A)
        starts = np.union1d(group.offsets[:-1], breaks + 1)
        starts = starts[starts < len(group.data)]
        row = np.searchsorted(group.offsets, starts, side="right") - 1
        ends = np.minimum(np.append(starts[1:], len(group.data)), group.offsets[row + 1])
        ends -= group.data[np.maximum(ends - 1, 0)] == 0x0A
        paragraphs = hash_ranges(group.data, starts, ends)
        bounds = np.searchsorted(row, np.arange(rows + 1))
        sums = np.zeros((len(paragraphs) + 1, _EQUAL_LANES), dtype=np.uint64)
        np.cumsum(mix(paragraphs[:, None] ^ _LANE_KEYS), axis=0, out=sums[1:])
        equal.append(sums[bounds[1:]] - sums[bounds[:-1]])

        words = find_words(group)
        lines = np.append(np.searchsorted(words.starts, starts), len(words.starts))
        at = run_starts(lines, _RUN)
        runs = ngram_hashes(words.hashes, _RUN)[at] if len(at) else np.zeros(0, np.uint64)
        counts = np.diff(lines)
        short = np.flatnonzero((counts > 0) & (counts < _RUN))  # such a line is one run
        runs = np.concatenate([runs, run_hashes(words.hashes, lines[short], lines[short + 1])])
        owner = np.concatenate([np.searchsorted(words.bounds, at, side="right") - 1, row[short]])
        lane = (runs % np.uint64(_LIKE_LANES)).astype(np.int64)
        sign = 1.0 - 2.0 * (runs >> np.uint64(63)).astype(np.float64)
        totals = np.bincount(owner * _LIKE_LANES + lane, weights=sign, minlength=rows * _LIKE_LANES)
        like.append(totals.astype(np.int64).astype(np.int32).reshape(rows, _LIKE_LANES))
    if not equal:
        return np.zeros((0, _EQUAL_LANES), np.uint64), np.zeros((0, _LIKE_LANES), np.int32)
    return np.concatenate(equal), np.concatenate(like)


def to_text(equal: np.ndarray, like: np.ndarray) -> list[str]:
    """Fingerprints as base64 strings."""
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(equal, like)]


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[:8 * _EQUAL_LANES], np.uint64), np.frombuffer(raw[8 * _EQUAL_LANES:], np.int32)


def combine(fingerprint: str, part: str, delete: bool = False) -> str:
    """The fingerprint after inserting the paragraphs of ``part``, or deleting them."""
    (a, b), (c, d) = from_text(fingerprint), from_text(part)
    return to_text([a - c if delete else a + c], [b - d if delete else b + d])[0]


def likeness(equal_a: np.ndarray, like_a: np.ndarray, equal_b: np.ndarray, like_b: np.ndarray) -> np.ndarray:
    """Likeness of fingerprints row by row, 0 to 1; 1 for equal ones."""
    a, b = like_a.astype(np.float64), like_b.astype(np.float64)
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = (a * b).sum(axis=1) / np.where(size > 0, size, 1)
    return np.where((equal_a == equal_b).all(axis=1), 1.0, np.clip(cosine, 0, 1))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              rows_per_bucket: int = 2000) -> DataFrame:
    """Documents in buckets, such that in (bucket, extra, id descending, key)
    order each row with ``extra`` = 0 is followed by the document next to it in
    descending id order, the last document by the first.

    A bucket is a range of ids. The head of the next range, the only document a
    bucket lacks, is added to it as an extra row. Rows with equal ids are ordered
    by a hash of their text, rows without an id come last.
    """
    from pyspark.ml.feature import Bucketizer

    ids = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("id"))
    buckets = math.ceil(max(1, ids.count()) / rows_per_bucket)
    cuts = ids.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.25 / buckets) if buckets > 1 else [0.0]
    ranges = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="place", outputCol="bucket")

    def placed(rows: DataFrame) -> DataFrame:
        return ranges.transform(rows.withColumn("place", F.col("id").cast("double"))).drop("place").withColumn(
            "bucket", F.col("bucket").cast("int"))

    # At most one row per bucket: the head of each range and the bucket that needs it.
    heads = sorted((r.bucket, r.head) for r in placed(ids).groupBy("bucket").agg(F.max("id").alias("head")).collect())
    needed = [(heads[i - 1][1], heads[i][0]) for i in range(len(heads))]
    needed = docs.sparkSession.createDataFrame(needed, "id long, bucket int")
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("id"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    own = placed(rows).withColumn("extra", F.lit(0))
    extra = rows.join(F.broadcast(needed), "id").withColumn("extra", F.lit(1)).select(own.columns)
    return (own.unionByName(extra).repartition("bucket")
            .sortWithinPartitions("bucket", "extra", F.desc("id"), "key"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints before and after an edit: the last third of each text, in
    code points, gives way to as much of the beginning of the next document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row waits for the one after it
        for batch in small_batches(batches, "text", 1 << 20):
            batch = batch.select(["doc", "text", "bucket", "extra"])
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
            held = table.slice(len(table) - 1).to_batches()[0]
            if len(table) < 2:
                continue
            texts = [t or "" for t in table.column("text").to_pylist()]
            own = np.flatnonzero(table.column("extra").to_numpy()[:-1] == 0)
            edited = []
            for i in own:
                part = len(texts[i]) // 3
                edited.append(texts[i][:len(texts[i]) - part] + texts[i + 1][:part])
            equal, like = fingerprints(table.column("text"))
            equal_edited, like_edited = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                table.column("doc").combine_chunks().take(pa.array(own)),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(to_text(equal[own], like[own]), pa.string()),
                pa.array(to_text(equal_edited, like_edited), pa.string()),
                pa.array(likeness(equal[own], like[own], equal_edited, like_edited), pa.float64()),
                pa.array(likeness(equal[own], like[own], equal[own + 1], like[own + 1]), pa.float64()),
            ], names=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs, id_col, text_col).mapInArrow(
        compare, f"doc {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("doc", id_col)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, as they are and edited, and their likeness."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
