"""Dense surrogate keys without a global sort.

A dense numbering 1..n in key order needs every row's rank. A window over the
whole table would pull all rows into one task, so the rows are cut into
ordered buckets instead: each bucket is numbered by a window partitioned by
the bucket, and a running total of bucket sizes, computed over the small table
of bucket counts, gives each bucket its offset. The bucket function must be
non-decreasing in the key and take a bounded number of values, which bounds
the broadcast table of offsets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def number_rows(df: DataFrame, order_col: str, key_col: str, start: int | Column = 0,
                bucket: Column | None = None) -> DataFrame:
    """Add ``key_col`` = start + rank of the row by ``order_col`` ascending.

    ``order_col`` must be unique in ``df``. ``bucket`` is a column expression
    non-decreasing in ``order_col`` with few distinct values (a year, a first
    character, a quantile range); without one the rows are numbered in one
    task, which callers only do for inputs they have counted and found small.
    """
    if bucket is None:
        # One bucket: a plain numbering, for inputs known to be small.
        return df.withColumn(key_col, (_as_column(start) + F.row_number().over(Window.orderBy(order_col)))
                             .cast("long"))
    b = df.withColumn(BUCKET, bucket)
    counts = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(BUCKET).orderBy(order_col)
    return (b.join(F.broadcast(offsets), BUCKET)
            .withColumn(key_col, (_as_column(start) + F.col("_offset") + F.row_number().over(within))
                        .cast("long"))
            .drop(BUCKET, "_offset"))


def _as_column(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def first_character_bucket(col: str) -> Column:
    """Bucket of a text key: its first character. Binary order of the first
    character agrees with binary order of the whole text, and there are at
    most as many buckets as Unicode code points."""
    return F.substring(F.col(col), 1, 1)


def quantile_bucket_splits(df: DataFrame, col: str, rows_per_bucket: int = 2_000_000,
                           min_buckets: int = 8) -> list[float]:
    """Split points that cut a numeric column into about equal buckets.

    Only these few numbers reach the Spark driver. Small columns are cut too, so
    that all sizes are numbered in one way; only a column of equal values, or none,
    may give an empty list.
    """
    n = df.count()
    buckets = max(min_buckets, math.ceil(n / rows_per_bucket))
    probabilities = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(col, probabilities, 1.0 / (4 * buckets))
    return sorted(set(float(q) for q in qs))


def number_rows_by_quantiles(df: DataFrame, order_col: str, key_col: str, start: int | Column = 0,
                             rows_per_bucket: int = 2_000_000) -> DataFrame:
    """:func:`number_rows` for a large numeric key, bucketed by quantiles."""
    splits = quantile_bucket_splits(df, order_col, rows_per_bucket) or [0.0]
    from pyspark.ml.feature import Bucketizer

    edges = [-math.inf] + splits + [math.inf]
    as_double = df.withColumn("_order_double", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=edges, inputCol="_order_double", outputCol="_q").transform(as_double)
    return number_rows(bucketed, order_col, key_col, start, F.col("_q")).drop("_q", "_order_double")


def max_key(df: DataFrame, key_col: str) -> Column:
    """The largest existing key, 0 for an empty table, as a scalar subquery
    evaluated inside the plan that uses it."""
    return F.coalesce(df.select(F.max(key_col)).scalar(), F.lit(0)).cast("long")
