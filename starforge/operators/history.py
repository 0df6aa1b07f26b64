"""Validity periods: what held for a key, and from when until when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starforge.operators.prefilter import mark_keys, repeated_keys


def validity_periods(rows: DataFrame, key: str, version: Sequence[str], at: str,
                     order: Sequence[str] = ()) -> DataFrame:
    """One row per key and change of its ``version`` columns, with ``valid_from``
    and ``valid_to``, the next change or NULL.

    Of several rows of a key at one time ``at``, the last by ``order`` and then by
    the version counts (NULL first). These are combined before the shuffle, so a
    key that holds many rows reaches its task as one row per time. A version that
    equals the one before it opens no new period. Rows alone with their key hold from
    their time on and are not shuffled.
    """
    names = [c for c in version if c != key]
    number = F.col(key) if rows.schema[key].dataType == LongType() else F.xxhash64(key)
    marked = mark_keys(rows, number, repeated_keys(rows.select(number)), "_shared")
    alone = marked.where("NOT _shared").select(*version, F.col(at).alias("valid_from"),
                                               F.lit(None).cast(rows.schema[at].dataType).alias("valid_to"))
    held = (marked.where("_shared").groupBy(key, at).agg(F.max(F.struct(*order, *names)).alias("_last"))
            .select(key, at, F.struct(*[F.col(f"_last.{c}").alias(c) for c in names]).alias("_version")))
    in_time = Window.partitionBy(key).orderBy(at)
    changes = (held.withColumn("_before", F.lag("_version").over(in_time))
               .where(~F.col("_version").eqNullSafe(F.col("_before"))))
    periods = changes.select(*[F.col(c) if c == key else F.col(f"_version.{c}").alias(c) for c in version],
                          F.col(at).alias("valid_from"), F.lead(at).over(in_time).alias("valid_to"))
    return alone.unionByName(periods)
