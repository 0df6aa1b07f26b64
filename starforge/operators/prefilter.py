"""Telling cheaply which rows need a comparison with others.

Most source ids occur once, and most payments have no chargeback, so shuffling all
rows to find the few that meet another one is mostly waste. Here only keys are
shuffled. Those wanted set bits in a bitmap of fixed size, which is broadcast to the
rows. A bit may stand for several keys: an unmarked row is certainly not wanted, a
marked one perhaps, so the exact step behind still has to judge the marked rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most this many bits, or 4 million words, are broadcast; few keys set few words.
BITMAP_BITS = 1 << 28
# All bits but the lowest of each byte, as a signed long: set where a byte is over 1.
_OVER_ONE = -0x0101010101010102


def repeated_keys(*keys: DataFrame) -> DataFrame:
    """Keys that occur twice or more in the given one-column tables of longs together.

    Source ids mostly follow each other, so eight neighbours are counted in one row, a
    byte of ``_counts`` for each. A group of over 127 rows could overflow these and
    gives all its eight keys, repeated or not.
    """
    every = reduce(DataFrame.union, keys).toDF("key").where(F.col("key").isNotNull())
    counted = every.groupBy(F.shiftright("key", 3).alias("_group")).agg(
        F.expr("try_sum(shiftleft(1L, cast(key & 7 as int) * 8))").alias("_counts"), F.count(F.lit(1)).alias("_rows"))
    return (counted.where(f"_rows > 127 OR (_counts & {_OVER_ONE}L) != 0")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("_i"))
            .where("_rows > 127 OR (shiftrightunsigned(_counts, _i * 8) & 255) > 1")
            .select((F.shiftleft("_group", 3) + F.col("_i")).alias("key")))


def mark_keys(rows: DataFrame, key: Column, wanted: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``: false where the long ``key`` is certainly not
    in the one-column table ``wanted``, or NULL."""
    place = F.pmod(F.col("key").cast("long"), F.lit(BITMAP_BITS))
    bitmap = (wanted.toDF("key").where(F.col("key").isNotNull()).select(place.alias("p"))
              .groupBy(F.expr("p div 64").alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("_bits")))
    own = F.pmod(key.cast("long"), F.lit(BITMAP_BITS))
    return (rows.withColumn("_place", own).withColumn("_word", F.expr("_place div 64"))
            .join(F.broadcast(bitmap), "_word", "left")
            .withColumn(mark, F.expr("coalesce(shiftright(_bits, cast(_place % 64 as int)) & 1L = 1L, false)"))
            .select(*rows.columns, mark))
