"""Fixed-size bitmaps of 64-bit keys, used to spare work, never to decide.

A bitmap built from a key column answers "certainly absent" or "perhaps
present". Its size is a parameter, not a function of the data, so it can be
broadcast at any scale. The joins behind it stay exact: on a corpus that fills
the bitmap, more rows reach them and the results do not change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 25


def key_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """Bitmap of the non-NULL keys of a long column, as 64-bit words; ``bits``
    is a power of two of at least 64. At most ``bits / 64`` rows are collected."""
    return key_bitmaps(keys, column, [F.lit(True)], bits)[0]


def key_bitmaps(keys: DataFrame, column: str, conditions: list[Column], bits: int = BITMAP_BITS) -> list[np.ndarray]:
    """For each condition, the bitmap of the keys in rows that meet it, all in one job."""
    place = keys.where(F.col(column).isNotNull()).select(
        F.pmod(F.col(column), F.lit(bits)).alias("p"), *[c.alias(f"in{i}") for i, c in enumerate(conditions)])
    packed = place.groupBy(F.expr("p div 64").alias("word")).agg(
        *[F.expr(f"coalesce(bit_or(if(in{i}, shiftleft(1L, cast(p % 64 as int)), 0L)), 0L)").alias(f"bits{i}")
          for i in range(len(conditions))]).toArrow()
    out = [np.zeros(bits // 64, dtype=np.uint64) for _ in conditions]
    for i, own in enumerate(out):
        own[packed["word"].to_numpy()] = packed[f"bits{i}"].to_numpy().view(np.uint64)
    return out


def perhaps_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key (64-bit integers) is certainly not in the bitmap."""
    place = keys.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
