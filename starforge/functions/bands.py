"""Power-of-ten bands for amount distributions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def power_of_ten_band(c: Column | str, null_label: str | None = None) -> Column:
    """'negative', 'zero', or 'E' and k with 10^k <= amount < 10^(k+1).

    k starts from floor(log10(amount)) and is corrected by one step either way,
    since the floating-point logarithm can land just beside an exact power of
    ten (log10(1000) may give 2.9999...).
    """
    a = F.col(c) if isinstance(c, str) else c
    k0 = F.floor(F.log10(a))
    k = (F.when(F.pow(F.lit(10.0), k0) > a, k0 - 1)
         .when(F.pow(F.lit(10.0), k0 + 1) <= a, k0 + 1)
         .otherwise(k0))
    band = (F.when(a < 0, F.lit("negative"))
            .when(a == 0, F.lit("zero"))
            .when(a > 0, F.concat(F.lit("E"), k.cast("long").cast("string"))))
    if null_label is not None:
        band = F.when(a.isNull(), F.lit(null_label)).otherwise(band)
    return band
