"""Column functions against plain-Python versions of their rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import compact_date, power_of_ten_band


def _band(x):
    if x < 0:
        return "negative"
    if x == 0:
        return "zero"
    d = Decimal(repr(x))
    k = d.adjusted()
    return f"E{k}"


def test_power_of_ten_band_at_exact_powers(spark):
    values = [1000.0, 999.999, 0.1, 0.09999999, 1e-5, 1.0, 9.999999999, 10.0, 1e15, 123456.78, -0.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = {r.a: r.band for r in df.select("a", power_of_ten_band("a").alias("band")).collect()}
    assert got == {v: _band(v) for v in values}


def test_compact_date_matches_calendar(spark):
    # Made-up compact values: leap days, impossible days, short and negative numbers.
    values = [20240229, 20230229, 19000101, 10101, 99991231, 20221301, 20220230, 2022011, 0, -20220101,
              100000101, 20220431, 20220430]

    def expected(v):
        try:
            s = f"{v:08d}"
            if len(s) != 8 or v <= 0:
                return None
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.d for r in df.select("v", compact_date(F.col("v")).alias("d")).collect()}
    assert got == {v: expected(v) for v in values}
