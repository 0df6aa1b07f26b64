"""Rows that meet no other one are found without a shuffle of whole rows."""

from pyspark.sql import functions as F

from starforge.operators import prefilter, validate
from starforge.sources.feeds import PAYMENTS
from starforge.sources.tables import read_path


def test_marks_every_wanted_key(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "BITMAP_BITS", 64)  # so that keys share bits
    rows = spark.createDataFrame([(k,) for k in (-1, 0, 1, 63, 64, 65, 2**62, None)], "k long")
    wanted = spark.createDataFrame([(-1,), (65,), (2**40 + 5,), (None,)], "k long")
    got = {r.k: r.mark for r in prefilter.mark_keys(rows, F.col("k"), wanted, "mark").collect()}
    assert got == {-1: True, 0: False, 1: True, 63: True, 64: False, 65: True, 2**62: False, None: False}


def test_repeated_keys_count_over_all_tables(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,), (None,)], "a long")
    b = spark.createDataFrame([(3,), (4,)], "b long")
    assert sorted(r.key for r in prefilter.repeated_keys(a, b).collect()) == [1, 3]


def test_neighbouring_keys_are_counted_in_one_row(spark):
    # Made-up ids: all numbers from -1000 to 9000, some of them again, one very often.
    again = [(k,) for k in [-1000, -9, -1, 7, 8, 8, 2**63 - 1, 2**63 - 1, -2**63, -2**63] + [4001] * 300]
    keys = spark.range(-1000, 9000).union(spark.createDataFrame(again, "id long"))
    repeated = prefilter.repeated_keys(keys)
    got = sorted(r.key for r in repeated.collect())
    assert got == sorted({k for k, in again} | set(range(4000, 4008)))
    plan = repeated._jdf.queryExecution().optimizedPlan()
    grouped = next(line for line in plan.toString().splitlines() if "Aggregate" in line)
    assert "shiftright" in grouped or "_groupingexpression" in grouped


def test_lone_repeated_and_loaded_ids(spark, scratch):
    # Made-up payments, one of which comes twice and one of which is loaded.
    staged = spark.range(20_000).select(
        F.greatest("id", F.lit(1)).alias("payment_id"), *[F.lit(v).alias(c) for c, v in zip(
            PAYMENTS.names[1:], ("BRL", "ADYEN", "CASH", 20240105, "t", "Y", "N", 1.0))],
        F.lit("payments/a.csv").alias("source_file"), F.lit("2024-02-01").cast("timestamp").alias("file_modified"))
    staged.write.parquet(scratch + "/in")
    loaded = spark.createDataFrame([(7,), (30_000,)], "payment_id long")
    rows = read_path(spark, scratch + "/in", with_row_id=True)
    status = {r.status: r["count"] for r in validate.classify(rows, PAYMENTS, loaded).groupBy("status").count().collect()}
    assert status == {"accepted": 19_998, "repeat": 1, "loaded": 1}
    got = validate.accepted_rows(rows, PAYMENTS, loaded)
    assert sorted(r.payment_id for r in got.select("payment_id").collect()) == [i for i in range(1, 20_000) if i != 7]
