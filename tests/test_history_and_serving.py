"""Payment history, the chargeback triangle and the flat table for reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge.operators.history import validity_periods
from starforge.plans import development, history, serving, star
from tests.compare import spark_vs_sql

DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


def test_periods_open_only_where_something_changed(spark):
    rows = [(1, "a", DAY[0], "f1"), (1, "a", DAY[0], "f1"),  # a repeat
            (1, "a", DAY[1], "f2"),                          # delivered again, unchanged
            (1, "b", DAY[2], "f3"), (1, None, DAY[2], "f3"),  # of two in one file, the last counts
            (1, "x", DAY[3], "f4"), (1, "a", DAY[3], "f5"),  # of two files, the last counts
            (2, None, DAY[0], "f1"), (2, None, DAY[4], "f9"), (2, "c", DAY[5], "f9")]
    df = spark.createDataFrame(rows, "id long, value string, at timestamp, file string")
    got = validity_periods(df, "id", ["id", "value"], "at", ["file"]).orderBy("id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        (1, "a", DAY[0], DAY[2]), (1, "b", DAY[2], DAY[3]), (1, "a", DAY[3], None),
        (2, None, DAY[0], DAY[5]), (2, "c", DAY[5], None)]


def test_periods_of_an_id_with_very_many_rows(spark):
    rows = spark.range(60_000).select(F.lit(7).cast("long").alias("id"), (F.col("id") % 20_000).alias("minute"))
    rows = rows.select("id", F.expr("minute div 10").alias("value"), F.timestamp_seconds(F.col("minute") * 60).alias("at"))
    got = validity_periods(rows, "id", ["id", "value"], "at").orderBy("valid_from").collect()
    assert len(got) == 2000
    assert all(a.valid_to == b.valid_from for a, b in zip(got, got[1:])) and got[-1].valid_to is None


@pytest.mark.parametrize("query,sql", [
    (history.payment_history, history.PAYMENT_HISTORY_SQL),
    (development.chargeback_development, development.CHARGEBACK_DEVELOPMENT_SQL),
    (serving.serving_activity_table, serving.SERVING_ACTIVITY_TABLE_SQL)])
def test_against_reference_sql(spark, sf001, query, sql):
    spark_vs_sql(query(spark, sf001), sql, sf001)


def test_development_triangle_by_hand(spark):
    day = lambda text: text and dt.date.fromisoformat(text)
    payments = spark.createDataFrame(
        [(day(d), c) for d, c in [("2024-01-05", 1), ("2024-01-31", 1), ("2024-01-31", None), ("2024-02-01", 2)]],
        "fecha date, currency_code long")
    chargebacks = spark.createDataFrame(
        [(day(paid), day(notified), c, amount) for paid, notified, c, amount in [
            ("2024-01-05", "2024-01-06", 1, 10.0), ("2024-01-31", "2024-03-01", 1, 5.0), ("2024-01-31", "2024-03-31", 1, None),
            ("2024-01-02", None, 1, 99.0), ("2024-01-01", "2023-12-31", None, None), ("2024-03-01", "2025-03-01", 1, 2.0)]],
        "paid date, notified date, currency_code long, amount double")
    got = development.development_triangle(payments, chargebacks).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (2024, 1, 1, 0, 1, 1, 10.0, 2, 0.5), (2024, 1, 1, 2, 2, 3, 15.0, 2, 1.5),
        (2024, 1, None, -1, 1, 1, 0.0, 1, 1.0), (2024, 3, 1, 12, 1, 1, 2.0, 0, None)], key=str)


def test_a_report_on_one_month_reads_one_partition(spark, sf0001, scratch):
    path = os.path.join(scratch, "flat")
    rows = serving.activity_rows(star.read_warehouse(spark, sf0001))
    serving.publish_by_month(rows, path)
    month = dt.date(2021, 2, 1)
    own = serving.read_month(spark, path, month)
    expected = rows.where((F.col("payment_date") >= month) & (F.col("payment_date") < dt.date(2021, 3, 1)))
    assert own.count() == expected.count() > 0
    files = own.select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("payment_month=2021-02-01" in r.f for r in files)
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_month" in plan
    # One file a month, as none of these months is large.
    parts = [d for d in os.listdir(path) if d.startswith("payment_month=")]
    assert parts and all(len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) <= 2 for d in parts)
