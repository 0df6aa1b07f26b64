"""File versions, number patterns, days in other time zones, and scratch folders."""

import datetime as dt

import pytest

from starforge.operators import matching
from starforge.plans import quality
from starforge.session import scratch_root


def test_late_arrivals_count_utc_days_in_any_session(spark, sf0001):
    expected = sorted(map(tuple, quality.late_arrival_report(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, quality.late_arrival_report(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_ids_beyond_the_range_of_floats_are_matched(spark):
    big = 2**53 + 1
    payments = spark.createDataFrame(
        [(big, "BRL", "t", 20240101, 5.0), (big + 1, "BRL", "t", 20240101, 7.0)],
        "payment_id long, currency_code string, token_customer string, payment_date long, amount double")
    chargebacks = spark.createDataFrame(
        [(big + 2, "BRL", "t", 20240101, 7.0)],
        "chargebacks_id long, currency_code string, token_customer string, payment_date long, amount double")
    got = matching.one_to_one(payments, chargebacks).collect()
    assert [tuple(r) for r in got] == [(big + 2, big + 1)]


def test_scratch_tables_need_a_shared_folder_on_a_cluster():
    assert scratch_root("local[8]", None, "file:/tmp/warehouse") == "file:/tmp/warehouse"
    assert scratch_root("spark://host:7077", "hdfs://c/checkpoints", "file:/w") == "hdfs://c/checkpoints"
    assert scratch_root("yarn", None, "s3a://bucket/warehouse") == "s3a://bucket/warehouse"
    with pytest.raises(ValueError):
        scratch_root("yarn", None, "file:/tmp/warehouse")
