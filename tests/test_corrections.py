"""Totals as reported, corrected payments and repeated charges."""

import datetime as dt

import pytest

from starforge.operators.facts import PAYMENTS_FACT_COLUMNS
from starforge.plans import corrections, repeats
from tests.compare import spark_vs_sql


@pytest.mark.parametrize("query,sql", [
    (corrections.monthly_totals_as_reported, corrections.MONTHLY_TOTALS_AS_REPORTED_SQL),
    (corrections.payment_corrections, corrections.PAYMENT_CORRECTIONS_SQL),
    (repeats.repeated_charges, repeats.REPEATED_CHARGES_SQL)])
def test_against_reference_sql(spark, sf001, query, sql):
    spark_vs_sql(query(spark, sf001), sql, sf001)


def test_totals_as_reported_by_hand(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    history = spark.createDataFrame([
        (20240105, "BRL", 10.0, at(1, 6), at(1, 20)),   # replaced before the month ended
        (20240105, "BRL", 12.0, at(1, 20), at(3, 1)),   # counts in January and February
        (20240105, "ARS", None, at(3, 1), None),
        (20231231, "BRL", 1.0, at(2, 29), None)],
        "payment_date long, currency_code string, amount double, valid_from timestamp, valid_to timestamp")
    got = corrections.totals_as_reported(history).collect()
    assert sorted(tuple(r) for r in got) == [
        (2024, 1, 2024, 1, "BRL", 1, 12.0), (2024, 2, 2023, 12, "BRL", 1, 1.0), (2024, 2, 2024, 1, "BRL", 1, 12.0),
        (2024, 3, 2023, 12, "BRL", 1, 1.0), (2024, 3, 2024, 1, "ARS", 1, 0.0)]


def test_correcting_twice_changes_nothing_more(spark):
    schema = ("payment_id long, currency_code long, gateway_code long, payment_method long, payment_date long, "
              "token_customer string, is_credit string, is_debit string, amount double")
    row = lambda i, currency, amount: (i, currency, 1, None, 5, "t", "Y", "N", amount)
    fact = spark.createDataFrame([row(1, 1, 2.0), row(2, None, None), row(3, 1, 3.0)], schema)
    latest = spark.createDataFrame([row(1, 1, 4.0), row(2, None, None), row(9, 1, 1.0)], schema)
    first = corrections.corrected_fact(fact, latest)
    assert sorted((r.payment_id, r.amount, r.replaced and r.replaced.amount) for r in first.collect()) == [
        (1, 4.0, 2.0), (2, None, None), (3, 3.0, None)]
    again = corrections.corrected_fact(first.select(*PAYMENTS_FACT_COLUMNS), latest)
    assert again.where("replaced IS NOT NULL").isEmpty() and again.count() == 3
