"""Data-quality reports against reference SQL."""

import os

import pytest

from starforge.plans import quality
from tests.compare import spark_vs_sql
from tests.conftest import data_root

NAMES = ["not_null_violations", "length_violations", "duplicate_key_report", "orphan_key_check",
         "invalid_dates_report", "date_values_parsed", "unmapped_codes_report",
         "late_arrival_report", "redelivery_report", "chargeback_orphan_key_check"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    query = getattr(quality, name)
    sql = getattr(quality, f"{name.upper()}_SQL")
    spark_vs_sql(query(spark, tables), sql, tables)


def test_orphan_check_finds_injected_keys(spark, scratch):
    # Made-up warehouse with one dangling key per dimension and one NULL key.
    fact = spark.createDataFrame(
        [(1, 1, 5, 9, 2, "t", "Y", "N", 1.0), (2, 7, 99, None, 3, "t", "Y", "N", 2.0),
         (3, 7, None, 9, 50, "u", "N", "N", None)],
        "payment_id long, currency_code long, gateway_code long, payment_method long, "
        "payment_date long, token_customer string, is_credit string, is_debit string, amount double")
    fact.write.parquet(os.path.join(scratch, "prior_fact_payments.parquet"))
    spark.createDataFrame([(2, "2022-01-01"), (3, "2022-01-02")], "id_tiempo long, f string") \
        .selectExpr("id_tiempo", "date(f) fecha").write.parquet(os.path.join(scratch, "prior_tiempo_dim.parquet"))
    spark.createDataFrame([(1, "BRL")], "id_currency long, currency_code string") \
        .write.parquet(os.path.join(scratch, "prior_divisa_dim.parquet"))
    spark.createDataFrame([(5, "ADYEN")], "id_gateway long, gateway_code string") \
        .write.parquet(os.path.join(scratch, "prior_gateway_dim.parquet"))
    spark.createDataFrame([(9, "CREDIT_CARD")], "id_paymentmethod long, payment_method string") \
        .write.parquet(os.path.join(scratch, "prior_metodopago_dim.parquet"))
    got = sorted(tuple(r) for r in quality.orphan_key_check(spark, scratch).collect())
    assert got == [("currency_code", 7, 2), ("gateway_code", 99, 1), ("payment_date", 50, 1)]
