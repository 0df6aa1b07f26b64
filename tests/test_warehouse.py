"""Statuses, dimensions and facts of the load against reference SQL."""

import os

import pytest

from starforge.plans import activity, star, warehouse, warehouse_sql
from tests.compare import spark_vs_sql
from tests.conftest import data_root

CASES = {
    "validate_payments": (warehouse.validate_payments, warehouse_sql.VALIDATE_PAYMENTS_SQL),
    "validate_chargebacks": (warehouse.validate_chargebacks, warehouse_sql.VALIDATE_CHARGEBACKS_SQL),
    "dim_time": (warehouse.dim_time, warehouse_sql.DIM_TIME_SQL),
    "dim_currency": (warehouse.dim_currency, warehouse_sql.DIM_CURRENCY_SQL),
    "dim_gateway": (warehouse.dim_gateway, warehouse_sql.DIM_GATEWAY_SQL),
    "dim_payment_method": (warehouse.dim_payment_method, warehouse_sql.DIM_PAYMENT_METHOD_SQL),
    "fact_payments": (warehouse.fact_payments, warehouse_sql.FACT_PAYMENTS_SQL),
    "fact_payments_lookup": (warehouse.fact_payments_lookup, warehouse_sql.FACT_PAYMENTS_LOOKUP_SQL),
    "fact_chargebacks": (warehouse.fact_chargebacks, warehouse_sql.FACT_CHARGEBACKS_SQL),
    "fact_serial_keys": (warehouse.fact_serial_keys, warehouse_sql.FACT_SERIAL_KEYS_SQL),
    "reject_summary": (warehouse.reject_summary, warehouse_sql.REJECT_SUMMARY_SQL),
    "monthly_activity": (activity.monthly_activity, activity.MONTHLY_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    tables = os.path.join(data_root(), folder)
    spark_vs_sql(query(spark, tables), sql, tables)


def test_statuses_cover_every_staged_row(spark, sf001):
    statuses = warehouse.validate_payments(spark, sf001)
    staged = spark.read.parquet(os.path.join(sf001, "stg_payments.parquet"))
    assert statuses.count() == staged.count()
    accepted = statuses.where("status = 'accepted'")
    assert accepted.count() == accepted.select("payment_id").distinct().count()


def test_reject_summary_adds_up_to_staged_rows(spark, sf001):
    summary = warehouse.reject_summary(spark, sf001).groupBy("table_name").sum("rows").collect()
    totals = {r["table_name"]: r["sum(rows)"] for r in summary}
    for table in ("stg_payments", "stg_chargebacks"):
        assert totals[table] == spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()


def test_weekday_names_one_name_per_number(spark, sf0001):
    days = warehouse.weekday_names(spark, sf0001)
    pairs = days.select("weekday_number", "weekday_name").distinct().collect()
    assert sorted(p.weekday_number for p in pairs) == list(range(1, 8))
    assert all(len(p.weekday_name) <= 10 for p in pairs)
    monday = days.where("fecha = DATE'2021-01-04'").first()
    assert monday is None or monday.weekday_number == 1


@pytest.mark.parametrize("codes", ["codebook", "lookup"])
def test_written_payments_are_the_new_ones_and_a_rerun_adds_none(spark, sf0001, scratch, codes):
    w = star.read_warehouse(spark, sf0001)
    for _ in range(2):
        fact = warehouse.write_new_rows(w.fact_payments, star.new_payments_fact_rows(w, codes), scratch, "fact_payments")
        written = spark.read.parquet(os.path.join(scratch, "fact_payments"))
        accepted = star.accepted_payments(w).count()
        assert accepted > 0 and written.count() == accepted
        assert written.join(w.fact_payments, "payment_id", "left_semi").isEmpty()
        assert fact.count() == w.fact_payments.count() + accepted


def test_written_members_are_the_new_ones_and_a_rerun_adds_none(spark, sf0001, scratch):
    w = star.read_warehouse(spark, sf0001)
    extended = star.time_dimension(w)
    for _ in range(2):
        dim = warehouse.write_new_members(w.tiempo_dim, extended, scratch, "tiempo_dim")
        written = spark.read.parquet(os.path.join(scratch, "tiempo_dim"))
        assert written.count() == extended.count() - w.tiempo_dim.count()
        assert dim.count() == extended.count()


def test_written_rejects_are_the_rejected_rows_and_a_rerun_adds_none(spark, sf001, scratch):
    w = star.read_warehouse(spark, sf001)
    for _ in range(2):
        statuses = warehouse.write_rejects(star.classified_payments(w), "payment_id", scratch, "rejects_payments")
        rejected = statuses.where("status not in ('accepted', 'repeat', 'loaded')")
        written = spark.read.parquet(os.path.join(scratch, "rejects_payments"))
        assert sorted(r[0] for r in written.select("reason").collect()) == sorted(
            r.status for r in rejected.collect())
