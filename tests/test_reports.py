"""Reports over the star against reference SQL, and approximate reports
against exact counts within their stated error."""

import os

import pytest

from starforge.plans import activity, customers
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from tests.compare import duck, spark_vs_sql
from tests.conftest import data_root

CASES = {
    "monthly_activity": (activity.monthly_activity, activity.MONTHLY_ACTIVITY_SQL),
    "chargeback_rate_monthly": (activity.chargeback_rate_monthly, activity.CHARGEBACK_RATE_MONTHLY_SQL),
    "fraud_rate_monthly": (activity.fraud_rate_monthly, activity.FRAUD_RATE_MONTHLY_SQL),
    "gateway_method_mix": (activity.gateway_method_mix, activity.GATEWAY_METHOD_MIX_SQL),
    "daily_totals": (activity.daily_totals, activity.DAILY_TOTALS_SQL),
    "monthly_rollup": (activity.monthly_rollup, activity.MONTHLY_ROLLUP_SQL),
    "amount_histogram": (activity.amount_histogram, activity.AMOUNT_HISTOGRAM_SQL),
    "fraud_by_amount_band": (activity.fraud_by_amount_band, activity.FRAUD_BY_AMOUNT_BAND_SQL),
    "notification_lag_stats": (activity.notification_lag_stats, activity.NOTIFICATION_LAG_STATS_SQL),
    "debit_lag_histogram": (activity.debit_lag_histogram, activity.DEBIT_LAG_HISTOGRAM_SQL),
    "pending_debits": (activity.pending_debits, activity.PENDING_DEBITS_SQL),
    "customer_summary": (customers.customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    "top_customers": (customers.top_customers, customers.TOP_CUSTOMERS_SQL),
    "customer_running_totals": (customers.customer_running_totals, customers.CUSTOMER_RUNNING_TOTALS_SQL),
    "customer_cohorts": (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    "customer_concentration_monthly": (customers.customer_concentration_monthly,
                                       customers.CUSTOMER_CONCENTRATION_MONTHLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    tables = os.path.join(data_root(), folder)
    spark_vs_sql(query(spark, tables), sql, tables, rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = customers.approx_distinct_customers_monthly(spark, tables).toPandas()
    exact = duck(tables).sql(WAREHOUSE_ROWS_SQL + """
        SELECT CAST(year(fecha) AS BIGINT) anio, CAST(month(fecha) AS BIGINT) mes, currency_code,
               count(DISTINCT token_customer) n
        FROM dated_payments WHERE token_customer IS NOT NULL GROUP BY 1, 2, 3""").df()
    assert len(got) == len(exact)
    merged = got.merge(exact, on=["anio", "mes", "currency_code"], how="outer")
    merged = merged.fillna({"currency_code": -1})
    assert merged["customers"].notna().all() and merged["n"].notna().all()
    assert ((merged["customers"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = customers.approx_amount_quantiles(spark, tables).toPandas()
    con = duck(tables)
    amounts = con.sql(WAREHOUSE_ROWS_SQL + """
        SELECT currency_code, amount FROM fact_payments
        WHERE currency_code IN (1, 2, 3) AND amount IS NOT NULL""").df()
    assert sorted(got["currency_code"]) == sorted(amounts["currency_code"].unique())
    for row in got.itertuples():
        values = amounts.loc[amounts["currency_code"] == row.currency_code, "amount"]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            share = (values <= v).mean()
            assert q - 0.01 <= share <= q + 0.01, (row.currency_code, q, v, share)
            assert v in set(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_customers_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = customers.approx_top_customers(spark, tables).toPandas().set_index("token_customer")
    exact = duck(tables).sql(WAREHOUSE_ROWS_SQL + """
        SELECT token_customer, count(*) f FROM fact_payments
        WHERE token_customer IS NOT NULL GROUP BY 1""").df().set_index("token_customer")
    n = exact["f"].sum()
    must = set(exact.index[exact["f"] > 0.011 * n])
    never = set(exact.index[exact["f"] < 0.009 * n])
    assert must <= set(got.index)
    assert not (never & set(got.index))
    for token, row in got.iterrows():
        assert abs(row["payments"] - exact.loc[token, "f"]) <= 0.001 * n
