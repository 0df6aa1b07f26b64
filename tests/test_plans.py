"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from starforge.plans import activity, customers, matching, star


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


# What the warehouse queries compute before they write it.
def payments_fact(spark, tables_dir):
    return star.payments_fact(star.read_warehouse(spark, tables_dir), "codebook")


def payments_fact_lookup(spark, tables_dir):
    return star.payments_fact(star.read_warehouse(spark, tables_dir), "lookup")


def chargebacks_fact(spark, tables_dir):
    return star.chargebacks_fact(star.read_warehouse(spark, tables_dir))


def payment_statuses(spark, tables_dir):
    return star.classified_payments(star.read_warehouse(spark, tables_dir))


@pytest.mark.parametrize("query", [payments_fact, chargebacks_fact, payments_fact_lookup])
def test_dimension_joins_broadcast(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [payment_statuses, payments_fact,
                                   activity.monthly_activity, matching.chargeback_match,
                                   customers.customer_summary])
def test_no_pairs_no_python_rows(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_validation_uses_no_window_over_rows(spark, sf001):
    plan = _plan(payment_statuses(spark, sf001))
    assert "Window" not in plan


def test_top_customers_limits_before_shuffle(spark, sf001):
    plan = _plan(customers.top_customers(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = activity.monthly_activity(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "prior_fact_payments" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "token_customer" not in schema and "is_credit" not in schema
