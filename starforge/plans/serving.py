"""The star as one flat table for reports, laid out by payment month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.facts import lookup_key, sized_for_join
from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from starforge.session import materialize, scratch_path

ACTIVITY_COLUMNS = {
    "record_type": "string", "record_id": "bigint", "payment_date": "date", "notification_date": "date",
    "debit_date": "date", "currency_code": "string", "gateway_code": "string", "payment_method": "string",
    "token_customer": "string", "amount": "double", "is_credit": "string", "is_debit": "string", "is_fraud": "string"}


def activity_rows(w: star.Warehouse) -> DataFrame:
    """Every payment and chargeback with dates and code texts in place of its keys.
    A key that is NULL or that its dimension lacks gives NULL."""
    currencies, gateways, methods = (sized_for_join(materialize(build(w))) for build in (
        star.currency_dimension, star.gateway_dimension, star.method_dimension))

    def flat(rows: DataFrame, **columns: str | F.Column) -> DataFrame:
        rows = lookup_key(rows, currencies, "currency_code", "id_currency", "currency_code", "_currency")
        columns["currency_code"] = "_currency"
        return rows.select(*[
            (F.col(columns[name]) if isinstance(columns.get(name), str) else columns.get(name, F.lit(None)))
            .cast(kind).alias(name) for name, kind in ACTIVITY_COLUMNS.items()])

    payments = lookup_key(star.dated_payments(w), gateways, "gateway_code", "id_gateway", "gateway_code", "_gateway")
    payments = lookup_key(payments, methods, "payment_method", "id_paymentmethod", "payment_method", "_method")
    return flat(payments, record_type=F.lit("payment"), record_id="payment_id", payment_date="fecha",
                gateway_code="_gateway", payment_method="_method", token_customer="token_customer", amount="amount",
                is_credit="is_credit", is_debit="is_debit").unionByName(
        flat(star.dated_chargebacks(w), record_type=F.lit("chargeback"), record_id="chargebacks_id",
             payment_date="paid", notification_date="notified", debit_date="debited",
             token_customer="token_customer", amount="amount", is_fraud="is_fraud"))


def publish_by_month(rows: DataFrame, path: str, date_col: str = "payment_date") -> None:
    """Write rows so that a report on one month reads only that month.

    Each month is a partition of its own (``payment_month``, its first day). Rows are
    rebalanced by month first: small months share a task, a month with very many rows
    is split over several, so files are neither tiny and many nor few and huge.
    """
    by_month = rows.withColumn("payment_month", F.trunc(date_col, "month"))
    balanced = rows.sparkSession.sql("SELECT /*+ REBALANCE(payment_month) */ * FROM {rows}", rows=by_month)
    balanced.write.partitionBy("payment_month").parquet(path)


def read_month(spark: SparkSession, path: str, month: dt.date) -> DataFrame:
    """The published rows of the month that starts on ``month``."""
    return spark.read.parquet(path).where(F.col("payment_month") == F.lit(month)).drop("payment_month")


def serving_activity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the flat table in a fresh folder; returns all of its rows."""
    path = scratch_path(spark, "serving")
    publish_by_month(activity_rows(star.read_warehouse(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*ACTIVITY_COLUMNS)


SERVING_ACTIVITY_TABLE_SQL = WAREHOUSE_ROWS_SQL + """
SELECT 'payment' AS record_type, f.payment_id AS record_id, t.fecha AS payment_date,
       CAST(NULL AS DATE) AS notification_date, CAST(NULL AS DATE) AS debit_date, c.currency_code, g.gateway_code,
       m.payment_method, f.token_customer, f.amount, f.is_credit, f.is_debit, NULL AS is_fraud
FROM fact_payments f LEFT JOIN dim_time t ON t.id_tiempo = f.payment_date
LEFT JOIN dim_currency c ON c.id_currency = f.currency_code
LEFT JOIN dim_gateway g ON g.id_gateway = f.gateway_code
LEFT JOIN dim_method m ON m.id_paymentmethod = f.payment_method
UNION ALL
SELECT 'chargeback', f.chargebacks_id, p.fecha, n.fecha, d.fecha, c.currency_code, NULL, NULL, f.token_customer,
       f.amount, NULL, NULL, f.is_fraud
FROM fact_chargebacks f LEFT JOIN dim_time p ON p.id_tiempo = f.payment_date
LEFT JOIN dim_time n ON n.id_tiempo = f.notification_date LEFT JOIN dim_time d ON d.id_tiempo = f.debit_date
LEFT JOIN dim_currency c ON c.id_currency = f.currency_code
"""
