"""Reports and corrections that follow from the history of payments."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.codes import CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK
from starforge.functions.dates import utc_day
from starforge.operators.facts import PAYMENTS_FACT_COLUMNS, payments_fact_rows, sized_for_join
from starforge.plans import star
from starforge.plans.history import HISTORY_ROWS_SQL, feed_history, payment_history
from starforge.plans.warehouse_sql import codebook_sql, day_sql
from starforge.session import materialize, scratch_path
from starforge.sources.feeds import PAYMENTS

# --- totals as they were reported -----------------------------------------------------


def utc_month(time: str) -> Column:
    """Months from year 0 to the UTC month of a timestamp."""
    return 12 * F.year(utc_day(time)) + F.month(utc_day(time)) - 1


def totals_as_reported(history: DataFrame) -> DataFrame:
    """What each payment month's totals were at every month end, by currency.

    ``history`` holds the versions of payments with their periods. A version counts
    at the month ends from its own month to the one before its successor's. Versions
    are added up by payment month, currency and these two months first, so only as
    many rows as the calendar has such combinations are repeated per month end.
    """
    spans = materialize(history.groupBy(
        F.expr("payment_date div 10000").alias("anio"), F.expr("payment_date div 100 % 100").alias("mes"),
        "currency_code", utc_month("valid_from").alias("first"), utc_month("valid_to").alias("until")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    last = spans.agg(F.max("first")).first()[0]
    until = F.coalesce("until", F.lit(last).cast("int") + 1)
    reported = spans.where(until > F.col("first")).withColumn("month", F.explode(F.sequence("first", until - 1)))
    return reported.groupBy("month", "anio", "mes", "currency_code").agg(
        F.sum("payments").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum")).select(
        F.expr("cast(month div 12 as long)").alias("report_year"),
        F.expr("cast(month % 12 + 1 as long)").alias("report_month"),
        F.col("anio").cast("long"), F.col("mes").cast("long"), "currency_code", "payments", "amount_sum")


def monthly_totals_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment totals per payment month and staged currency at every month end."""
    return totals_as_reported(payment_history(spark, tables_dir))


MONTHLY_TOTALS_AS_REPORTED_SQL = HISTORY_ROWS_SQL + """,
ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)),
                                INTERVAL 1 MONTH)) AS m FROM history)
SELECT CAST(year(m) AS BIGINT) AS report_year, CAST(month(m) AS BIGINT) AS report_month,
       payment_date // 10000 AS anio, payment_date // 100 % 100 AS mes, currency_code, count(*) AS payments,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_sum
FROM ends JOIN history ON valid_from < m + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= m + INTERVAL 1 MONTH)
GROUP BY ALL
"""

# --- corrected facts -------------------------------------------------------------------


def corrected_fact(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Fact rows with the latest version of each payment in place of what was loaded.

    ``latest`` holds fact rows too, at most one per payment; payments that it lacks
    stay as they are, and it adds none. ``replaced`` holds the row before its
    correction, NULL where nothing changed.
    """
    values = [c for c in PAYMENTS_FACT_COLUMNS if c != "payment_id"]
    new = latest.select("payment_id", F.struct(*values).alias("_new"))
    rows = fact.select("payment_id", F.struct(*values).alias("_old")).join(new, "payment_id", "left")
    changed = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))
    return rows.select("payment_id", F.when(changed, F.col("_new")).otherwise(F.col("_old")).alias("_row"),
                       F.when(changed, F.col("_old")).alias("replaced")).select("payment_id", "_row.*", "replaced")


def payment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corrected payments fact to a fresh folder; returns the payments that
    changed, with the currency, date and amount they had before."""
    w = star.read_warehouse(spark, tables_dir)
    days = sized_for_join(materialize(star.time_dimension(w)))
    fact = w.fact_payments.select(*PAYMENTS_FACT_COLUMNS).unionByName(
        star.new_payments_fact_rows(w, dims={"tiempo_dim": days}))
    latest = payments_fact_rows(feed_history(w.stg_payments, PAYMENTS).where("valid_to IS NULL"), days)
    path = os.path.join(scratch_path(spark, "corrected"), "fact_payments")
    corrected_fact(fact, latest).write.parquet(path)
    old = [F.col(f"replaced.{c}").alias(f"old_{c}") for c in ("currency_code", "payment_date", "amount")]
    return spark.read.parquet(path).where("replaced IS NOT NULL").select(*PAYMENTS_FACT_COLUMNS, *old)


_CHANGED = " OR ".join(f"f.{c} IS DISTINCT FROM l.{c}" for c in PAYMENTS_FACT_COLUMNS)
PAYMENT_CORRECTIONS_SQL = HISTORY_ROWS_SQL + f""",
latest AS (
  SELECT h.payment_id, {codebook_sql("h.currency_code", CURRENCY_CODEBOOK)} AS currency_code,
         {codebook_sql("h.gateway_code", GATEWAY_CODEBOOK)} AS gateway_code,
         {codebook_sql("h.payment_method", METHOD_CODEBOOK)} AS payment_method, t.id_tiempo AS payment_date,
         h.token_customer, h.is_credit, h.is_debit, h.amount
  FROM history h LEFT JOIN dim_time t ON t.fecha = {day_sql("h.payment_date")} WHERE h.valid_to IS NULL)
SELECT l.*, f.currency_code AS old_currency_code, f.payment_date AS old_payment_date, f.amount AS old_amount
FROM fact_payments f JOIN latest l USING (payment_id) WHERE {_CHANGED}
"""
