"""Chargeback-to-payment matching reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import matching
from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from starforge.session import store

MATCH_COLUMNS = ["token_customer", "payment_date", "currency_code", "amount"]


def matching_inputs(w: star.Warehouse, payment_columns=(), chargeback_columns=()):
    """Accepted payments and chargebacks, validated once and stored, since
    matching reads each several times."""
    pay = store(star.accepted_payments(w).select("payment_id", *MATCH_COLUMNS, *payment_columns))
    cb = store(star.accepted_chargebacks(w).select("chargebacks_id", *MATCH_COLUMNS, *chargeback_columns))
    return pay, cb


def chargeback_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted chargeback with the accepted staged payment it most
    likely reverses, and whether the amounts match fully or partially."""
    pay, cb = matching_inputs(star.read_warehouse(spark, tables_dir))
    return matching.chargeback_match(pay, cb)


def chargeback_rate_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargeback and fraud rates per staged gateway, attributing chargebacks
    through their matched payments."""
    pay, cb = matching_inputs(star.read_warehouse(spark, tables_dir), ["gateway_code"], ["is_fraud"])
    matched = (matching.chargeback_match(pay, cb).where(F.col("payment_id").isNotNull())
               .join(cb.select("chargebacks_id", "is_fraud"), "chargebacks_id")
               .join(pay.select("payment_id", "gateway_code"), "payment_id")
               .groupBy("gateway_code")
               .agg(F.count(F.lit(1)).alias("chargebacks"),
                    F.sum(F.when(F.col("is_fraud") == "Y", 1).otherwise(0)).alias("fraud_chargebacks")))
    payments = pay.groupBy("gateway_code").agg(F.count(F.lit(1)).alias("payments"))
    return (payments.join(matched, payments["gateway_code"].eqNullSafe(matched["gateway_code"]), "left")
            .select(payments["gateway_code"], "payments",
                    F.coalesce("chargebacks", F.lit(0)).cast("long").alias("chargebacks"),
                    F.coalesce("fraud_chargebacks", F.lit(0)).cast("long").alias("fraud_chargebacks"))
            .withColumn("chargeback_rate", (F.col("chargebacks") / F.col("payments")).cast("double")))


def one_to_one_chargeback_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargebacks matched to payments in chargeback id order so that no
    payment is reversed twice."""
    pay, cb = matching_inputs(star.read_warehouse(spark, tables_dir))
    return matching.one_to_one(pay, cb)


_MATCHED_CTES = """,
cand AS (
  SELECT c.chargebacks_id, p.payment_id, coalesce(p.amount = c.amount, false) AS eq
  FROM cb_accepted c JOIN pay_accepted p
    ON p.token_customer = c.token_customer AND p.payment_date = c.payment_date
   AND (c.currency_code IS NULL OR p.currency_code = c.currency_code)
   AND (p.amount IS NULL OR c.amount IS NULL OR p.amount >= c.amount)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY chargebacks_id ORDER BY eq DESC, payment_id) AS rn FROM cand),
m AS (
  SELECT c.chargebacks_id, c.is_fraud, b.payment_id,
         CASE WHEN b.payment_id IS NULL THEN NULL WHEN b.eq THEN 'full' ELSE 'partial' END AS match_kind
  FROM cb_accepted c LEFT JOIN best b ON b.chargebacks_id = c.chargebacks_id AND b.rn = 1)
"""

CHARGEBACK_MATCH_SQL = WAREHOUSE_ROWS_SQL + _MATCHED_CTES + """
SELECT chargebacks_id, payment_id, match_kind FROM m
"""

CHARGEBACK_RATE_BY_GATEWAY_SQL = WAREHOUSE_ROWS_SQL + _MATCHED_CTES + """
SELECT p.gateway_code, count(*) AS payments,
       CAST(coalesce(sum(x.n), 0) AS BIGINT) AS chargebacks,
       CAST(coalesce(sum(x.f), 0) AS BIGINT) AS fraud_chargebacks,
       coalesce(sum(x.n), 0) / count(*) AS chargeback_rate
FROM pay_accepted p
LEFT JOIN (SELECT payment_id, count(*) AS n, sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) AS f
           FROM m WHERE payment_id IS NOT NULL GROUP BY 1) x ON x.payment_id = p.payment_id
GROUP BY 1
"""
