"""Customers who seem to have been charged more than once for the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL


def repeated_charges_from(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Groups of two or more payments that agree in customer, day, currency, amount
    and flags, with the chargebacks of that customer, day, currency and amount.

    Takes dated fact rows (see ``star``). Both facts are grouped before they meet, so
    a customer who holds many payments is spread over days and amounts.
    """
    charge = ["token_customer", "fecha", "currency_code", "amount"]
    usable = payments.where("token_customer IS NOT NULL AND fecha IS NOT NULL AND currency_code IS NOT NULL "
                            "AND amount > 0 AND NOT isnan(amount)")
    groups = usable.groupBy(*charge, "is_credit", "is_debit").agg(
        F.min("payment_id").alias("first_payment_id"), F.count(F.lit(1)).alias("payments"),
        # A set of codebook ids, so it stays small.
        F.size(F.collect_set("gateway_code")).cast("long").alias("gateways")).where("payments > 1")
    reversed_ = chargebacks.withColumnRenamed("paid", "fecha").groupBy(*charge).agg(F.count(F.lit(1)).alias("_n"))
    return groups.join(reversed_, charge, "left").select(
        "first_payment_id", *charge, "is_credit", "is_debit", "payments", "gateways",
        F.coalesce("_n", F.lit(0)).alias("chargebacks"))


def repeated_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated charges among all payments of the star, and their chargebacks."""
    w = star.read_warehouse(spark, tables_dir)
    return repeated_charges_from(star.dated_payments(w), star.dated_chargebacks(w))


REPEATED_CHARGES_SQL = WAREHOUSE_ROWS_SQL + """
SELECT min(payment_id) AS first_payment_id, token_customer, fecha, currency_code, amount, is_credit, is_debit,
       count(*) AS payments, count(DISTINCT gateway_code) AS gateways,
       (SELECT count(*) FROM dated_chargebacks c WHERE c.token_customer = p.token_customer AND c.paid = p.fecha
          AND c.currency_code = p.currency_code AND c.amount = p.amount) AS chargebacks
FROM dated_payments p
WHERE token_customer IS NOT NULL AND fecha IS NOT NULL AND currency_code IS NOT NULL AND amount > 0 AND NOT isnan(amount)
GROUP BY token_customer, fecha, currency_code, amount, is_credit, is_debit HAVING count(*) > 1
"""
