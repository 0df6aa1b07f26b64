"""How the chargebacks of a payment month build up as the month ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL

ORIGIN = ["anio", "mes", "currency_code"]


def development_triangle(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Running totals of chargebacks by age within each payment month and currency.

    Takes dated fact rows (see ``star``). A chargeback's age is the number of calendar
    months from its payment to its notification; those without a notification have
    none and are left out. Both facts are reduced to groups before they meet.
    """
    months = lambda c: 12 * F.year(c) + F.month(c)
    notified = chargebacks.where(F.col("notified").isNotNull()).groupBy(
        F.year("paid").cast("long").alias("anio"), F.month("paid").cast("long").alias("mes"), "currency_code",
        (months("notified") - months("paid")).cast("int").alias("age_months")).agg(
        F.count(F.lit(1)).alias("chargebacks"), F.sum("amount").alias("_amount"))
    to_date = Window.partitionBy(*ORIGIN).orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    paid = payments.groupBy(F.year("fecha").cast("long").alias("_anio"), F.month("fecha").cast("long").alias("_mes"),
                            F.col("currency_code").alias("_currency")).agg(F.count(F.lit(1)).alias("_payments"))
    same = (F.col("anio").eqNullSafe(F.col("_anio")) & F.col("mes").eqNullSafe(F.col("_mes"))
            & F.col("currency_code").eqNullSafe(F.col("_currency")))
    n = F.coalesce("_payments", F.lit(0))
    return notified.select(
        "*", F.sum("chargebacks").over(to_date).alias("chargebacks_to_date"),
        F.coalesce(F.sum("_amount").over(to_date), F.lit(0.0)).alias("amount_to_date")).join(paid, same, "left").select(
        *ORIGIN, "age_months", "chargebacks", "chargebacks_to_date", "amount_to_date", n.alias("payments"),
        F.when(n > 0, F.col("chargebacks_to_date") / n).alias("rate_to_date"))


def chargeback_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The development triangle of all chargebacks of the star."""
    w = star.read_warehouse(spark, tables_dir)
    return development_triangle(star.dated_payments(w), star.dated_chargebacks(w))


CHARGEBACK_DEVELOPMENT_SQL = WAREHOUSE_ROWS_SQL + """,
aged AS (
  SELECT CAST(year(paid) AS BIGINT) AS anio, CAST(month(paid) AS BIGINT) AS mes, currency_code,
         CAST(date_diff('month', paid, notified) AS INTEGER) AS age_months, amount
  FROM dated_chargebacks WHERE notified IS NOT NULL),
origins AS (
  SELECT CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes, currency_code, count(*) AS payments
  FROM dated_payments GROUP BY ALL),
ages AS (SELECT DISTINCT anio, mes, currency_code, age_months FROM aged),
totals AS (
  SELECT a.anio, a.mes, a.currency_code, a.age_months,
         count(*) FILTER (WHERE c.age_months = a.age_months) AS chargebacks, count(*) AS chargebacks_to_date,
         CAST(coalesce(sum(c.amount), 0) AS DOUBLE) AS amount_to_date
  FROM ages a JOIN aged c ON c.anio IS NOT DISTINCT FROM a.anio AND c.mes IS NOT DISTINCT FROM a.mes
       AND c.currency_code IS NOT DISTINCT FROM a.currency_code AND c.age_months <= a.age_months
  GROUP BY ALL)
SELECT t.anio, t.mes, t.currency_code, t.age_months, t.chargebacks, t.chargebacks_to_date, t.amount_to_date,
       coalesce(o.payments, 0) AS payments,
       CASE WHEN o.payments > 0 THEN t.chargebacks_to_date / o.payments END AS rate_to_date
FROM totals t LEFT JOIN origins o ON o.anio IS NOT DISTINCT FROM t.anio AND o.mes IS NOT DISTINCT FROM t.mes
     AND o.currency_code IS NOT DISTINCT FROM t.currency_code
"""
