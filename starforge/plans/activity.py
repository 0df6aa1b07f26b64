"""Monthly and daily activity reports over the payments star.

Each report aggregates each fact on its own first (Spark combines partial
aggregates map-side), and only then brings the small per-group results
together, so no fact row is ever joined to another fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.codes import CURRENCY_CODEBOOK, decode
from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL

CODEBOOK_KEYS = list(CURRENCY_CODEBOOK)


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def monthly_activity_from(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Payments and chargebacks per month of the payment date and currency.

    ``payments`` and ``chargebacks`` are dated fact rows (see ``star``).
    Only codebook currencies are kept; amounts are never converted.
    """
    p = (payments.where(F.col("currency_code").isin(CODEBOOK_KEYS))
         .groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "currency_code")
         .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("payment_amount"))
         .select("anio", "mes", "currency_code", "payments", F.lit(0).cast("long").alias("chargebacks"),
                 "payment_amount", F.lit(None).cast("double").alias("chargeback_amount")))
    c = (chargebacks.where(F.col("currency_code").isin(CODEBOOK_KEYS))
         .groupBy(F.year("paid").alias("anio"), F.month("paid").alias("mes"), "currency_code")
         .agg(F.count(F.lit(1)).alias("chargebacks"), F.sum("amount").alias("chargeback_amount"))
         .select("anio", "mes", "currency_code", F.lit(0).cast("long").alias("payments"),
                 "chargebacks", F.lit(None).cast("double").alias("payment_amount"),
                 "chargeback_amount"))
    return (p.unionByName(c).groupBy("anio", "mes", "currency_code")
            .agg(F.sum("payments").cast("long").alias("payments"),
                 F.sum("chargebacks").cast("long").alias("chargebacks"),
                 _sum0("payment_amount").alias("payment_amount"),
                 _sum0("chargeback_amount").alias("chargeback_amount"))
            .select(F.col("anio").cast("long"), F.col("mes").cast("long"),
                    decode("currency_code", CURRENCY_CODEBOOK).alias("currency_code"),
                    "payments", "chargebacks", "payment_amount", "chargeback_amount"))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments and chargebacks, and for how much, per month of the
    payment date and codebook currency (BRL, UYP, ARS)."""
    w = star.read_warehouse(spark, tables_dir)
    return monthly_activity_from(star.dated_payments(w), star.dated_chargebacks(w))


MONTHLY_ACTIVITY_SQL = WAREHOUSE_ROWS_SQL + """,
moves AS (
  SELECT fecha AS d, currency_code AS k, 1 AS is_payment, amount FROM dated_payments
  UNION ALL
  SELECT paid, currency_code, 0, amount FROM dated_chargebacks)
SELECT CAST(year(d) AS BIGINT) AS anio, CAST(month(d) AS BIGINT) AS mes,
       CASE k WHEN 1 THEN 'BRL' WHEN 2 THEN 'UYP' WHEN 3 THEN 'ARS' END AS currency_code,
       CAST(sum(is_payment) AS BIGINT) AS payments,
       CAST(sum(1 - is_payment) AS BIGINT) AS chargebacks,
       CAST(coalesce(sum(CASE WHEN is_payment = 1 THEN amount END), 0) AS DOUBLE) AS payment_amount,
       CAST(coalesce(sum(CASE WHEN is_payment = 0 THEN amount END), 0) AS DOUBLE) AS chargeback_amount
FROM moves WHERE k IN (1, 2, 3)
GROUP BY 1, 2, 3
"""


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def _flag(c: str, value: str = "Y") -> F.Column:
    """1 when the flag is exactly ``value`` (case matters), else 0."""
    return F.when(F.col(c) == value, 1).otherwise(0)


def chargeback_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargeback and fraud rates per payment month and codebook currency,
    relative to the number of payments of the group."""
    w = star.read_warehouse(spark, tables_dir)
    p = (star.dated_payments(w).where(F.col("currency_code").isin(CODEBOOK_KEYS))
         .groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "currency_code")
         .agg(F.count(F.lit(1)).alias("payments"))
         .select("*", F.lit(0).cast("long").alias("chargebacks"), F.lit(0).cast("long").alias("fraud")))
    c = (star.dated_chargebacks(w).where(F.col("currency_code").isin(CODEBOOK_KEYS))
         .groupBy(F.year("paid").alias("anio"), F.month("paid").alias("mes"), "currency_code")
         .agg(F.count(F.lit(1)).alias("chargebacks"), F.sum(_flag("is_fraud")).alias("fraud"))
         .select("anio", "mes", "currency_code", F.lit(0).cast("long").alias("payments"),
                 "chargebacks", "fraud"))
    g = (p.unionByName(c).groupBy("anio", "mes", "currency_code")
         .agg(F.sum("payments").cast("long").alias("payments"),
              F.sum("chargebacks").cast("long").alias("chargebacks"),
              F.sum("fraud").cast("long").alias("fraud_chargebacks")))
    return g.select(F.col("anio").cast("long"), F.col("mes").cast("long"),
                    decode("currency_code", CURRENCY_CODEBOOK).alias("currency_code"),
                    "payments", "chargebacks", "fraud_chargebacks",
                    _rate("chargebacks", "payments").alias("chargeback_rate"),
                    _rate("fraud_chargebacks", "payments").alias("fraud_rate"))


def fraud_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of chargebacks flagged as fraud per month of notification."""
    cb = star.dated_chargebacks(star.read_warehouse(spark, tables_dir))
    g = (cb.where(F.col("notified").isNotNull())
         .groupBy(F.year("notified").cast("long").alias("anio"),
                  F.month("notified").cast("long").alias("mes"))
         .agg(F.count(F.lit(1)).alias("chargebacks"), F.sum(_flag("is_fraud")).cast("long").alias("fraud")))
    return g.select("anio", "mes", "chargebacks", "fraud", _rate("fraud", "chargebacks").alias("fraud_share"))


def gateway_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment counts and amounts per currency, gateway and method key."""
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    return (p.groupBy("currency_code", "gateway_code", "payment_method")
            .agg(F.count(F.lit(1)).alias("payments"), _sum0("amount").alias("amount_sum"),
                 F.avg("amount").cast("double").alias("amount_avg"),
                 F.sum(_flag("is_credit")).cast("long").alias("credits"),
                 F.sum(_flag("is_debit")).cast("long").alias("debits")))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment totals per currency key: count, sum, min and max amount."""
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    return (p.groupBy("fecha", "currency_code")
            .agg(F.count(F.lit(1)).alias("payments"), _sum0("amount").alias("amount_sum"),
                 F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max")))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment counts at four levels in one result: year, month and currency
    key (0); year and month (1); year (2); grand total (3).

    The rollup runs on the month-level aggregate, so its row expansion
    touches one row per group rather than one per payment.
    """
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    base = (p.groupBy(F.year("fecha").cast("long").alias("anio"),
                      F.month("fecha").cast("long").alias("mes"), "currency_code")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_flag("is_credit")).alias("c"),
                 F.sum(_flag("is_debit")).alias("d")))
    level = (F.grouping("anio") + F.grouping("mes") + F.grouping("currency_code")).cast("int")
    return (base.rollup("anio", "mes", "currency_code")
            .agg(level.alias("level"), F.sum("n").cast("long").alias("payments"),
                 F.sum("c").cast("long").alias("credits"), F.sum("d").cast("long").alias("debits"))
            .select("level", "anio", "mes", "currency_code", "payments", "credits", "debits"))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per currency key and power-of-ten amount band."""
    from starforge.functions.bands import power_of_ten_band

    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    return (p.where(F.col("amount").isNotNull())
            .groupBy("currency_code", power_of_ten_band("amount").alias("band"))
            .agg(F.count(F.lit(1)).alias("payments")))


def fraud_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of chargebacks per power-of-ten amount band."""
    from starforge.functions.bands import power_of_ten_band

    cb = star.dated_chargebacks(star.read_warehouse(spark, tables_dir))
    g = (cb.groupBy(power_of_ten_band("amount", null_label="unknown").alias("band"))
         .agg(F.count(F.lit(1)).alias("chargebacks"), F.sum(_flag("is_fraud")).cast("long").alias("fraud")))
    return g.select("band", "chargebacks", "fraud", _rate("fraud", "chargebacks").alias("fraud_share"))


def notification_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from payment to notification, summarised per notification month."""
    cb = star.dated_chargebacks(star.read_warehouse(spark, tables_dir))
    lag = F.datediff("notified", "paid").cast("long")
    rows = cb.where(F.col("paid").isNotNull() & F.col("notified").isNotNull()).withColumn("lag", lag)
    return (rows.groupBy(F.year("notified").cast("long").alias("anio"),
                         F.month("notified").cast("long").alias("mes"))
            .agg(F.count(F.lit(1)).alias("chargebacks"), F.min("lag").alias("lag_min"),
                 F.max("lag").alias("lag_max"), F.avg("lag").cast("double").alias("lag_avg"),
                 F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("negative_lags")))


def debit_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly histogram of days from notification to debit, debited rows only."""
    from starforge.functions.dates import SENTINEL_DATE

    cb = star.dated_chargebacks(star.read_warehouse(spark, tables_dir))
    rows = cb.where(F.col("notified").isNotNull() & F.col("debited").isNotNull()
                    & (F.col("debited") != F.lit(SENTINEL_DATE)))
    lag = F.datediff("debited", "notified")
    return (rows.groupBy((F.floor(lag / 7) * 7).cast("long").alias("lag_from"))
            .agg(F.count(F.lit(1)).alias("rows")))


def pending_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargebacks not yet debited, by currency key and notification month."""
    from starforge.functions.dates import SENTINEL_DATE

    cb = star.dated_chargebacks(star.read_warehouse(spark, tables_dir))
    return (cb.where(F.col("debited") == F.lit(SENTINEL_DATE))
            .groupBy("currency_code", F.year("notified").cast("long").alias("anio"),
                     F.month("notified").cast("long").alias("mes"))
            .agg(F.count(F.lit(1)).alias("rows"), _sum0("amount").alias("amount_sum")))


def _band_sql(c: str) -> str:
    k = f"floor(log10({c}))"
    kk = f"(CASE WHEN pow(10.0, {k}) > {c} THEN {k} - 1 WHEN pow(10.0, {k} + 1) <= {c} THEN {k} + 1 ELSE {k} END)"
    return (f"CASE WHEN {c} < 0 THEN 'negative' WHEN {c} = 0 THEN 'zero' "
            f"WHEN {c} > 0 THEN 'E' || CAST(CAST({kk} AS BIGINT) AS VARCHAR) END")


CHARGEBACK_RATE_MONTHLY_SQL = WAREHOUSE_ROWS_SQL + """,
moves AS (
  SELECT fecha AS d, currency_code AS k, 1 AS p, 0 AS c, 0 AS fr FROM dated_payments
  UNION ALL
  SELECT paid, currency_code, 0, 1, CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END FROM dated_chargebacks),
g AS (
  SELECT CAST(year(d) AS BIGINT) AS anio, CAST(month(d) AS BIGINT) AS mes, k,
         CAST(sum(p) AS BIGINT) AS payments, CAST(sum(c) AS BIGINT) AS chargebacks,
         CAST(sum(fr) AS BIGINT) AS fraud_chargebacks
  FROM moves WHERE k IN (1, 2, 3) GROUP BY 1, 2, 3)
SELECT anio, mes, CASE k WHEN 1 THEN 'BRL' WHEN 2 THEN 'UYP' WHEN 3 THEN 'ARS' END AS currency_code,
       payments, chargebacks, fraud_chargebacks,
       CASE WHEN payments > 0 THEN chargebacks / payments END AS chargeback_rate,
       CASE WHEN payments > 0 THEN fraud_chargebacks / payments END AS fraud_rate
FROM g
"""

FRAUD_RATE_MONTHLY_SQL = WAREHOUSE_ROWS_SQL + """
SELECT CAST(year(notified) AS BIGINT) AS anio, CAST(month(notified) AS BIGINT) AS mes,
       count(*) AS chargebacks, CAST(sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) / count(*) AS fraud_share
FROM dated_chargebacks WHERE notification_date IS NOT NULL GROUP BY 1, 2
"""

GATEWAY_METHOD_MIX_SQL = WAREHOUSE_ROWS_SQL + """
SELECT currency_code, gateway_code, payment_method, count(*) AS payments,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_sum, avg(amount) AS amount_avg,
       CAST(sum(CASE WHEN is_credit = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS credits,
       CAST(sum(CASE WHEN is_debit = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS debits
FROM fact_payments GROUP BY 1, 2, 3
"""

DAILY_TOTALS_SQL = WAREHOUSE_ROWS_SQL + """
SELECT fecha, currency_code, count(*) AS payments,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_sum, min(amount) AS amount_min,
       max(amount) AS amount_max
FROM dated_payments GROUP BY 1, 2
"""

MONTHLY_ROLLUP_SQL = WAREHOUSE_ROWS_SQL + """,
r AS (SELECT CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes, currency_code,
             CASE WHEN is_credit = 'Y' THEN 1 ELSE 0 END AS c, CASE WHEN is_debit = 'Y' THEN 1 ELSE 0 END AS d
      FROM dated_payments)
SELECT 0 AS level, anio, mes, currency_code, count(*) AS payments, CAST(sum(c) AS BIGINT) AS credits,
       CAST(sum(d) AS BIGINT) AS debits FROM r GROUP BY anio, mes, currency_code
UNION ALL
SELECT 1, anio, mes, NULL, count(*), CAST(sum(c) AS BIGINT), CAST(sum(d) AS BIGINT) FROM r GROUP BY anio, mes
UNION ALL
SELECT 2, anio, NULL, NULL, count(*), CAST(sum(c) AS BIGINT), CAST(sum(d) AS BIGINT) FROM r GROUP BY anio
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*), CAST(sum(c) AS BIGINT), CAST(sum(d) AS BIGINT) FROM r
"""

AMOUNT_HISTOGRAM_SQL = WAREHOUSE_ROWS_SQL + f"""
SELECT currency_code, {_band_sql("amount")} AS band, count(*) AS payments
FROM fact_payments WHERE amount IS NOT NULL GROUP BY 1, 2
"""

FRAUD_BY_AMOUNT_BAND_SQL = WAREHOUSE_ROWS_SQL + f"""
SELECT coalesce({_band_sql("amount")}, 'unknown') AS band, count(*) AS chargebacks,
       CAST(sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) / count(*) AS fraud_share
FROM fact_chargebacks GROUP BY 1
"""

NOTIFICATION_LAG_STATS_SQL = WAREHOUSE_ROWS_SQL + """
SELECT CAST(year(notified) AS BIGINT) AS anio, CAST(month(notified) AS BIGINT) AS mes,
       count(*) AS chargebacks, CAST(min(notified - paid) AS BIGINT) AS lag_min,
       CAST(max(notified - paid) AS BIGINT) AS lag_max, avg(notified - paid) AS lag_avg,
       CAST(sum(CASE WHEN notified - paid < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_lags
FROM dated_chargebacks WHERE payment_date IS NOT NULL AND notification_date IS NOT NULL GROUP BY 1, 2
"""

DEBIT_LAG_HISTOGRAM_SQL = WAREHOUSE_ROWS_SQL + """
SELECT CAST(7 * floor((debited - notified) / 7.0) AS BIGINT) AS lag_from, count(*) AS rows
FROM dated_chargebacks
WHERE notification_date IS NOT NULL AND debit_date IS NOT NULL AND debited <> DATE '1900-01-01'
GROUP BY 1
"""

PENDING_DEBITS_SQL = WAREHOUSE_ROWS_SQL + """
SELECT currency_code, CAST(year(notified) AS BIGINT) AS anio, CAST(month(notified) AS BIGINT) AS mes,
       count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_sum
FROM dated_chargebacks WHERE debited = DATE '1900-01-01' GROUP BY 1, 2, 3
"""
