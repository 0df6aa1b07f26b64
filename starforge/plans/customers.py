"""Customer reports over the payments star.

One customer token can hold a large share of all payments. Every report here
aggregates per token (and day or month) first, with map-side partial
aggregation, so later windows and joins see one row per token and period,
never a token's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans import star
from starforge.plans.activity import CODEBOOK_KEYS, _flag, _sum0
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer token: payments, first and last payment date, chargebacks
    and fraud chargebacks. Tokens compare exactly."""
    w = star.read_warehouse(spark, tables_dir)
    p = (star.dated_payments(w).where(F.col("token_customer").isNotNull())
         .groupBy("token_customer")
         .agg(F.count(F.lit(1)).alias("payments"), F.min("fecha").alias("first_payment"),
              F.max("fecha").alias("last_payment")))
    c = (star.dated_chargebacks(w).where(F.col("token_customer").isNotNull())
         .groupBy("token_customer")
         .agg(F.count(F.lit(1)).alias("chargebacks"),
              F.sum(_flag("is_fraud")).cast("long").alias("fraud_chargebacks")))
    return (p.join(c, "token_customer", "full")
            .select("token_customer", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    "first_payment", "last_payment",
                    F.coalesce("chargebacks", F.lit(0)).cast("long").alias("chargebacks"),
                    F.coalesce("fraud_chargebacks", F.lit(0)).cast("long").alias("fraud_chargebacks")))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k tokens with the largest payment amount per codebook currency.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only each
    partition's top k per currency before the shuffle (window group limit).
    """
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    per_token = (p.where(F.col("token_customer").isNotNull() & F.col("currency_code").isin(CODEBOOK_KEYS))
                 .groupBy("currency_code", "token_customer")
                 .agg(_sum0("amount").alias("amount_sum"), F.count(F.lit(1)).alias("payments")))
    order = Window.partitionBy("currency_code").orderBy(F.desc("amount_sum"), F.asc("token_customer"))
    return (per_token.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("currency_code", F.col("rank").cast("int"), "token_customer", "amount_sum", "payments"))


def customer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token and currency key, daily totals with running totals over time."""
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    daily = (p.where(F.col("token_customer").isNotNull())
             .groupBy("token_customer", "currency_code", "fecha")
             .agg(F.count(F.lit(1)).alias("day_payments"), _sum0("amount").alias("day_amount")))
    upto = (Window.partitionBy("token_customer", "currency_code").orderBy(F.asc_nulls_first("fecha"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("token_customer", "currency_code", "fecha", "day_payments", "day_amount",
                        F.sum("day_payments").over(upto).cast("long").alias("running_payments"),
                        F.sum("day_amount").over(upto).cast("double").alias("running_amount"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per first-payment month (cohort) still paying n months later."""
    from starforge.functions.dates import SENTINEL_DATE

    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    months = (p.where(F.col("token_customer").isNotNull() & (F.col("fecha") > F.lit(SENTINEL_DATE)))
              .select("token_customer", (F.year("fecha") * 12 + F.month("fecha") - 1).alias("m"))
              .distinct())
    cohort = months.groupBy("token_customer").agg(F.min("m").alias("c"))
    joined = months.join(cohort, "token_customer")
    return (joined.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(F.floor(F.col("c") / 12).cast("long").alias("cohort_year"),
                    (F.col("c") % 12 + 1).cast("long").alias("cohort_month"), "month_offset",
                    "customers"))


def customer_concentration_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and codebook currency: customers, payments, the largest
    single-token payment count and its share."""
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    per_token = (p.where(F.col("token_customer").isNotNull() & F.col("currency_code").isin(CODEBOOK_KEYS))
                 .groupBy(F.year("fecha").cast("long").alias("anio"),
                          F.month("fecha").cast("long").alias("mes"), "currency_code", "token_customer")
                 .agg(F.count(F.lit(1)).alias("n")))
    g = (per_token.groupBy("anio", "mes", "currency_code")
         .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").cast("long").alias("payments"),
              F.max("n").alias("top_payments")))
    return g.select("anio", "mes", "currency_code", "customers", "payments", "top_payments",
                    (F.col("top_payments") / F.col("payments")).cast("double").alias("top_share"))


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct paying tokens per month and currency key.

    DataSketches HLL sketches (``hll_sketch_agg``) with 2^14 buckets: about
    0.8% relative standard error on large groups, while small groups stay in
    the sketch's exact list and set modes. Sketches merge map-side, so only
    one small sketch per group and task is shuffled.
    """
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    return (p.where(F.col("token_customer").isNotNull())
            .groupBy(F.year("fecha").cast("long").alias("anio"),
                     F.month("fecha").cast("long").alias("mes"), "currency_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("token_customer", lg_config_k))
                 .cast("long").alias("customers")))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per codebook
    currency; rank error at most 1/accuracy."""
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (p.where(F.col("currency_code").isin(CODEBOOK_KEYS) & F.col("amount").isNotNull())
            .groupBy("currency_code").agg(q.alias("q"))
            .select("currency_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens holding more than ``share`` of all payments with a token.

    Counting per token is one partially aggregated group-by, so the counts are
    exact at no more cost than a sketch would need to find candidates; the
    total is a scalar subquery inside the same plan.
    """
    p = star.dated_payments(star.read_warehouse(spark, tables_dir)).where(
        F.col("token_customer").isNotNull())
    per_token = p.groupBy("token_customer").agg(F.count(F.lit(1)).alias("payments"))
    total = p.select(F.count(F.lit(1))).scalar()
    return per_token.where(F.col("payments") > total * F.lit(share)).select("token_customer", "payments")


CUSTOMER_SUMMARY_SQL = WAREHOUSE_ROWS_SQL + """,
p AS (SELECT token_customer, count(*) AS payments, min(fecha) AS first_payment, max(fecha) AS last_payment
      FROM dated_payments WHERE token_customer IS NOT NULL GROUP BY 1),
c AS (SELECT token_customer, count(*) AS chargebacks,
             CAST(sum(CASE WHEN is_fraud = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS fraud_chargebacks
      FROM dated_chargebacks WHERE token_customer IS NOT NULL GROUP BY 1)
SELECT coalesce(p.token_customer, c.token_customer) AS token_customer, coalesce(payments, 0) AS payments,
       first_payment, last_payment, coalesce(chargebacks, 0) AS chargebacks,
       coalesce(fraud_chargebacks, 0) AS fraud_chargebacks
FROM p FULL OUTER JOIN c ON p.token_customer = c.token_customer
"""

TOP_CUSTOMERS_SQL = WAREHOUSE_ROWS_SQL + """,
t AS (SELECT currency_code, token_customer, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_sum,
             count(*) AS payments
      FROM fact_payments WHERE token_customer IS NOT NULL AND currency_code IN (1, 2, 3) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY currency_code
                                        ORDER BY amount_sum DESC, token_customer ASC) AS INTEGER) AS rank
      FROM t)
SELECT currency_code, rank, token_customer, amount_sum, payments FROM r WHERE rank <= 10
"""

CUSTOMER_RUNNING_TOTALS_SQL = WAREHOUSE_ROWS_SQL + """,
d AS (SELECT token_customer, currency_code, fecha, count(*) AS day_payments,
             CAST(coalesce(sum(amount), 0) AS DOUBLE) AS day_amount
      FROM dated_payments WHERE token_customer IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(sum(day_payments) OVER w AS BIGINT) AS running_payments,
       CAST(sum(day_amount) OVER w AS DOUBLE) AS running_amount
FROM d
WINDOW w AS (PARTITION BY token_customer, currency_code ORDER BY fecha NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_COHORTS_SQL = WAREHOUSE_ROWS_SQL + """,
m AS (SELECT DISTINCT token_customer, year(fecha) * 12 + month(fecha) - 1 AS m
      FROM dated_payments WHERE token_customer IS NOT NULL AND fecha > DATE '1900-01-01'),
c AS (SELECT token_customer, min(m) AS c FROM m GROUP BY 1)
SELECT CAST(c.c // 12 AS BIGINT) AS cohort_year, CAST(c.c % 12 + 1 AS BIGINT) AS cohort_month,
       CAST(m.m - c.c AS INTEGER) AS month_offset, count(*) AS customers
FROM m JOIN c USING (token_customer) GROUP BY 1, 2, 3
"""

CUSTOMER_CONCENTRATION_MONTHLY_SQL = WAREHOUSE_ROWS_SQL + """,
t AS (SELECT CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes, currency_code,
             token_customer, count(*) AS n
      FROM dated_payments WHERE token_customer IS NOT NULL AND currency_code IN (1, 2, 3) GROUP BY 1, 2, 3, 4)
SELECT anio, mes, currency_code, count(*) AS customers, CAST(sum(n) AS BIGINT) AS payments,
       max(n) AS top_payments, max(n) / sum(n) AS top_share
FROM t GROUP BY 1, 2, 3
"""
