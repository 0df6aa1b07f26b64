"""Data-quality reports over the staged feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.codes import CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK
from starforge.functions.dates import compact_date
from starforge.operators import quality
from starforge.operators.prefilter import mark_keys, repeated_keys
from starforge.plans import star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL, codebook_sql, day_sql
from starforge.sources.feeds import CHARGEBACKS, PAYMENTS
from starforge.sources.tables import read_table


def _staged(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, PAYMENTS.staging_table),
            read_table(spark, tables_dir, CHARGEBACKS.staging_table))


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows breaking a required-value rule, one row per row and column."""
    pay, cb = _staged(spark, tables_dir)
    return quality.not_null_violations(pay, PAYMENTS).unionByName(
        quality.not_null_violations(cb, CHARGEBACKS))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values longer than their declared length, one row per row and column."""
    pay, cb = _staged(spark, tables_dir)
    return quality.length_violations(pay, PAYMENTS).unionByName(
        quality.length_violations(cb, CHARGEBACKS))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids on more than one staged row: copies, versions and files."""
    pay, cb = _staged(spark, tables_dir)
    return quality.duplicate_keys(pay, PAYMENTS).unionByName(quality.duplicate_keys(cb, CHARGEBACKS))


def orphan_key_check(spark: SparkSession, tables_dir: str, existing_prefix: str = "prior_") -> DataFrame:
    """Non-NULL keys of the payments fact missing from their dimension."""
    def t(name):
        return read_table(spark, tables_dir, f"{existing_prefix}{name}")
    return quality.orphan_keys(t("fact_payments"), {
        "payment_date": (t("tiempo_dim"), "id_tiempo"),
        "currency_code": (t("divisa_dim"), "id_currency"),
        "gateway_code": (t("gateway_dim"), "id_gateway"),
        "payment_method": (t("metodopago_dim"), "id_paymentmethod"),
    })


def chargeback_orphan_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL keys of the loaded chargebacks fact missing from their
    dimension: its three time keys against the extended time dimension, its
    currency key against the currency dimension. No rows means the load kept
    the chargebacks fact consistent."""
    from starforge.session import materialize

    w = star.read_warehouse(spark, tables_dir)
    dim_time = materialize(star.time_dimension(w))
    fact = star.new_chargebacks_fact_rows(w, {"tiempo_dim": dim_time})
    if w.fact_chargebacks is not None:
        fact = w.fact_chargebacks.select(*fact.columns).unionByName(fact)
    return quality.orphan_keys(fact, {
        "payment_date": (dim_time, "id_tiempo"),
        "notification_date": (dim_time, "id_tiempo"),
        "debit_date": (dim_time, "id_tiempo"),
        "currency_code": (w.divisa_dim, "id_currency"),
    })


def invalid_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged date values that name no calendar day, with row counts."""
    pay, cb = _staged(spark, tables_dir)
    return (quality.invalid_dates(pay, PAYMENTS).unionByName(quality.invalid_dates(cb, CHARGEBACKS))
            .select("table_name", "column_name", F.col("value").cast("long"), "rows"))


def date_values_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged date value with the calendar day it names."""
    pay, cb = _staged(spark, tables_dir)
    return quality.parsed_dates(pay, PAYMENTS).unionByName(quality.parsed_dates(cb, CHARGEBACKS))


def unmapped_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged codes that the fixed codebooks do not map, with row counts."""
    pay, cb = _staged(spark, tables_dir)
    return quality.unmapped_codes(pay, PAYMENTS.staging_table, {
        "currency_code": CURRENCY_CODEBOOK, "gateway_code": GATEWAY_CODEBOOK,
        "payment_method": METHOD_CODEBOOK,
    }).unionByName(quality.unmapped_codes(cb, CHARGEBACKS.staging_table,
                                          {"currency_code": CURRENCY_CODEBOOK}))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from payment date to the UTC day its file landed, bucketed, per
    arrival month."""
    pay = read_table(spark, tables_dir, PAYMENTS.staging_table)
    arrived = F.to_date(F.to_utc_timestamp("file_modified", F.current_timezone()))
    lateness = F.datediff(arrived, compact_date("payment_date"))
    bucket = (F.when(lateness < 0, "early").when(lateness <= 1, "0-1").when(lateness <= 7, "2-7")
              .when(lateness <= 30, "8-30").when(lateness <= 90, "31-90").otherwise("91+"))
    return (pay.where(compact_date("payment_date").isNotNull())
            .groupBy(F.year(arrived).cast("int").alias("arrival_year"),
                     F.month(arrived).cast("int").alias("arrival_month"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged payments file: rows, and rows whose payment id arrived in an
    earlier file with the same content or only with other content.

    A file's position is (file_modified, source_file). The earliest position
    of each id, and of each (id, content) pair, are aggregates; rows are joined
    back to these one-row-per-key tables, so a heavily repeated id is never
    gathered into one window partition. Ids that occur once take no part.
    """
    pay = read_table(spark, tables_dir, PAYMENTS.staging_table)
    key = PAYMENTS.id_column
    version = [c for c in PAYMENTS.names if c != key]
    a = F.col("amount")
    rows = pay.withColumn("amount", F.when(~F.isnan(a), a))
    files = rows.groupBy("source_file").agg(F.min("file_modified").alias("_fm"))
    shared = mark_keys(rows, F.col(key), repeated_keys(rows.select(key)), "_shared").where("_shared")
    keyed = (shared.join(files, "source_file").withColumn("_pos", F.struct("_fm", "source_file"))
             .withColumn("_v", F.struct(*version)))
    first_of_id = keyed.groupBy(key).agg(F.min("_pos").alias("_id_first"))
    first_of_version = keyed.groupBy(key, "_v").agg(F.min("_pos").alias("_v_first"))
    judged = (keyed.join(first_of_id, key).join(first_of_version, [key, "_v"])
              .select("source_file",
                      (F.col("_v_first") < F.col("_pos")).alias("_same"),
                      (F.col("_id_first") < F.col("_pos")).alias("_resent")))
    per_file = (judged.groupBy("source_file")
                .agg(F.sum(F.col("_same").cast("long")).alias("resent_same"),
                     F.sum((F.col("_resent") & ~F.col("_same")).cast("long")).alias("resent_changed")))
    totals = pay.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return (totals.join(per_file, "source_file", "left")
            .select("source_file", "rows",
                    F.coalesce("resent_same", F.lit(0)).cast("long").alias("resent_same"),
                    F.coalesce("resent_changed", F.lit(0)).cast("long").alias("resent_changed")))


def reject_summary_from(payments_status: DataFrame, chargebacks_status: DataFrame) -> DataFrame:
    """Staged rows per table, file and status."""
    both = (payments_status.select(F.lit(PAYMENTS.staging_table).alias("table_name"), "source_file", "status")
            .unionByName(chargebacks_status.select(F.lit(CHARGEBACKS.staging_table).alias("table_name"),
                                                   "source_file", "status")))
    return both.groupBy("table_name", "source_file", "status").agg(F.count(F.lit(1)).alias("rows"))


def _dates_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value FROM {table} WHERE {c} IS NOT NULL"
        for c in columns)


_ALL_DATES_SQL = (_dates_sql("stg_payments", ["payment_date"]) + " UNION ALL "
                  + _dates_sql("stg_chargebacks", ["payment_date", "notification_date", "debit_date"]))

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'stg_payments' AS table_name, payment_id AS record_id, source_file, 'payment_id' AS column_name
FROM stg_payments WHERE payment_id IS NULL
UNION ALL SELECT 'stg_payments', payment_id, source_file, 'is_credit' FROM stg_payments WHERE is_credit IS NULL
UNION ALL SELECT 'stg_payments', payment_id, source_file, 'is_debit' FROM stg_payments WHERE is_debit IS NULL
UNION ALL SELECT 'stg_chargebacks', chargebacks_id, source_file, 'chargebacks_id' FROM stg_chargebacks
          WHERE chargebacks_id IS NULL
UNION ALL SELECT 'stg_chargebacks', chargebacks_id, source_file, 'is_fraud' FROM stg_chargebacks
          WHERE is_fraud IS NULL
"""

LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS record_id, source_file, '{c}' AS column_name, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, i, spec in (("stg_payments", "payment_id", PAYMENTS), ("stg_chargebacks", "chargebacks_id", CHARGEBACKS))
    for c, n in spec.lengths.items())

DUPLICATE_KEY_REPORT_SQL = WAREHOUSE_ROWS_SQL + """
SELECT 'stg_payments' AS table_name, payment_id AS record_id, count(*) AS copies,
       count(DISTINCT (currency_code, gateway_code, payment_method, payment_date, token_customer,
                       is_credit, is_debit, amount)) AS versions,
       count(DISTINCT source_file) AS files
FROM pay_rows WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_chargebacks', chargebacks_id, count(*),
       count(DISTINCT (payment_date, notification_date, debit_date, currency_code, token_customer,
                       amount, is_fraud)),
       count(DISTINCT source_file)
FROM cb_rows WHERE chargebacks_id IS NOT NULL GROUP BY chargebacks_id HAVING count(*) >= 2
"""

ORPHAN_KEY_CHECK_SQL = """
WITH k AS (
  SELECT 'payment_date' AS column_name, payment_date AS key_value FROM prior_fact_payments
  WHERE payment_date IS NOT NULL AND payment_date NOT IN (SELECT id_tiempo FROM prior_tiempo_dim)
  UNION ALL SELECT 'currency_code', currency_code FROM prior_fact_payments
  WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT id_currency FROM prior_divisa_dim)
  UNION ALL SELECT 'gateway_code', gateway_code FROM prior_fact_payments
  WHERE gateway_code IS NOT NULL AND gateway_code NOT IN (SELECT id_gateway FROM prior_gateway_dim)
  UNION ALL SELECT 'payment_method', payment_method FROM prior_fact_payments
  WHERE payment_method IS NOT NULL AND payment_method NOT IN (SELECT id_paymentmethod FROM prior_metodopago_dim))
SELECT column_name, key_value, count(*) AS rows FROM k GROUP BY 1, 2
"""

CHARGEBACK_ORPHAN_KEY_CHECK_SQL = WAREHOUSE_ROWS_SQL + """,
k AS (
  SELECT 'payment_date' AS column_name, payment_date AS key_value FROM fact_chargebacks
  WHERE payment_date IS NOT NULL AND payment_date NOT IN (SELECT id_tiempo FROM dim_time)
  UNION ALL SELECT 'notification_date', notification_date FROM fact_chargebacks
  WHERE notification_date IS NOT NULL AND notification_date NOT IN (SELECT id_tiempo FROM dim_time)
  UNION ALL SELECT 'debit_date', debit_date FROM fact_chargebacks
  WHERE debit_date IS NOT NULL AND debit_date NOT IN (SELECT id_tiempo FROM dim_time)
  UNION ALL SELECT 'currency_code', currency_code FROM fact_chargebacks
  WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT id_currency FROM prior_divisa_dim))
SELECT column_name, key_value, count(*) AS rows FROM k GROUP BY 1, 2
"""

INVALID_DATES_REPORT_SQL = f"""
SELECT table_name, column_name, value, count(*) AS rows FROM ({_ALL_DATES_SQL}) v
WHERE {day_sql("value")} IS NULL AND NOT (column_name = 'debit_date' AND value = 0)
GROUP BY 1, 2, 3
"""

DATE_VALUES_PARSED_SQL = f"""
SELECT DISTINCT table_name, column_name, value,
       CASE WHEN column_name = 'debit_date' AND value = 0 THEN DATE '1900-01-01' ELSE {day_sql("value")} END AS fecha
FROM ({_ALL_DATES_SQL}) v
"""

UNMAPPED_CODES_REPORT_SQL = f"""
SELECT table_name, column_name, value, count(*) AS rows FROM (
  SELECT 'stg_payments' AS table_name, 'currency_code' AS column_name, currency_code AS value,
         {codebook_sql("currency_code", CURRENCY_CODEBOOK)} AS k FROM stg_payments
  UNION ALL SELECT 'stg_payments', 'gateway_code', gateway_code, {codebook_sql("gateway_code", GATEWAY_CODEBOOK)}
  FROM stg_payments
  UNION ALL SELECT 'stg_payments', 'payment_method', payment_method,
         {codebook_sql("payment_method", METHOD_CODEBOOK)} FROM stg_payments
  UNION ALL SELECT 'stg_chargebacks', 'currency_code', currency_code,
         {codebook_sql("currency_code", CURRENCY_CODEBOOK)} FROM stg_chargebacks) v
WHERE value IS NOT NULL AND k IS NULL GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(file_modified AS DATE) AS arrived,
         CAST(file_modified AS DATE) - {day_sql("payment_date")} AS lateness
  FROM stg_payments WHERE {day_sql("payment_date")} IS NOT NULL)
SELECT CAST(year(arrived) AS INTEGER) AS arrival_year, CAST(month(arrived) AS INTEGER) AS arrival_month,
       CASE WHEN lateness < 0 THEN 'early' WHEN lateness <= 1 THEN '0-1' WHEN lateness <= 7 THEN '2-7'
            WHEN lateness <= 30 THEN '8-30' WHEN lateness <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*) AS rows
FROM r GROUP BY 1, 2, 3
"""

REDELIVERY_REPORT_SQL = WAREHOUSE_ROWS_SQL + """,
f AS (SELECT source_file, min(file_modified) AS fm FROM pay_rows GROUP BY 1),
r AS (SELECT p.*, f.fm FROM pay_rows p JOIN f USING (source_file)),
j AS (
  SELECT r.source_file,
    EXISTS (SELECT 1 FROM r e WHERE e.payment_id = r.payment_id
            AND (e.fm < r.fm OR (e.fm = r.fm AND e.source_file < r.source_file))
            AND e.currency_code IS NOT DISTINCT FROM r.currency_code
            AND e.gateway_code IS NOT DISTINCT FROM r.gateway_code
            AND e.payment_method IS NOT DISTINCT FROM r.payment_method
            AND e.payment_date IS NOT DISTINCT FROM r.payment_date
            AND e.token_customer IS NOT DISTINCT FROM r.token_customer
            AND e.is_credit IS NOT DISTINCT FROM r.is_credit
            AND e.is_debit IS NOT DISTINCT FROM r.is_debit
            AND e.amount IS NOT DISTINCT FROM r.amount) AS same,
    EXISTS (SELECT 1 FROM r e WHERE e.payment_id = r.payment_id
            AND (e.fm < r.fm OR (e.fm = r.fm AND e.source_file < r.source_file))) AS resent
  FROM r)
SELECT source_file, count(*) AS rows,
       CAST(sum(CASE WHEN same THEN 1 ELSE 0 END) AS BIGINT) AS resent_same,
       CAST(sum(CASE WHEN resent AND NOT same THEN 1 ELSE 0 END) AS BIGINT) AS resent_changed
FROM j GROUP BY 1
"""
