"""Reference SQL (DuckDB dialect) for the validated feeds, dimensions and facts.

These statements restate the load rules as plain SQL over the staged and
existing tables, registered as views under their names. Tests run them in
DuckDB and compare with the Spark jobs, so each rule is written twice in two
unrelated ways: window functions here, aggregates and joins in the jobs.

``WAREHOUSE_ROWS_SQL`` is a ``WITH`` clause that the per-query statements
extend; it defines the row sets below.

* ``pay_status`` / ``cb_status``  one row per staged row with its status
* ``pay_accepted`` / ``cb_accepted``  the accepted row of each id
* ``dim_time``, ``dim_currency``, ``dim_gateway``, ``dim_method``
* ``fact_payments``, ``fact_payments_lookup``, ``fact_chargebacks``
* ``dated_payments``, ``dated_chargebacks``  fact rows with keys read as dates
"""

from __future__ import annotations

from starforge.functions.codes import CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK


def day_sql(expr: str) -> str:
    """A ``yyyyMMdd`` integer as a DATE, NULL when it names no calendar day."""
    return (f"(CASE WHEN ({expr}) BETWEEN 10101 AND 99991231 THEN "
            f"CAST(try_strptime(lpad(CAST({expr} AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END)")


def codebook_sql(expr: str, codebook: dict[int, str]) -> str:
    """The codebook id of a code, NULL when unlisted."""
    whens = " ".join(f"WHEN {expr} = '{code}' THEN {key}" for key, code in codebook.items())
    return f"CAST(CASE {whens} END AS BIGINT)"


def too_long_sql(lengths: dict[str, int]) -> str:
    return " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in lengths.items())


_PAY_VERSION = ("currency_code", "gateway_code", "payment_method", "payment_date",
                "token_customer", "is_credit", "is_debit", "amount")
_CB_VERSION = ("payment_date", "notification_date", "debit_date", "currency_code",
               "token_customer", "amount", "is_fraud")


def _order(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


WAREHOUSE_ROWS_SQL = f"""
WITH
pay_rows AS (
  SELECT payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
         is_credit, is_debit, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         source_file, file_modified
  FROM stg_payments),
pay_checked AS (
  SELECT *, CASE
    WHEN payment_id IS NULL THEN 'missing_id'
    WHEN is_credit IS NULL OR is_debit IS NULL THEN 'missing_flag'
    WHEN {too_long_sql({"currency_code": 3, "gateway_code": 20, "payment_method": 20,
                        "token_customer": 50, "is_credit": 1, "is_debit": 1})} THEN 'too_long'
    WHEN {day_sql("payment_date")} IS NULL THEN 'bad_date'
  END AS reason
  FROM pay_rows),
pay_fresh AS (
  SELECT * FROM pay_checked c
  WHERE reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM prior_fact_payments f WHERE f.payment_id = c.payment_id)),
pay_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY payment_id
                       ORDER BY {_order(_PAY_VERSION)}, file_modified, source_file) AS rn,
    dense_rank() OVER (PARTITION BY payment_id ORDER BY {_order(_PAY_VERSION)}) AS vr
  FROM pay_fresh),
pay_status AS (
  SELECT payment_id, source_file, file_modified, reason AS status
  FROM pay_checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT payment_id, source_file, file_modified, 'loaded'
  FROM pay_checked c
  WHERE reason IS NULL
    AND EXISTS (SELECT 1 FROM prior_fact_payments f WHERE f.payment_id = c.payment_id)
  UNION ALL
  SELECT payment_id, source_file, file_modified,
         CASE WHEN rn = 1 THEN 'accepted' WHEN vr = 1 THEN 'repeat' ELSE 'duplicate_id' END
  FROM pay_ranked),
pay_accepted AS (SELECT * FROM pay_ranked WHERE rn = 1),
cb_rows AS (
  SELECT chargebacks_id, payment_date, notification_date, debit_date, currency_code,
         token_customer, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, is_fraud,
         source_file, file_modified
  FROM stg_chargebacks),
cb_checked AS (
  SELECT *, CASE
    WHEN chargebacks_id IS NULL THEN 'missing_id'
    WHEN is_fraud IS NULL THEN 'missing_flag'
    WHEN {too_long_sql({"currency_code": 3, "token_customer": 50, "is_fraud": 1})} THEN 'too_long'
    WHEN {day_sql("payment_date")} IS NULL
      OR (notification_date IS NOT NULL AND {day_sql("notification_date")} IS NULL)
      OR (debit_date IS NOT NULL AND debit_date <> 0 AND {day_sql("debit_date")} IS NULL)
      THEN 'bad_date'
  END AS reason
  FROM cb_rows),
cb_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY chargebacks_id
                       ORDER BY {_order(_CB_VERSION)}, file_modified, source_file) AS rn,
    dense_rank() OVER (PARTITION BY chargebacks_id ORDER BY {_order(_CB_VERSION)}) AS vr
  FROM cb_checked WHERE reason IS NULL),
cb_status AS (
  SELECT chargebacks_id, source_file, file_modified, reason AS status
  FROM cb_checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT chargebacks_id, source_file, file_modified,
         CASE WHEN rn = 1 THEN 'accepted' WHEN vr = 1 THEN 'repeat' ELSE 'duplicate_id' END
  FROM cb_ranked),
cb_accepted AS (SELECT * FROM cb_ranked WHERE rn = 1),
staged_days AS (
  SELECT DISTINCT d FROM (
    SELECT {day_sql("payment_date")} AS d FROM stg_payments
    UNION ALL SELECT {day_sql("payment_date")} FROM stg_chargebacks
    UNION ALL SELECT {day_sql("notification_date")} FROM stg_chargebacks
    UNION ALL SELECT {day_sql("CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END")}
    FROM stg_chargebacks) s
  WHERE d IS NOT NULL),
dim_time AS (
  SELECT id_tiempo, fecha, anio, mes, dia FROM prior_tiempo_dim
  UNION ALL
  SELECT (SELECT coalesce(max(id_tiempo), 0) FROM prior_tiempo_dim)
           + row_number() OVER (ORDER BY d),
         d, year(d), month(d), day(d)
  FROM staged_days WHERE d NOT IN (SELECT fecha FROM prior_tiempo_dim)),
currency_candidates AS (
  SELECT currency_code AS v FROM stg_chargebacks
  UNION ALL SELECT currency_code FROM stg_payments WHERE gateway_code IS NOT NULL),
dim_currency AS (
  SELECT id_currency, currency_code FROM prior_divisa_dim
  UNION ALL
  SELECT (SELECT coalesce(max(id_currency), 0) FROM prior_divisa_dim)
           + row_number() OVER (ORDER BY v), v
  FROM (SELECT DISTINCT v FROM currency_candidates
        WHERE v IS NOT NULL AND length(rtrim(v, ' ')) <= 3
          AND v NOT IN (SELECT currency_code FROM prior_divisa_dim)) n),
dim_gateway AS (
  SELECT id_gateway, gateway_code FROM prior_gateway_dim
  UNION ALL
  SELECT (SELECT coalesce(max(id_gateway), 0) FROM prior_gateway_dim)
           + row_number() OVER (ORDER BY v), v
  FROM (SELECT DISTINCT gateway_code AS v FROM stg_payments
        WHERE gateway_code IS NOT NULL AND length(rtrim(gateway_code, ' ')) <= 20
          AND gateway_code NOT IN (SELECT gateway_code FROM prior_gateway_dim)) n),
dim_method AS (
  SELECT id_paymentmethod, payment_method FROM prior_metodopago_dim
  UNION ALL
  SELECT (SELECT coalesce(max(id_paymentmethod), 0) FROM prior_metodopago_dim)
           + row_number() OVER (ORDER BY v), v
  FROM (SELECT DISTINCT payment_method AS v FROM stg_payments
        WHERE payment_method IS NOT NULL AND length(rtrim(payment_method, ' ')) <= 20
          AND payment_method NOT IN (SELECT payment_method FROM prior_metodopago_dim)) n),
fact_payments AS (
  SELECT payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
         is_credit, is_debit, amount
  FROM prior_fact_payments
  UNION ALL
  SELECT a.payment_id, {codebook_sql("a.currency_code", CURRENCY_CODEBOOK)},
         {codebook_sql("a.gateway_code", GATEWAY_CODEBOOK)},
         {codebook_sql("a.payment_method", METHOD_CODEBOOK)},
         t.id_tiempo, a.token_customer, a.is_credit, a.is_debit, a.amount
  FROM pay_accepted a LEFT JOIN dim_time t ON t.fecha = {day_sql("a.payment_date")}),
fact_payments_lookup AS (
  SELECT payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
         is_credit, is_debit, amount
  FROM prior_fact_payments
  UNION ALL
  SELECT a.payment_id, c.id_currency, g.id_gateway, m.id_paymentmethod,
         t.id_tiempo, a.token_customer, a.is_credit, a.is_debit, a.amount
  FROM pay_accepted a
  LEFT JOIN dim_time t ON t.fecha = {day_sql("a.payment_date")}
  LEFT JOIN dim_currency c ON c.currency_code = a.currency_code
  LEFT JOIN dim_gateway g ON g.gateway_code = a.gateway_code
  LEFT JOIN dim_method m ON m.payment_method = a.payment_method),
fact_chargebacks AS (
  SELECT a.chargebacks_id, tp.id_tiempo AS payment_date, tn.id_tiempo AS notification_date,
         td.id_tiempo AS debit_date, {codebook_sql("a.currency_code", CURRENCY_CODEBOOK)} AS currency_code,
         a.token_customer, a.amount, a.is_fraud
  FROM cb_accepted a
  LEFT JOIN dim_time tp ON tp.fecha = {day_sql("a.payment_date")}
  LEFT JOIN dim_time tn ON tn.fecha = {day_sql("a.notification_date")}
  LEFT JOIN dim_time td
    ON td.fecha = {day_sql("CASE WHEN a.debit_date = 0 THEN 19000101 ELSE a.debit_date END")}),
dated_payments AS (
  SELECT f.*, t.fecha FROM fact_payments f LEFT JOIN dim_time t ON t.id_tiempo = f.payment_date),
dated_chargebacks AS (
  SELECT f.*, tp.fecha AS paid, tn.fecha AS notified, td.fecha AS debited
  FROM fact_chargebacks f
  LEFT JOIN dim_time tp ON tp.id_tiempo = f.payment_date
  LEFT JOIN dim_time tn ON tn.id_tiempo = f.notification_date
  LEFT JOIN dim_time td ON td.id_tiempo = f.debit_date)
"""

VALIDATE_PAYMENTS_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM pay_status"
VALIDATE_CHARGEBACKS_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM cb_status"
DIM_TIME_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM dim_time"
DIM_CURRENCY_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM dim_currency"
DIM_GATEWAY_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM dim_gateway"
DIM_PAYMENT_METHOD_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM dim_method"
FACT_PAYMENTS_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM fact_payments"
FACT_PAYMENTS_LOOKUP_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM fact_payments_lookup"
FACT_CHARGEBACKS_SQL = WAREHOUSE_ROWS_SQL + "SELECT * FROM fact_chargebacks"
FACT_SERIAL_KEYS_SQL = WAREHOUSE_ROWS_SQL + """
SELECT payment_id AS source_id, row_number() OVER (ORDER BY payment_id) AS payment_key
FROM fact_payments"""

REJECT_SUMMARY_SQL = WAREHOUSE_ROWS_SQL + """
SELECT 'stg_payments' AS table_name, source_file, status, count(*) AS rows FROM pay_status GROUP BY 1, 2, 3
UNION ALL
SELECT 'stg_chargebacks', source_file, status, count(*) FROM cb_status GROUP BY 1, 2, 3
"""
