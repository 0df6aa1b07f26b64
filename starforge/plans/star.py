"""The payments star, built from the staged feeds and the existing warehouse.

:func:`read_warehouse` gathers the inputs. The builders below return lazy
DataFrames:

* validation of both feeds (:func:`classified_payments`, :func:`accepted_payments`, ...)
* the four extended dimensions (:func:`time_dimension`, :func:`currency_dimension`, ...)
* both facts (:func:`payments_fact`, :func:`chargebacks_fact`)
* *dated* fact rows for reports (:func:`dated_payments`, :func:`dated_chargebacks`):
  every fact row with its time keys read as dates.

Reports do not need the new time keys: a new row's key is, by construction,
the key of its own staged date, so reading the key back gives that date. The
dated rows therefore take new rows' dates straight from staging and only
resolve existing fact rows through the existing time dimension, which saves
a join per fact and the key numbering for every report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starforge.functions.codes import (CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK,
                                       encode)
from starforge.functions.dates import compact_date, compact_date_with_sentinel
from starforge.functions.text import trimmed_length
from starforge.operators import dimensions, facts, validate
from starforge.session import materialize
from starforge.sources.feeds import CHARGEBACKS, PAYMENTS
from starforge.sources.tables import read_table

WAREHOUSE_TABLES = ("tiempo_dim", "divisa_dim", "gateway_dim", "metodopago_dim",
                    "fact_payments", "fact_chargebacks")


@dataclass
class Warehouse:
    """Staged feeds and the warehouse as it stands before a load."""
    stg_payments: DataFrame
    stg_chargebacks: DataFrame
    fact_payments: DataFrame
    fact_chargebacks: DataFrame | None
    tiempo_dim: DataFrame
    divisa_dim: DataFrame
    gateway_dim: DataFrame
    metodopago_dim: DataFrame


def _optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException:
        return None


def read_warehouse(spark: SparkSession, tables_dir: str, existing_prefix: str = "prior_",
                   staging_dir: str | None = None) -> Warehouse:
    """Read staging tables and the existing warehouse tables.

    Existing warehouse tables are named ``<existing_prefix><table>``; the
    staged feeds ``stg_payments`` and ``stg_chargebacks`` (from ``staging_dir``
    when given). Staged rows carry their physical row identity.
    """
    staging_dir = staging_dir or tables_dir
    return Warehouse(
        stg_payments=read_table(spark, staging_dir, PAYMENTS.staging_table, with_row_id=True),
        stg_chargebacks=read_table(spark, staging_dir, CHARGEBACKS.staging_table, with_row_id=True),
        fact_payments=read_table(spark, tables_dir, f"{existing_prefix}fact_payments"),
        fact_chargebacks=_optional(spark, tables_dir, f"{existing_prefix}fact_chargebacks"),
        tiempo_dim=read_table(spark, tables_dir, f"{existing_prefix}tiempo_dim"),
        divisa_dim=read_table(spark, tables_dir, f"{existing_prefix}divisa_dim"),
        gateway_dim=read_table(spark, tables_dir, f"{existing_prefix}gateway_dim"),
        metodopago_dim=read_table(spark, tables_dir, f"{existing_prefix}metodopago_dim"),
    )


# --- validation -----------------------------------------------------------------

def _loaded_chargeback_ids(w: Warehouse) -> DataFrame | None:
    return None if w.fact_chargebacks is None else w.fact_chargebacks.select("chargebacks_id")


def classified_payments(w: Warehouse) -> DataFrame:
    return validate.classify(w.stg_payments, PAYMENTS, w.fact_payments.select("payment_id"))


def classified_chargebacks(w: Warehouse) -> DataFrame:
    return validate.classify(w.stg_chargebacks, CHARGEBACKS, _loaded_chargeback_ids(w))


def accepted_payments(w: Warehouse) -> DataFrame:
    return validate.accepted_rows(w.stg_payments, PAYMENTS, w.fact_payments.select("payment_id"))


def accepted_chargebacks(w: Warehouse) -> DataFrame:
    return validate.accepted_rows(w.stg_chargebacks, CHARGEBACKS, _loaded_chargeback_ids(w))


# --- dimensions -----------------------------------------------------------------

def staged_days(w: Warehouse) -> DataFrame:
    """Every calendar day the staged feeds mention, valid rows or not.

    Raw values are made distinct before they are parsed, so the parse runs on
    a handful of values per day rather than on every row.
    """
    pay = w.stg_payments.select(F.col("payment_date").alias("v"))
    cb = w.stg_chargebacks.select(F.explode(F.array(
        "payment_date", "notification_date",
        F.when(F.col("debit_date") == 0, F.lit(19000101).cast("long")).otherwise(F.col("debit_date"))
    )).alias("v"))
    values = pay.unionByName(cb).where(F.col("v").isNotNull()).distinct()
    return values.select(compact_date("v").alias("fecha")).where(F.col("fecha").isNotNull())


# Declared length of each code dimension's value.
CODE_LENGTHS = {"divisa_dim": 3, "gateway_dim": 20, "metodopago_dim": 20}


def dimension_candidates(w: Warehouse) -> DataFrame:
    """Candidate members of all four dimensions from one scan of each feed.

    Columns: dim (table name), code (code dimensions) and fecha (time
    dimension), distinct. Loads that extend every dimension materialize this
    small table once instead of scanning the feeds per dimension.
    """
    def pair(dim, code=None, raw=None):
        return F.struct(F.lit(dim).alias("dim"),
                        (code if code is not None else F.lit(None)).cast("string").alias("code"),
                        (raw if raw is not None else F.lit(None)).cast("long").alias("raw"))

    debit = F.when(F.col("debit_date") == 0, F.lit(19000101).cast("long")).otherwise(F.col("debit_date"))
    pay = w.stg_payments.select(F.explode(F.array(
        pair("divisa_dim", F.when(F.col("gateway_code").isNotNull(), F.col("currency_code"))),
        pair("gateway_dim", F.col("gateway_code")), pair("metodopago_dim", F.col("payment_method")),
        pair("tiempo_dim", raw=F.col("payment_date")))).alias("p"))
    cb = w.stg_chargebacks.select(F.explode(F.array(
        pair("divisa_dim", F.col("currency_code")), pair("tiempo_dim", raw=F.col("payment_date")),
        pair("tiempo_dim", raw=F.col("notification_date")), pair("tiempo_dim", raw=debit))).alias("p"))
    raw = (pay.unionByName(cb).select("p.*")
           .where(F.col("code").isNotNull() | F.col("raw").isNotNull()).distinct())
    length_ok = F.coalesce(*[F.when(F.col("dim") == d, trimmed_length("code") <= n)
                             for d, n in CODE_LENGTHS.items()])
    return (raw.select("dim", "code", compact_date("raw").alias("fecha"))
            .where(((F.col("dim") == "tiempo_dim") & F.col("fecha").isNotNull())
                   | ((F.col("dim") != "tiempo_dim") & F.col("code").isNotNull() & length_ok)))


def missing_members(w: Warehouse) -> DataFrame:
    """The candidates of :func:`dimension_candidates` that are no members yet."""
    members = [(w.tiempo_dim, "tiempo_dim", "fecha"), (w.divisa_dim, "divisa_dim", "currency_code"),
               (w.gateway_dim, "gateway_dim", "gateway_code"), (w.metodopago_dim, "metodopago_dim", "payment_method")]
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(name).alias("dim"), F.col(value).cast("string").alias("_value")) for dim, name, value in members])
    value = F.coalesce("code", F.col("fecha").cast("string"))
    return (dimension_candidates(w).withColumn("_value", value).join(known, ["dim", "_value"], "left_anti")
            .select("dim", "code", "fecha"))


def _codes(candidates: DataFrame, dim: str, name: str) -> DataFrame:
    return candidates.where(F.col("dim") == dim).select(F.col("code").alias(name))


def time_dimension(w: Warehouse, candidates: DataFrame | None = None) -> DataFrame:
    dates = staged_days(w) if candidates is None else \
        candidates.where(F.col("dim") == "tiempo_dim").select("fecha")
    return dimensions.extend_time_dimension(w.tiempo_dim, dates)


def _short_codes(df: DataFrame, col: str, max_len: int) -> DataFrame:
    c = F.col(col)
    return df.select(c).where(c.isNotNull() & (trimmed_length(c) <= max_len))


def currency_dimension(w: Warehouse, candidates: DataFrame | None = None) -> DataFrame:
    """Currencies of all chargebacks and of payments that have a gateway."""
    if candidates is None:
        candidates_ = _short_codes(w.stg_chargebacks, "currency_code", 3).unionByName(
            _short_codes(w.stg_payments.where(F.col("gateway_code").isNotNull()), "currency_code", 3))
    else:
        candidates_ = _codes(candidates, "divisa_dim", "currency_code")
    return dimensions.extend_dimension(w.divisa_dim, candidates_, "id_currency", "currency_code")


def gateway_dimension(w: Warehouse, candidates: DataFrame | None = None) -> DataFrame:
    codes = _short_codes(w.stg_payments, "gateway_code", 20) if candidates is None else \
        _codes(candidates, "gateway_dim", "gateway_code")
    return dimensions.extend_dimension(w.gateway_dim, codes, "id_gateway", "gateway_code")


def method_dimension(w: Warehouse, candidates: DataFrame | None = None) -> DataFrame:
    codes = _short_codes(w.stg_payments, "payment_method", 20) if candidates is None else \
        _codes(candidates, "metodopago_dim", "payment_method")
    return dimensions.extend_dimension(w.metodopago_dim, codes, "id_paymentmethod", "payment_method")


# --- facts ----------------------------------------------------------------------

def _dimension(w: Warehouse, dims: dict[str, DataFrame] | None, name: str, build) -> DataFrame:
    """A dimension for fact joins: the given (already written) one, or one
    built now and materialized, then sized for a broadcast."""
    if dims and name in dims:
        return facts.sized_for_join(dims[name])
    return facts.sized_for_join(materialize(build(w)))


def new_payments_fact_rows(w: Warehouse, codes: str = "codebook", dims: dict[str, DataFrame] | None = None,
                           accepted: DataFrame | None = None) -> DataFrame:
    """Fact rows for this load's accepted payments (dimensions materialized first). A
    load that has validated its rows passes the accepted ones, here and below."""
    dim_time = _dimension(w, dims, "tiempo_dim", time_dimension)
    extra = {}
    if codes == "lookup":
        extra = {
            "dim_currency": _dimension(w, dims, "divisa_dim", currency_dimension),
            "dim_gateway": _dimension(w, dims, "gateway_dim", gateway_dimension),
            "dim_method": _dimension(w, dims, "metodopago_dim", method_dimension),
        }
    return facts.payments_fact_rows(accepted_payments(w) if accepted is None else accepted, dim_time, codes, **extra)


def payments_fact(w: Warehouse, codes: str = "codebook") -> DataFrame:
    """Existing payments fact rows unchanged, plus this load's new rows."""
    existing = w.fact_payments.select(*facts.PAYMENTS_FACT_COLUMNS)
    return existing.unionByName(new_payments_fact_rows(w, codes))


def new_chargebacks_fact_rows(w: Warehouse, dims: dict[str, DataFrame] | None = None,
                              accepted: DataFrame | None = None) -> DataFrame:
    dim_time = _dimension(w, dims, "tiempo_dim", time_dimension)
    return facts.chargebacks_fact_rows(accepted_chargebacks(w) if accepted is None else accepted, dim_time)


def chargebacks_fact(w: Warehouse) -> DataFrame:
    new = new_chargebacks_fact_rows(w)
    if w.fact_chargebacks is None:
        return new
    return w.fact_chargebacks.select(*facts.CHARGEBACKS_FACT_COLUMNS).unionByName(new)


# --- dated fact rows for reports ------------------------------------------------

def _key_dates(w: Warehouse) -> DataFrame:
    return facts.sized_for_join(w.tiempo_dim.select("id_tiempo", "fecha"))


def dated_payments(w: Warehouse) -> DataFrame:
    """Payments fact rows with ``fecha``, the date of their time key.

    Columns: payment_id, currency_code, gateway_code, payment_method (keys),
    fecha, token_customer, is_credit, is_debit, amount.
    """
    cols = ["payment_id", "currency_code", "gateway_code", "payment_method", "fecha",
            "token_customer", "is_credit", "is_debit", "amount"]
    existing = facts.lookup_key(w.fact_payments, _key_dates(w), "payment_date", "id_tiempo",
                                "fecha", "fecha").select(*cols)
    new = accepted_payments(w).select(
        "payment_id", encode("currency_code", CURRENCY_CODEBOOK).alias("currency_code"),
        encode("gateway_code", GATEWAY_CODEBOOK).alias("gateway_code"),
        encode("payment_method", METHOD_CODEBOOK).alias("payment_method"),
        compact_date("payment_date").alias("fecha"), "token_customer", "is_credit", "is_debit",
        "amount")
    return existing.unionByName(new)


def dated_chargebacks(w: Warehouse) -> DataFrame:
    """Chargebacks fact rows with their three time keys read as dates.

    Columns: chargebacks_id, paid, notified, debited (dates), currency_code
    (key), token_customer, amount, is_fraud.
    """
    cols = ["chargebacks_id", "paid", "notified", "debited", "currency_code", "token_customer",
            "amount", "is_fraud"]
    new = accepted_chargebacks(w).select(
        "chargebacks_id", compact_date("payment_date").alias("paid"),
        compact_date("notification_date").alias("notified"),
        compact_date_with_sentinel("debit_date").alias("debited"),
        encode("currency_code", CURRENCY_CODEBOOK).alias("currency_code"), "token_customer",
        "amount", "is_fraud")
    if w.fact_chargebacks is None:
        return new
    kd = _key_dates(w)
    existing = w.fact_chargebacks
    for key_col, out in (("payment_date", "paid"), ("notification_date", "notified"),
                         ("debit_date", "debited")):
        existing = facts.lookup_key(existing, kd, key_col, "id_tiempo", "fecha", out)
    return new.unionByName(existing.select(*cols))
