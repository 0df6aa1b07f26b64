"""Fact rows: accepted feed rows with their dimension keys.

Dimension lookups are equi-joins on the natural value. Dimensions are small
and materialized before facts are built, so each is counted first and
broadcast when under a row limit; above it the join falls back to a shuffle
join, which adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.codes import (CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK,
                                       encode)
from starforge.functions.dates import compact_date, compact_date_with_sentinel

# Dimensions up to this many rows are broadcast to the fact join. The time
# dimension holds at most one row per calendar day of years 1 to 9999
# (3,652,059 rows of a key and a date), so it always fits.
BROADCAST_MAX_ROWS = 4_000_000

PAYMENTS_FACT_COLUMNS = ("payment_id", "currency_code", "gateway_code", "payment_method",
                         "payment_date", "token_customer", "is_credit", "is_debit", "amount")
CHARGEBACKS_FACT_COLUMNS = ("chargebacks_id", "payment_date", "notification_date", "debit_date",
                            "currency_code", "token_customer", "amount", "is_fraud")


def sized_for_join(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when its counted size allows it."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_key(df: DataFrame, dim: DataFrame, on: str, dim_value: str, dim_key: str,
               out: str) -> DataFrame:
    """Left join that puts the key of the member equal to ``df[on]`` in ``out``.

    NULL when the value is NULL or no member equals it. ``dim`` should already
    be sized with :func:`sized_for_join`.
    """
    d = dim.select(F.col(dim_value).alias("_lk_value"), F.col(dim_key).alias(out))
    return df.join(d, F.col(on) == F.col("_lk_value"), "left").drop("_lk_value")


def payments_fact_rows(accepted: DataFrame, dim_time: DataFrame, codes: str = "codebook",
                       dim_currency: DataFrame | None = None, dim_gateway: DataFrame | None = None,
                       dim_method: DataFrame | None = None) -> DataFrame:
    """New payments fact rows from accepted staged payments.

    ``codes="codebook"`` encodes currency, gateway and method with the fixed
    codebooks (unlisted codes give NULL); ``codes="lookup"`` resolves them
    through the extended dimensions, so unlisted codes get their member key.
    """
    rows = accepted.withColumn("_fecha", compact_date("payment_date"))
    rows = lookup_key(rows, dim_time, "_fecha", "fecha", "id_tiempo", "_time_key")
    if codes == "codebook":
        coded = rows.select(
            "*", encode("currency_code", CURRENCY_CODEBOOK).alias("_cur"),
            encode("gateway_code", GATEWAY_CODEBOOK).alias("_gw"),
            encode("payment_method", METHOD_CODEBOOK).alias("_pm"))
    elif codes == "lookup":
        coded = lookup_key(rows, dim_currency, "currency_code", "currency_code", "id_currency", "_cur")
        coded = lookup_key(coded, dim_gateway, "gateway_code", "gateway_code", "id_gateway", "_gw")
        coded = lookup_key(coded, dim_method, "payment_method", "payment_method",
                           "id_paymentmethod", "_pm")
    else:
        raise ValueError(f"codes must be 'codebook' or 'lookup', not {codes!r}")
    return coded.select(
        F.col("payment_id").cast("long"), F.col("_cur").cast("long").alias("currency_code"),
        F.col("_gw").cast("long").alias("gateway_code"),
        F.col("_pm").cast("long").alias("payment_method"),
        F.col("_time_key").cast("long").alias("payment_date"), "token_customer", "is_credit",
        "is_debit", F.col("amount").cast("double"))


def chargebacks_fact_rows(accepted: DataFrame, dim_time: DataFrame) -> DataFrame:
    """New chargebacks fact rows: three time keys, each from the row's own date.

    A debit date of 0 takes the key of the sentinel day; a NULL date a NULL key.
    """
    rows = accepted.select(
        "*", compact_date("payment_date").alias("_paid"),
        compact_date("notification_date").alias("_notified"),
        compact_date_with_sentinel("debit_date").alias("_debited"))
    rows = lookup_key(rows, dim_time, "_paid", "fecha", "id_tiempo", "_k_paid")
    rows = lookup_key(rows, dim_time, "_notified", "fecha", "id_tiempo", "_k_notified")
    rows = lookup_key(rows, dim_time, "_debited", "fecha", "id_tiempo", "_k_debited")
    return rows.select(
        F.col("chargebacks_id").cast("long"), F.col("_k_paid").cast("long").alias("payment_date"),
        F.col("_k_notified").cast("long").alias("notification_date"),
        F.col("_k_debited").cast("long").alias("debit_date"),
        encode("currency_code", CURRENCY_CODEBOOK).alias("currency_code"), "token_customer",
        F.col("amount").cast("double"), "is_fraud")
