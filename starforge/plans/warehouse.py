"""Queries that return the load's own tables: statuses, dimensions, facts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import weekday_name, weekday_number
from starforge.operators import validate
from starforge.operators.keys import number_rows_by_quantiles
from starforge.plans import load, star
from starforge.plans.quality import reject_summary_from
from starforge.session import materialize, scratch_path, store
from starforge.sources.tables import ROW_FILE, ROW_INDEX, append, append_new, ensure_table


def write_rejects(classified: DataFrame, id_col: str, warehouse_dir: str, name: str) -> DataFrame:
    """Append the rejected rows, with their reason, to the table ``name``; returns
    the status of every row. A rerun on the same folder adds nothing."""
    columns = [id_col, "source_file", "file_modified", "status"]
    classified = materialize(load.narrow_statuses(classified, *columns))
    append_new(validate.rejects(classified), os.path.join(warehouse_dir, name), [ROW_FILE, ROW_INDEX, "reason"])
    return classified.select(*columns)


def write_new_rows(existing: DataFrame | None, new: DataFrame, warehouse_dir: str, name: str) -> DataFrame:
    """Append a load's new rows to the table ``name``, which holds what was loaded
    after ``existing``; returns both. Existing rows are neither copied nor changed,
    and a rerun on the same folder adds nothing."""
    path = os.path.join(warehouse_dir, name)
    ensure_table(new.sparkSession, path, new.schema)
    append_new(new, path, load.STAR_KEYS[name])
    added = new.sparkSession.read.parquet(path)
    return added if existing is None else existing.select(*new.columns).unionByName(added)


def write_new_members(existing: DataFrame, extended: DataFrame, warehouse_dir: str, name: str) -> DataFrame:
    """Append the members that ``extended`` has beyond ``existing``, as
    :func:`write_new_rows` does."""
    (value,) = load.STAR_KEYS[name]
    known = existing.select(F.col(value).alias("_known"))
    new = extended.join(known, F.col(value).eqNullSafe(F.col("_known")), "left_anti")
    return write_new_rows(existing, new, warehouse_dir, name)


def validate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged payment row with its status: accepted, repeat, loaded, or a
    reject reason (missing_id, missing_flag, too_long, bad_date, duplicate_id).
    Rejected rows are written to a rejects table in a fresh folder."""
    w = star.read_warehouse(spark, tables_dir)
    return write_rejects(star.classified_payments(w), "payment_id", scratch_path(spark, "validate"),
                         "rejects_payments")


def validate_chargebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged chargeback row with its status, as for payments."""
    w = star.read_warehouse(spark, tables_dir)
    return write_rejects(star.classified_chargebacks(w), "chargebacks_id", scratch_path(spark, "validate"),
                         "rejects_chargebacks")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per table, file and validation status (accepted, repeat,
    loaded or a reject reason); per table the rows add up to its row count.
    The summary is written beside the rejects tables in a fresh folder."""
    w, folder = star.read_warehouse(spark, tables_dir), scratch_path(spark, "validate")
    payments = write_rejects(star.classified_payments(w), "payment_id", folder, "rejects_payments")
    chargebacks = write_rejects(star.classified_chargebacks(w), "chargebacks_id", folder, "rejects_chargebacks")
    path = os.path.join(folder, "reject_summary")
    append(reject_summary_from(payments, chargebacks), path)
    return spark.read.parquet(path)


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time dimension extended with every calendar day the feeds mention.
    New members are written to a fresh folder, here and in the queries below."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_members(w.tiempo_dim, star.time_dimension(w), scratch_path(spark, "dimension"), "tiempo_dim")


def dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency dimension extended with new staged currency codes."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_members(w.divisa_dim, star.currency_dimension(w), scratch_path(spark, "dimension"), "divisa_dim")


def dim_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway dimension extended with new staged gateway codes."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_members(w.gateway_dim, star.gateway_dimension(w), scratch_path(spark, "dimension"), "gateway_dim")


def dim_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment method dimension extended with new staged methods."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_members(w.metodopago_dim, star.method_dimension(w), scratch_path(spark, "dimension"),
                             "metodopago_dim")


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments fact after the load, codes as fixed codebook ids. Only new
    rows are written, here and in the other facts."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_rows(w.fact_payments, star.new_payments_fact_rows(w, "codebook"), scratch_path(spark, "fact"),
                          "fact_payments")


def fact_payments_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments fact after the load, codes resolved through the dimensions."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_rows(w.fact_payments, star.new_payments_fact_rows(w, "lookup"), scratch_path(spark, "fact"),
                          "fact_payments")


def fact_chargebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chargebacks fact after the load, three time keys per row."""
    w = star.read_warehouse(spark, tables_dir)
    return write_new_rows(w.fact_chargebacks, star.new_chargebacks_fact_rows(w), scratch_path(spark, "fact"),
                          "fact_chargebacks")


def fact_serial_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense serial keys 1..n for the payments fact in source-id order.

    Numbered in quantile buckets of the id (see ``operators.keys``), so no
    single task sorts the whole fact. The ids are stored first: the
    count, the quantiles and the numbering all read them.
    """
    w = star.read_warehouse(spark, tables_dir)
    ids = store(star.dated_payments(w).select(F.col("payment_id").alias("source_id")))
    return number_rows_by_quantiles(ids, "source_id", "payment_key").select("source_id", "payment_key")


def weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time dimension member with its ISO weekday number and name."""
    dim = star.time_dimension(star.read_warehouse(spark, tables_dir))
    return dim.select("id_tiempo", "fecha", weekday_number("fecha").alias("weekday_number"),
                      weekday_name("fecha").alias("weekday_name"))
