"""Reading warehouse and staging tables stored as Parquet under one folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Columns that identify a staged row physically: the Parquet file it sits in
# and its index there. Stable across task retries, so "exactly one of several
# identical rows" can be chosen deterministically without a global ordering.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
ROW_ID_COLUMNS = (ROW_FILE, ROW_INDEX)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               with_row_id: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; optionally add the row identity."""
    return read_path(spark, table_path(tables_dir, name), with_row_id)


def read_path(spark: SparkSession, path: str, with_row_id: bool = False) -> DataFrame:
    """Read the Parquet table at ``path``; optionally add the row identity."""
    df = spark.read.parquet(path)
    if with_row_id:
        df = df.select("*", *row_id_columns())
    return df


def row_id_columns() -> list[Column]:
    """The row identity of a DataFrame that reads a Parquet table directly."""
    return [F.col("_metadata.file_path").alias(ROW_FILE), F.col("_metadata.row_index").alias(ROW_INDEX)]


def with_row_id(df: DataFrame, *columns: str) -> DataFrame:
    """Name existing columns as the row identity of a DataFrame not read from
    Parquet (for instance parsed lines, identified by file and line number)."""
    first, second = columns
    return df.withColumn(ROW_FILE, F.col(first).cast("string")).withColumn(
        ROW_INDEX, F.col(second).cast("long"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (works on any
    Hadoop-compatible file system, not only local disk)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """The table at ``path``, created empty with ``schema`` when absent."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table (created on first use)."""
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str], check_existing: bool = True,
               existing: DataFrame | None = None) -> int:
    """Append the rows of ``df`` whose ``keys`` the table does not hold yet.

    Makes a write idempotent: replaying it after a crash, or rerunning it on
    the same input, adds nothing. Callers that know which of the table's rows can
    match pass these as ``existing``. Callers whose rows were already computed
    against the current table (facts exclude loaded ids during validation)
    pass ``check_existing=False``: a Spark write commits all its files or
    none, so such rows cannot be present. Returns the number of rows appended,
    which the write itself counts.
    """
    spark = df.sparkSession
    if check_existing:
        if existing is None and table_exists(spark, path):
            existing = spark.read.parquet(path)
        if existing is not None:
            columns = df.columns
            df = df.join(existing.select(*keys), keys, "left_anti").select(*columns)
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return written.get["rows"]
