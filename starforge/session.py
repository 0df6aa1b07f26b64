"""Session helpers: a tuned local session for scripts and tests, and the
shared folder used to cut lineage."""

from __future__ import annotations

import gc
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library expects. AQE re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting protects the
# id-keyed joins of validation against one id holding many rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "starforge", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the library's settings and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one job run.

    It lies under the shared checkpoint folder, or else under the session's
    table warehouse (``spark.sql.warehouse.dir``), the two folders a cluster
    names for data every executor can reach. The name is unique per call, so
    a run never touches another run's files.
    """
    root = scratch_root(spark.sparkContext.master, checkpoint_root(spark), spark.conf.get("spark.sql.warehouse.dir"))
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")


def scratch_root(master: str, checkpoints: str | None, warehouse: str) -> str:
    """The folder for intermediate tables. On a cluster, a warehouse on a local
    disk will not do: other machines cannot read it."""
    if checkpoints:
        return checkpoints
    local_folder = warehouse.startswith(("file:", "/"))
    if local_folder and not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse


def store(df: DataFrame) -> DataFrame:
    """Write a large intermediate result as a Parquet table to a new scratch folder
    and read it back. Packed by column, it takes a small part of a checkpoint's disk,
    and Spark knows its size when it plans joins."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of DataFrames that are gone. It does so when
    the JVM collects its garbage, which may be long after a full disk."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result.

    With a shared checkpoint folder the rows are written there (reliable
    checkpoint), so a lost executor costs nothing but a re-read. Without one
    the rows are cached; a lost cache block is then recomputed from lineage.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    df = df.cache()
    df.count()
    return df
