"""Streams of staged feed rows, and where their state is kept.

Staged rows arrive as Parquet files (one or more source files each), oldest
first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.feeds import FeedSpec

LINEAGE_SCHEMA = "source_file string, file_modified timestamp"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def staged_schema(feed: FeedSpec) -> str:
    return ", ".join(f"{n} {t}" for n, t in feed.columns) + ", " + LINEAGE_SCHEMA


def read_staged_stream(spark: SparkSession, folder: str, feed: FeedSpec,
                       max_files_per_trigger: int = 16) -> DataFrame:
    """Staged rows of ``feed`` landing in ``folder`` as a stream."""
    return (spark.readStream.schema(staged_schema(feed))
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: state per source id
    outgrows the memory of the executors, where Spark keeps it by default."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)
