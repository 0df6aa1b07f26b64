"""Staging of a drop folder of raw feed files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import runs
from starforge.sources import landing, lines
from starforge.sources.feeds import FEEDS
from starforge.sources.folder_lines import RANGE_BYTES, read_folder_lines
from starforge.sources.tables import append


def stage_drop_folder(spark: SparkSession, drop_root: str, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Stage the feed files of a drop folder in the load folder ``root``, in one run.

    The raw files are read once, into the table ``landed_lines``; well-formed lines
    go to their feed's staging table and malformed ones to quarantine. Returns every
    line with its outcome: source_file, line_no, feed, outcome and line.
    """
    path = os.path.join(root, "landed_lines")
    append(read_folder_lines(spark, drop_root, list(FEEDS), range_bytes=range_bytes), path)
    landed = spark.read.parquet(path)
    runs.ingest_files(landed, FEEDS.values(), root)
    outcomes = None
    for feed in FEEDS.values():
        own = lines.parse_lines(landed.where(landing.feed_of(F.col("file_path")) == feed.name), feed).select(
            F.col("file_path").alias("source_file"), "line_no", F.lit(feed.name).alias("feed"), "outcome",
            F.col("text").alias("line"))
        outcomes = own if outcomes is None else outcomes.unionByName(own)
    return outcomes
