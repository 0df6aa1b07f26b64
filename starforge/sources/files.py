"""Batch reading of a drop folder of raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources import lines
from starforge.sources.feeds import FeedSpec
from starforge.sources.folder_lines import RANGE_BYTES, read_folder_lines


def read_feed_folder(spark: SparkSession, drop_root: str, feed: FeedSpec, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Parsed lines of ``<drop_root>/<feed>/*.csv`` (lower-case extension,
    no subfolders): file_path relative to the drop root, file_size,
    modified_at, line_no, line, text, outcome and the feed's typed columns."""
    return lines.parse_lines(read_folder_lines(spark, drop_root, [feed.name], range_bytes=range_bytes), feed)
