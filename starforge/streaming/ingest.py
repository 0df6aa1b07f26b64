"""Drop-folder ingestion as a file stream.

Raw feed files are read whole (one row per file, so line numbers are exact),
split into lines, parsed with the batch parser, and written by
``foreachBatch``: malformed lines to the quarantine table, staged lines to the
staging table. Both writes append only keys not yet present, so a micro-batch
replayed after a failure adds nothing twice. The stream's file log (in the
checkpoint) makes every file count once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.sources import lines
from starforge.sources.feeds import FeedSpec
from starforge.sources.landing import VERSION, feed_of
from starforge.sources.tables import append_new, ensure_table


def file_lines(files: DataFrame, drop_root: str) -> DataFrame:
    """Whole-file rows (``value``, ``_metadata``) to one row per line:
    file_path (relative to the drop root), file_size, modified_at, line_no, line."""
    root = drop_root.rstrip("/")
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _escape(root) + "/", "")
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(F.col("value"))
    return (files.select(relative.alias("file_path"), F.col("_metadata.file_size").alias("file_size"),
                         F.col("_metadata.file_modification_time").alias("modified_at"),
                         F.when(F.length("value") > 0, F.split(body, "\n"))
                         .otherwise(F.array().cast("array<string>")).alias("_l"))
            .select("file_path", "file_size", "modified_at",
                    F.posexplode("_l").alias("_pos", "line"))
            .select("file_path", "file_size", "modified_at", (F.col("_pos") + 1).cast("int").alias("line_no"),
                    "line"))


def _escape(text: str) -> str:
    import re

    return re.escape(text.replace("file://", "").replace("file:", ""))


def stream_feed_files(spark: SparkSession, drop_root: str, feed: FeedSpec, checkpoint: str,
                      staging_path: str, quarantine_path: str, clean_source: str = "off",
                      max_files_per_trigger: int = 64) -> StreamingQuery:
    """Start the available-now ingestion of ``<drop_root>/<feed>/*.csv``.

    ``clean_source`` ("off", "delete" or "archive") is passed to the file
    source; the default leaves source files in place.
    """
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .option("cleanSource", clean_source)
             .load(os.path.join(drop_root, feed.name, "*.csv"))
             .select("value", "_metadata"))
    ensure_table(spark, staging_path, staging_schema(feed))

    def write(batch: DataFrame, batch_id: int) -> None:
        stage_lines(file_lines(batch, drop_root), feed, staging_path, quarantine_path)

    return (files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def staging_schema(feed: FeedSpec) -> str:
    return ", ".join(f"{n} {t}" for n, t in feed.columns) + \
        ", source_file string, file_size bigint, file_modified timestamp, line_no int"


def stage_lines(landed: DataFrame, feed: FeedSpec, staging_path: str, quarantine_path: str) -> None:
    """Parse landed-line records of the feed's files and append them: malformed
    lines to quarantine, staged lines to staging, each key once."""
    mine = (landed.where(feed_of(F.col("file_path")) == feed.name)
            .dropDuplicates([*VERSION, "line_no"]))
    parsed = lines.parse_lines(mine, feed).cache()
    bad = parsed.where(F.col("outcome") == lines.MALFORMED).select(
        "file_path", "file_size", "modified_at", "line_no", F.col("text").alias("line"))
    append_new(bad, quarantine_path, [*VERSION, "line_no"])
    staged = parsed.where(F.col("outcome") == lines.STAGED).select(
        *feed.names, F.col("file_path").alias("source_file"), "file_size",
        F.col("modified_at").alias("file_modified"), F.col("line_no").cast("int"))
    append_new(staged, staging_path, ["source_file", "file_size", "file_modified", "line_no"])
    parsed.unpersist()


LANDED_SCHEMA = "file_path string, file_size bigint, modified_at timestamp, line_no int, line string"


def stream_landed_lines(spark: SparkSession, landed_dir: str, feed: FeedSpec, checkpoint: str,
                        staging_path: str, quarantine_path: str,
                        max_files_per_trigger: int = 16) -> StreamingQuery:
    """Start the available-now ingestion of landed-line records.

    ``landed_dir`` receives Parquet files of landed-line records
    (:data:`LANDED_SCHEMA`), each holding whole source files; the stream takes
    them oldest first. Every line of the feed's files is staged or
    quarantined once, however often the stream is stopped and restarted.
    """
    ensure_table(spark, staging_path, staging_schema(feed))
    stream = (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landed_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        stage_lines(batch, feed, staging_path, quarantine_path)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
