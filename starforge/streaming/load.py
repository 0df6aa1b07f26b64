"""The star load run on each micro-batch of newly staged rows.

Each batch goes through the same idempotent load as a batch run (dimensions,
rejects, facts), against the warehouse as it stands, so the warehouse stays
current and a batch replayed after a failure writes nothing twice. The two
feeds run as two queries, one after the other, since the load assumes a
single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.load import load_star
from starforge.sources.feeds import CHARGEBACKS, PAYMENTS
from starforge.sources.tables import ROW_FILE, ROW_INDEX
from starforge.streaming.staged import read_staged_stream, staged_schema


def _with_row_id(stream: DataFrame) -> DataFrame:
    return stream.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                         F.col("_metadata.row_index").alias(ROW_INDEX))


def _empty(spark: SparkSession, feed) -> DataFrame:
    return spark.createDataFrame([], staged_schema(feed) + f", {ROW_FILE} string, {ROW_INDEX} long")


def run_micro_batch_loads(spark: SparkSession, payments_dir: str, chargebacks_dir: str,
                          warehouse_dir: str, checkpoint_root: str,
                          max_files_per_trigger: int = 16) -> None:
    """Load every staged file that arrived since the last run, batch by batch."""
    for feed, folder in ((PAYMENTS, payments_dir), (CHARGEBACKS, chargebacks_dir)):
        stream = _with_row_id(read_staged_stream(spark, folder, feed, max_files_per_trigger))

        def write(batch: DataFrame, batch_id: int, feed=feed) -> None:
            rows = batch.cache()
            if feed is PAYMENTS:
                load_star(spark, rows, _empty(spark, CHARGEBACKS), warehouse_dir)
            else:
                load_star(spark, _empty(spark, PAYMENTS), rows, warehouse_dir)
            rows.unpersist()

        query = (stream.writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{checkpoint_root}/{feed.name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
