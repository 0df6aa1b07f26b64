"""Chargebacks per notification day, closed after a lateness allowance.

Event time is the notification day. The watermark trails the latest day seen
by ``allowance``; a day's count is emitted once the watermark passes its end,
and rows for a day already closed are dropped. State holds only the open days.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.dates import compact_date
from starforge.sources.feeds import CHARGEBACKS
from starforge.streaming.staged import read_staged_stream


def start_daily_counts(spark: SparkSession, chargebacks_dir: str, checkpoint: str, sink_path: str,
                       allowance: str = "3 days", max_files_per_trigger: int = 16) -> StreamingQuery:
    """Start the stream; closed days are appended to ``sink_path`` as
    (notification_day, chargebacks)."""
    stream = read_staged_stream(spark, chargebacks_dir, CHARGEBACKS, max_files_per_trigger)
    days = (stream.select(compact_date("notification_date").cast("timestamp").alias("notified_at"))
            .where(F.col("notified_at").isNotNull())
            .withWatermark("notified_at", allowance)
            .groupBy(F.window("notified_at", "1 day"))
            .agg(F.count(F.lit(1)).alias("chargebacks"))
            .select(F.to_date(F.col("window.start")).alias("notification_day"), "chargebacks"))
    return (days.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
