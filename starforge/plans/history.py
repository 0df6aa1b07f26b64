"""The history of payments as the feed delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import validate
from starforge.operators.history import validity_periods
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from starforge.sources.feeds import PAYMENTS, FeedSpec
from starforge.sources.tables import read_table


def feed_history(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Every version of each source id with the time from which and until which it
    held, whether or not the warehouse took it. Rows that fail a check of their own
    are left out. A version is delivered when its file was last modified; of several
    files of one time, the last by name counts."""
    rows = validate.normalized(staged, feed).where(validate.reject_reason(feed).isNull())
    return validity_periods(rows, feed.id_column, feed.names, "file_modified", ["source_file"])


def payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every staged payment and their periods."""
    return feed_history(read_table(spark, tables_dir, PAYMENTS.staging_table), PAYMENTS)


_VERSION = PAYMENTS.names[1:]
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _VERSION)
HISTORY_ROWS_SQL = WAREHOUSE_ROWS_SQL + f""",
held AS (
  SELECT * FROM pay_checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id, file_modified ORDER BY source_file DESC,
                             {", ".join(f"{c} DESC NULLS LAST" for c in _VERSION)}) = 1),
marked AS (
  SELECT *, row_number() OVER w > 1 AND {_SAME} AS unchanged FROM held
  WINDOW w AS (PARTITION BY payment_id ORDER BY file_modified)),
history AS (
  SELECT {", ".join(PAYMENTS.names)}, file_modified AS valid_from,
         lead(file_modified) OVER (PARTITION BY payment_id ORDER BY file_modified) AS valid_to
  FROM marked WHERE NOT unchanged)
"""
PAYMENT_HISTORY_SQL = HISTORY_ROWS_SQL + "SELECT * FROM history"
