"""Where rows come from: feed specs, table readers, landed-line parsing,
file selection against the load ledger, CSV folders and JDBC."""

from starforge.sources.feeds import CHARGEBACKS, FEEDS, PAYMENTS, FeedSpec
from starforge.sources.tables import read_table

__all__ = ["CHARGEBACKS", "FEEDS", "PAYMENTS", "FeedSpec", "read_table"]
