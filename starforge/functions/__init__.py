"""Column expressions used across the library. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from starforge.functions.bands import power_of_ten_band
from starforge.functions.codes import (CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK,
                                       encode, is_unmapped)
from starforge.functions.dates import (DEBIT_SENTINEL, SENTINEL_DATE, calendar_parts,
                                       compact_date, compact_date_with_sentinel, is_calendar_day,
                                       weekday_name, weekday_number)
from starforge.functions.text import NULL_MARKERS, null_if_marker, trimmed_length

__all__ = [
    "CURRENCY_CODEBOOK", "GATEWAY_CODEBOOK", "METHOD_CODEBOOK", "DEBIT_SENTINEL", "SENTINEL_DATE",
    "NULL_MARKERS", "calendar_parts", "compact_date", "compact_date_with_sentinel", "encode",
    "is_calendar_day", "is_unmapped", "null_if_marker", "power_of_ten_band", "trimmed_length",
    "weekday_name", "weekday_number",
]
