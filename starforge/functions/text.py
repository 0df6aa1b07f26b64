"""Text helpers: declared-length checks and missing-value markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a schema-less CSV reader treats as missing, besides the empty field.
NULL_MARKERS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(c: Column | str) -> Column:
    """Length in characters after removing trailing spaces only.

    A fixed-length character column accepts excess trailing spaces, so they do
    not count against the declared length; leading spaces do.
    """
    return F.length(F.rtrim(_col(c)))


def null_if_marker(c: Column | str) -> Column:
    """NULL for the empty string and the missing-value markers, else the text."""
    col = _col(c)
    return F.when((col != "") & ~col.isin(NULL_MARKERS), col)
