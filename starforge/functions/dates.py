"""Compact ``yyyyMMdd`` integers to calendar dates, and calendar parts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A debit date of 0 means "not yet debited"; the warehouse stores it as this day.
DEBIT_SENTINEL = 19000101
SENTINEL_DATE = _dt.date(1900, 1, 1)

# Weekday names for the time dimension, Monday (ISO 1) to Sunday (ISO 7), in Spanish as
# the warehouse's other labels are.
WEEKDAY_NAMES = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c: Column | str) -> Column:
    """The calendar day a ``yyyyMMdd`` integer names, or NULL.

    Year 1 to 9999, a two-digit month and a two-digit day that exists in that
    month (leap years included). Anything else, 0 and negatives included, is
    NULL. Pure arithmetic: no string formatting and no parser that could raise
    under ANSI mode, since ``make_date`` only runs on checked parts.
    """
    v = _col(c).cast("long")
    y = F.floor(v / 10000).cast("int")
    m = (F.floor(v / 100) % 100).cast("int")
    d = (v % 100).cast("int")
    parts_ok = v.between(10101, 99991231) & m.between(1, 12) & (d >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(parts_ok, F.when(d <= month_days, F.make_date(y, m, d)))


def is_calendar_day(c: Column | str) -> Column:
    """True when the integer names a calendar day as ``yyyyMMdd``."""
    return compact_date(c).isNotNull()


def compact_date_with_sentinel(c: Column | str, zero_value: int = DEBIT_SENTINEL) -> Column:
    """As :func:`compact_date`, but 0 stands for the sentinel day (debit dates)."""
    v = _col(c)
    return compact_date(F.when(v == 0, F.lit(zero_value).cast("long")).otherwise(v))


def utc_day(time: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def calendar_parts(fecha: Column | str) -> dict[str, Column]:
    """Year, month and day of a date as BIGINT, the types of the time dimension."""
    f = _col(fecha)
    return {"anio": F.year(f).cast("long"), "mes": F.month(f).cast("long"),
            "dia": F.dayofmonth(f).cast("long")}


def weekday_number(fecha: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(fecha)) + 1).cast("int")


def weekday_name(fecha: Column | str) -> Column:
    """Name of the day of the week, indexed from a literal array."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_number(fecha))
