"""Calendar expressions: month buckets, thirds of a year and date texts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.money import col_of


def as_date(value) -> Column:
    """A literal date from ``datetime.date`` or ISO text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(d) -> Column:
    """First day of the date's month (``DATEFROMPARTS(y, m, 1)``)."""
    return F.trunc(col_of(d), "month")


def year_of(d) -> Column:
    return F.year(col_of(d)).cast("int")


def month_of(d) -> Column:
    return F.month(col_of(d)).cast("int")


def dotted_date(d) -> Column:
    """``dd.MM.yyyy`` text, the German/Russian style (``CONVERT(varchar, d, 104)``)."""
    return F.date_format(col_of(d), "dd.MM.yyyy")


def month_name(d) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(col_of(d), "MMMM")


def quarter_of(d) -> Column:
    return F.quarter(col_of(d)).cast("int")


def year_third(d) -> Column:
    """Four-month period of the year, 1 to 3: ``ceil(month / 4)``."""
    return F.ceil(F.month(col_of(d)) / F.lit(4)).cast("int")


def days_before(as_of, days: int) -> Column:
    """``as_of - days``; ``as_of`` is a date literal or column."""
    base = as_date(as_of) if isinstance(as_of, (str, _dt.date)) else col_of(as_of)
    return F.date_sub(base, days)


def date_range_filter(d, start=None, end=None, *, start_inclusive=True, end_inclusive=True) -> Column:
    """A plain range predicate on a date column, which Parquet scans can push down."""
    c = col_of(d)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= as_date(start)) if start_inclusive else (c > as_date(start)))
    if end is not None:
        cond = cond & ((c <= as_date(end)) if end_inclusive else (c < as_date(end)))
    return cond
