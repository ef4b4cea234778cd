"""Fiscal calendar: years run 1 February to 31 January and are labelled like ``2026-27``.

The Column builders here are plain Spark expressions (they stay inside whole-stage codegen);
the scalar helpers turn a reporting day into the literal bounds that filters compare raw dates
with, so those filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.config import FISCAL_START_MONTH

# Upper-case English month abbreviations in calendar order, as month columns store them.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- scalar helpers (plain Python, once per job)

def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def fiscal_year_of(day: str | dt.date) -> int:
    d = as_date(day)
    return d.year if d.month >= FISCAL_START_MONTH else d.year - 1


def fiscal_year_start(day: str | dt.date) -> dt.date:
    """Latest 1 February on or before ``day``."""
    return dt.date(fiscal_year_of(day), FISCAL_START_MONTH, 1)


def fiscal_year_end(day: str | dt.date) -> dt.date:
    return add_months(fiscal_year_start(day), 12) - dt.timedelta(days=1)


def label_of_year(fy: int) -> str:
    return f"{fy}-{(fy + 1) % 100:02d}"


def fiscal_label(day: str | dt.date) -> str:
    return label_of_year(fiscal_year_of(day))


def year_of_label(label: str) -> int:
    return int(str(label)[:4])


def fiscal_month_number(day: str | dt.date) -> int:
    return (as_date(day).month - FISCAL_START_MONTH) % 12 + 1


def add_months(day: str | dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month end (29 February moves to the 28th)."""
    d = as_date(day)
    index = d.year * 12 + d.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def month_start(day: str | dt.date) -> dt.date:
    d = as_date(day)
    return dt.date(d.year, d.month, 1)


def previous_month_end(day: str | dt.date) -> dt.date:
    return month_start(day) - dt.timedelta(days=1)


def month_number_of_name(name: str) -> int:
    """Fiscal month number (Feb = 1) of a three-letter month name in any case."""
    calendar_month = MONTH_NAMES.index(str(name).strip().upper()) + 1
    return (calendar_month - FISCAL_START_MONTH) % 12 + 1


def month_index(fy: int, fiscal_month: int) -> int:
    """A running month count, so that differences between two months are plain subtraction."""
    return fy * 12 + fiscal_month


# ---------------------------------------------------------------- Column builders

def ntz(value: dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal without time zone, for comparing with timestamp_ntz columns.

    Built from text, so neither the session time zone nor the local zone of the Python process
    can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def fiscal_year(day: str | Column) -> Column:
    d = _c(day)
    return (F.year(d) - F.when(F.month(d) < FISCAL_START_MONTH, 1).otherwise(0)).cast("int")


def year_label(fy: Column) -> Column:
    return F.concat(fy.cast("string"), F.lit("-"), F.lpad(((fy + 1) % 100).cast("string"), 2, "0"))


def finyear(day: str | Column) -> Column:
    """Fiscal year label of a date, e.g. ``2026-27`` for any day from 2026-02-01 to 2027-01-31."""
    return year_label(fiscal_year(day))


def fiscal_month_no(day: str | Column) -> Column:
    """1 for February through 12 for January."""
    return (F.pmod(F.month(_c(day)) - FISCAL_START_MONTH, F.lit(12)) + 1).cast("int")


def month_short_name(day: str | Column) -> Column:
    """Upper-case three-letter English month name, e.g. ``OCT``."""
    return F.upper(F.date_format(_c(day), "MMM"))


def month_key(day: str | Column) -> Column:
    """Fiscal month key as an int: label without hyphen, then two-digit month (Oct 2026: 20262709)."""
    fy = fiscal_year(day)
    return F.concat(
        fy.cast("string"),
        F.lpad(((fy + 1) % 100).cast("string"), 2, "0"),
        F.lpad(fiscal_month_no(day).cast("string"), 2, "0"),
    ).cast("int")


def _name_to_fiscal_no_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTH_NAMES):
        pairs += [F.lit(name), F.lit((i + 1 - FISCAL_START_MONTH) % 12 + 1)]
    return F.create_map(*pairs)


def fiscal_month_no_of_name(month: str | Column) -> Column:
    """Fiscal month number of a stored month name such as ``Oct`` or ``SEP``; NULL if unknown."""
    return F.try_element_at(_name_to_fiscal_no_map(), F.upper(F.trim(_c(month)))).cast("int")


def month_key_of_label(finyear_col: str | Column, month: str | Column) -> Column:
    """Fiscal month key from a year label and a month name (``2026-27``, ``OCT`` -> 20262709)."""
    return F.concat(
        F.regexp_replace(_c(finyear_col), "-", ""),
        F.lpad(fiscal_month_no_of_name(month).cast("string"), 2, "0"),
    ).cast("int")


def month_index_of_key(key: str | Column) -> Column:
    """Running month count of a fiscal month key (see :func:`month_index`)."""
    k = _c(key).cast("int")
    return (F.floor(k / 10000).cast("int") * 12 + k % 100).cast("int")


def month_index_of_date(day: str | Column) -> Column:
    return fiscal_year(day) * 12 + fiscal_month_no(day)
