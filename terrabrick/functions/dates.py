"""Date helpers: event windows, daily band names and month keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """Half-open [Y-01-01, (Y+1)-01-01)."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month offset, clamping the day to the month's length."""
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def event_windows(start: str | dt.date, end: str | dt.date,
                  before_months: int = 2, after_months: int = 1):
    """Before window [start - 2 months, start) and after window [end, end + 1 month)."""
    s, e = as_date(start), as_date(end)
    return (add_months(s, -before_months), s), (e, add_months(e, after_months))


def in_range(c: Column | str, start, end) -> Column:
    """Half-open range test start <= c < end, with literal bounds for pruning."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(start)) & (c < F.lit(end))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def band_name_for(date_col: Column) -> Column:
    """Daily band name ``dYYYY.MM.DD``."""
    return F.concat(F.lit("d"), F.date_format(date_col, "yyyy.MM.dd"))


def parse_band_date(name_col: Column) -> Column:
    """Date of a daily band name: strip the leading ``d``, read year.month.day."""
    return F.to_date(F.regexp_replace(name_col, r"^d", ""), "yyyy.MM.dd")
