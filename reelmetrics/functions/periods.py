"""Calendar labels and lookback predicates over viewing timestamps.

Viewing times are wall-clock ``timestamp_ntz`` values, so every label is taken from the
stored value with no time-zone shift.  Bounds are literals so that Catalyst pushes the
comparison into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO 'yyyy-MM-dd' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal; a Python datetime alone would become a zoned timestamp."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def day(ts: Column | str) -> Column:
    """Calendar date of the stored wall-clock time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd' text of the stored wall-clock time."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd")


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' text of the stored wall-clock time."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def iso_week_label(ts: Column | str) -> Column:
    """ISO week-numbering year, a hyphen and the two-digit ISO week, e.g. '2026-01'.

    Spark's datetime patterns have no ISO week-year letter, so the label is assembled from
    ``extract(YEAROFWEEK)`` and ``weekofyear``; NULL in gives NULL out.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), c).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(c).cast("string"), 2, "0"),
    )


def year_week_label(ts: Column | str) -> Column:
    """Calendar year written directly before the unpadded ISO week number, e.g. '20241'.

    This is the label of the stored weekly table: a week spanning New Year splits in two
    and distinct weeks can share a label.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.year(c).cast("string"), F.weekofyear(c).cast("string"))


def lookback_start(as_of: dt.date | str, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    d = as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def since_midnight(ts: Column | str, as_of: dt.date | str, days: int, inclusive: bool = True) -> Column:
    """At (or strictly after) midnight ``days`` days before ``as_of``; no upper bound."""
    c = F.col(ts) if isinstance(ts, str) else ts
    bound = ntz_literal(lookback_start(as_of, days))
    return c >= bound if inclusive else c > bound


def ended_within(end_date: Column | str, as_of: dt.date | str, days: int) -> Column:
    """On or after ``as_of - days`` and strictly before ``as_of``."""
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    d = as_date(as_of)
    return (c >= F.lit(d - dt.timedelta(days=days))) & (c < F.lit(d))


def ended_on_or_after(end_date: Column | str, as_of: dt.date | str, days: int) -> Column:
    """On or after ``as_of - days``, with no upper bound."""
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    return c >= F.lit(as_date(as_of) - dt.timedelta(days=days))
