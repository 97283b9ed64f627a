"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    col = F.col(d) if isinstance(d, str) else d
    return F.trunc(col, "month")


def week_monday(d: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    col = F.col(d) if isinstance(d, str) else d
    # dayofweek: Sunday = 1, Monday = 2, ..., Saturday = 7
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))
