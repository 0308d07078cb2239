"""Time and calendar expressions.

All calendar expressions assume the session time zone is UTC (see
``chorus.session.use_utc``); local wall-clock values are derived explicitly
with ``from_utc_timestamp``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def as_instant(value: str | datetime) -> Column:
    """A timestamp literal for an ISO 8601 text or an aware datetime."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.astimezone(timezone.utc).isoformat()
    return F.to_timestamp(F.lit(value))


def days_before(as_of: str | datetime, days: int) -> Column:
    """The instant ``days`` whole days before ``as_of``."""
    return as_instant(as_of) - F.make_dt_interval(F.lit(days))


def since(ts: Column, as_of: str | datetime, days: int | None) -> Column:
    """Inclusive look-back predicate with no upper bound; true when ``days`` is None."""
    if days is None:
        return F.lit(True)
    return ts >= days_before(as_of, days)


def lookback(df, as_of: str | datetime | None, days: int | None, ts: str = "timestamp"):
    """Rows of ``df`` at or after ``as_of - days`` (all rows when ``days`` is None).

    When ``df`` carries the ``month`` partition column of a store, the bound is
    also applied to it, so Spark prunes whole month folders before reading.
    """
    if days is None:
        return df
    out = df.filter(since(F.col(ts), as_of, days))
    if "month" in df.columns:
        out = out.filter(F.col("month") >= F.date_format(days_before(as_of, days), "yyyy-MM"))
    return out


def hour_label(hour: Column) -> Column:
    """12-hour clock label of an hour 0-23: 12AM, 1AM .. 11AM, 12PM, 1PM .. 11PM."""
    h = hour.cast("int")
    return F.concat((F.pmod(h + 11, F.lit(12)) + 1).cast("string"),
                    F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def local_hour(ts: Column, tz: Column) -> Column:
    """Hour of the local wall clock in zone ``tz`` (an IANA name), DST applied."""
    return F.hour(F.from_utc_timestamp(ts, tz))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (floor of the microsecond difference)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def year_month(ts_or_date: Column) -> Column:
    return F.date_format(ts_or_date, "yyyy-MM")


def week_of_year_index(date: Column) -> Column:
    """0-based week index of a date: floor((day of year - 1) / 7)."""
    return F.floor((F.dayofyear(date) - 1) / 7).cast("bigint")
