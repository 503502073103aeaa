"""Column expressions for dates and instants.

UTC calendar parts are computed with integer arithmetic on epoch seconds, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z"


def epoch_day_number(seconds: Column) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-seconds value."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def epoch_to_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(epoch_day_number(seconds))


def epoch_to_instant(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def instant_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return epoch_day_number(F.unix_seconds(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(instant_day_number(ts))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_iso_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(instant_day_number(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def calendar_date(ts: Column) -> Column:
    """Calendar date of a site time (no zone)."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or a ``+hh:mm`` offset as an instant; null if it
    does not parse.  The offset is honoured, so the result is the true instant.
    A date, a time or an offset alone is not enough."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def instant_literal(text: str) -> Column:
    """A literal instant from ISO-8601 text (for parameters such as ``as_of``)."""
    return F.lit(text).cast("timestamp")


def format_day(ts: Column) -> Column:
    """Year-month-day text of a date or time."""
    return F.date_format(ts, "yyyy-MM-dd")
