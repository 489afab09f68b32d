"""Instants, epochs, dates and the report window."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC,
# the range of Spark timestamps. Epochs outside it give a null timestamp.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

# Partition column of stored observations: the UTC date of the reading.
DATE_COLUMN = "obs_date"


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp; null when null or outside the timestamp range."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def on_dates(rows: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Rows of the UTC dates from ``lo`` to ``hi``, where ``rows`` is partitioned by date; else all rows.

    It comes beside a filter on the readings' times, so that a scan skips the other dates' files.
    """
    if DATE_COLUMN not in rows.columns:
        return rows
    first, last = (to_instant(t).date() for t in (lo, hi))
    return rows.where(F.col(DATE_COLUMN).between(F.lit(first), F.lit(last)))


def local_date(ts: Column | str, tz: str) -> Column:
    """The calendar date of an instant on the wall clock of zone ``tz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(F.from_utc_timestamp(ts, tz))


def local_midnight(day: Column | str, tz: str) -> Column:
    """The instant at which calendar date ``day`` starts in zone ``tz``."""
    day = F.col(day) if isinstance(day, str) else day
    wall = F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
    return F.to_utc_timestamp(wall, tz)


def to_instant(value: datetime | date | str, tz: str = "UTC") -> datetime:
    """A parameter as an aware UTC datetime; naive values are read in ``tz``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(tz))
    return value.astimezone(timezone.utc)


def to_date(value: date | datetime | str) -> date:
    """A date parameter given as a date, datetime or ISO text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.fromisoformat(value).date()


def day_window(day: date, tz: str = "UTC", start_hour: int = 6, end_hour: int = 18) -> tuple[datetime, datetime]:
    """Both ends of a day's reporting hours as UTC instants.

    The day starts at local midnight in ``tz``; the ends lie that many elapsed
    hours later, so on a daylight-saving day they are not 06:00 and 18:00 on
    the wall clock.
    """
    midnight = datetime.combine(day, time(), tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)
    return midnight + timedelta(hours=start_hour), midnight + timedelta(hours=end_hour)


def report_date(as_of: datetime | str | None = None, tz: str = "UTC") -> date:
    """The day a report run at ``as_of`` covers: the day before, in ``tz``."""
    instant = to_instant(as_of if as_of is not None else datetime.now(timezone.utc), tz)
    return instant.astimezone(ZoneInfo(tz)).date() - timedelta(days=1)


def report_window(as_of: datetime | str | None = None, tz: str = "UTC",
                  start_hour: int = 6, end_hour: int = 18) -> tuple[datetime, datetime]:
    """Reporting hours of the day before ``as_of`` (default: now), both ends included."""
    return day_window(report_date(as_of, tz), tz, start_hour, end_hour)
