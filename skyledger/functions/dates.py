"""Date and timestamp helpers. All are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    month,
    quarter,
    when,
    year,
)

DAYS_IN_LEAP_YEAR = 366

# A load looks back about a quarter, so it rewrites two or three quarterly partitions regardless of table age. Earlier years
# were final before the first daily load and use yearly partitions to reduce file count. Stored tables depend on this value.
QUARTERLY_PARTITION_START_YEAR = 2026


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return as_utc(datetime.now(UTC)).replace(microsecond=0)


def epoch_micros(moment: datetime) -> int:
    return (as_utc(moment) - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def utc_literal(moment: datetime) -> Column:
    """Return ``moment`` as a UTC ``timestamp_ntz`` literal. A plain literal would depend on the system time zone."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(20, 6)")


def matches_any_timestamp(timestamp_col: str, timestamps: Iterable[datetime]) -> Column:
    return col(timestamp_col).isin(*map(utc_literal, timestamps))


def is_on_or_after(date: str, start_epoch_day: int | None) -> Column:
    """Return whether ``date`` is on or after ``start_epoch_day`` (days since 1970). Always true if that is None."""
    return (
        lit(True)
        if start_epoch_day is None
        else col(date) >= date_from_unix_date(lit(start_epoch_day))
    )


def part_of(date: Column | str) -> Column:
    """Return a date's partition key in a daily table, e.g. 20263 for Q3 2026 or 20180 for all of 2018."""
    return year(date) * 10 + when(
        year(date) >= QUARTERLY_PARTITION_START_YEAR, quarter(date)
    ).otherwise(0)


def calendar_day(date: Column | str) -> Column:
    """Return the day of year on a leap-year calendar, so that 1 March is always 61."""
    return dayofyear(make_date(lit(2000), month(date), dayofmonth(date)))


def years_since_2020(date: Column | str) -> Column:
    """Return fractional years since 2020-01-01, using a 365.25-day year."""
    return datediff(date, lit("2020-01-01").cast("date")) / 365.25
