"""Date expressions. All dates are in UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def is_on_dates(timestamp: str, days: Iterable[date]) -> Column:
    """Check whether a timestamp column falls on any of the given dates.

    The redundant range predicate can be pushed down to Parquet to skip row groups.
    """
    days = sorted(days)
    if not days:
        return F.lit(False)
    start = start_of_day(days[0])
    end = start_of_day(days[-1] + timedelta(days=1))
    return (
        (F.col(timestamp) >= start)
        & (F.col(timestamp) < end)
        & utc_date(timestamp).isin(days)
    )


def format_date_code(day: date) -> str:
    """Format a date as the `yymmdd` code used in match file names."""
    return day.strftime("%y%m%d")


def previous_day_epoch_range(day: Column | str) -> tuple[Column, Column]:
    """Return the first and last epoch second of the UTC day before the given date."""
    end = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return end - SECONDS_PER_DAY, end - 1
