"""Calendar arithmetic on epoch seconds, in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
# Client clocks are not validated, so a timestamp can be any 64-bit integer.
EARLIEST, LATEST = -(2**63), 2**63 - 1


def period_index(seconds: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second period containing a time; negative before 1970."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.call_function("div", seconds, F.lit(width)) - (seconds % width < 0).cast(
        "long"
    )


def overlapping_periods(start: Column | str, end: Column | str, width: int) -> Column:
    """Return the indices of all ``width``-second periods that overlap a closed interval."""
    return F.sequence(period_index(start, width), period_index(end, width))


def period_start(index: Column | str, width: int) -> Column:
    """Return the first epoch second of a period, clamped to the 64-bit range."""
    index = F.col(index) if isinstance(index, str) else index
    overflow_bound = F.when(index < 0, EARLIEST).when(index > 0, LATEST)
    return F.coalesce(F.try_multiply(index, F.lit(width)), overflow_bound)


def saturating_add_seconds(seconds: Column | str, offset: int) -> Column:
    """Add ``offset`` seconds to a non-null timestamp, clamping the result to the 64-bit range."""
    return F.coalesce(
        F.try_add(seconds, F.lit(offset)), F.lit(LATEST if offset > 0 else EARLIEST)
    )


def epoch_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / DAY).try_cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def start_of_day_epoch(date: dt.date) -> int:
    """Return the first epoch second of a UTC date."""
    return (date - dt.date(1970, 1, 1)).days * DAY
