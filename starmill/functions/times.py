"""Time arithmetic on ``timestamp_ntz`` values that represent UTC.

Unlike Spark's ``date_trunc`` and ``timestampdiff``, these functions ignore the session time zone.
Timestamps collected from data are stored as epoch microseconds because ``datetime`` stops at year 9999.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamps are signed 64-bit microsecond counts, which limits their range on either side of the epoch.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal without any time zone conversion."""
    return F.lit(dt and dt.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its month, or return null if that precedes the minimum timestamp."""
    return F.trunc(timestamp.cast("date"), "month").try_cast("timestamp_ntz")


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated toward zero to whole seconds. Null if out of range."""
    seconds = _integer_divide(millis, 1000)
    return F.timestamp_add(
        "SECOND",
        F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, seconds),
        timestamp_literal(EPOCH),
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return (
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(19, 6)") * 10**6
    ).cast("bigint")


def from_epoch_micros(micros: int | None) -> Column:
    """Convert epoch microseconds to a constant timestamp column. The inverse of ``epoch_micros``."""
    return F.timestamp_add(
        "MICROSECOND", F.lit(micros).cast("bigint"), timestamp_literal(EPOCH)
    )


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole ``unit`` intervals between two timestamps; negative if ``end`` precedes ``start``."""
    return _integer_divide(
        epoch_micros(end).cast("decimal(20, 0)") - epoch_micros(start),
        unit // MICROSECOND,
    )


def shift_month(dt: datetime, months: int) -> datetime:
    """Return the start of the month that is ``months`` months after ``dt``."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    return datetime(year, month + 1, 1)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
