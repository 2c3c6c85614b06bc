"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 3600


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. All tables store times in UTC."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. A date maps to midnight, and ``None`` to the current UTC time."""
    return F.lit(str(value or utc_now())).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Create an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert to the time-zone-aware timestamp type that watermarks require, truncated to whole seconds."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def parse_date_int(date_int: Column) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid."""
    year = (date_int / 10000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(date_int.between(10_000_000, 99_999_999), midnight.cast("date"))
