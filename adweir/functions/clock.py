"""Date and time expressions for timezone-naive timestamps.

``date_trunc`` and ``unix_timestamp`` would interpret these timestamps in the session time zone
and shift them around daylight-saving transitions, so these helpers avoid both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_add, unix_date

UNDATED_PARTITION = "undated"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def event_day(time_col: str = "time") -> Column:
    """Extract the date from a timestamp column."""
    return col(time_col).cast("date")


def event_hour(time_col: str = "time") -> Column:
    """Extract the hour (0 to 23) from a timestamp column."""
    return F.hour(time_col)


def day_and_hour(time_col: str = "time") -> list[Column]:
    """Return the ``day`` and ``hour`` grouping columns for hourly reports."""
    return [event_day(time_col).alias("day"), event_hour(time_col).alias("hour")]


def day_partition_value(time_col: str = "time") -> Column:
    """Return the date as a partition value, or ``UNDATED_PARTITION`` for null timestamps."""
    return coalesce(event_day(time_col).cast("string"), lit(UNDATED_PARTITION))


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Convert a date and hour to hours since the Unix epoch, assuming 24-hour days."""
    return unix_date(day).cast("bigint") * 24 + hour


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_add(
        "HOUR", epoch_hour, timestamp_ntz_literal(datetime(1970, 1, 1))
    )
