"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from tallygrove.functions.names import ColumnOrName


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of the given duration."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, to_microseconds(duration))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, day)) / day.total_seconds()).cast("int")
    )
