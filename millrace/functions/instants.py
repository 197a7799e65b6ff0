"""Timestamp conversion and UTC date and hour truncation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_MAX_MILLIS = (2**63 - 1 - _MICROS_PER_DAY) // 1000


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp without losing precision. Return null if out of range."""
    return F.when(
        F.col(millis).between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis)
    )


def _truncate_micros(timestamp: Column | str, interval_micros: int) -> Column:
    return F.unix_micros(timestamp) - F.pmod(
        F.unix_micros(timestamp), F.lit(interval_micros)
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_micros(_truncate_micros(timestamp, _MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = F.call_function(
        "div", _truncate_micros(timestamp, _MICROS_PER_DAY), F.lit(_MICROS_PER_DAY)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))
