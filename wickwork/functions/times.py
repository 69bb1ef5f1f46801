"""Helpers for UTC ``timestamp_ntz`` values, warehouse date and time keys, and candle intervals.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert ``timestamp_ntz`` values through the session time
zone and give wrong results around DST transitions. This module uses plain arithmetic instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US
DAY_MS = DAY_US // 1000

# A candle interval is a positive integer followed by a unit: minutes, hours, days or weeks.
UNIT_US = {"m": MINUTE_US, "h": HOUR_US, "d": DAY_US, "w": WEEK_US}
INTERVAL_PATTERN = "0*[1-9][0-9]*[mhdw]"

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999
MAX_INTERVAL_US = 2**63 - 1


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds between two ``timestamp_ntz`` values."""
    return integer_divide(end - start, F.expr("interval '0.000001' second"))


def epoch_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``, returning null outside years 1 to 9999."""
    return F.timestamp_add(
        "MILLISECOND", F.when(millis.between(EARLIEST_MS, LATEST_MS), millis), _epoch()
    )


def midnight_millis(date: Column | str) -> Column:
    """Return epoch milliseconds at the start of a UTC date."""
    return F.unix_date(date).cast("bigint") * DAY_MS


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or T separator and optional fractional seconds; null if invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return (
        F.year(date).cast("bigint") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def datetime_key(time: Column) -> Column:
    """Convert a timestamp to a yyyyMMddHHmmssSSS integer key, truncating to milliseconds."""
    millis_in_minute = integer_divide(
        F.pmod(epoch_micros(time), F.lit(MINUTE_US)), 1000
    )
    return (
        date_key(time.cast("date")) * 10**9
        + F.hour(time) * 10**7
        + F.minute(time) * 10**5
        + millis_in_minute
    )


def date_key_from_time_key(datetime_id: Column) -> Column:
    """Extract the yyyyMMdd date key from a datetime key."""
    return integer_divide(datetime_id, 10**9)


def month_key(date: Column) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date) * 100 + F.month(date)


def interval_to_micros(label: str) -> int:
    """Convert a candle interval such as ``30m`` to microseconds. Months have no fixed length and are rejected."""
    if not re.fullmatch(INTERVAL_PATTERN, label):
        raise ValueError(
            f"{label!r} is not a positive whole number followed by m, h, d or w"
        )
    return int(label[:-1]) * UNIT_US[label[-1]]


def interval_micros(label: Column) -> Column:
    """Column version of :func:`interval_to_micros` that returns null for unsupported labels."""
    count = F.left(label, F.length(label) - 1).try_cast("bigint")
    unit_micros = F.create_map(
        *[F.lit(part) for item in UNIT_US.items() for part in item]
    )
    micros = F.try_multiply(count, unit_micros[F.right(label, F.lit(1))])
    return F.when(
        label.rlike(rf"\A{INTERVAL_PATTERN}\z"),
        F.coalesce(micros, F.lit(MAX_INTERVAL_US)),
    )
