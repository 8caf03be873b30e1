"""Parsing, bucketing and printing of instants. Text that does not parse gives null."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Lengths in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A gas day runs from 06:00 to 06:00 UTC and bears its first date.
GAS_DAY_OFFSET = 6 * HOUR
# The epoch fell on a Thursday, so the first Monday came four days later.
MONDAY_OFFSET = 4 * DAY

# How the CSV exports write the bounds of a period.
EXPORT_TIME_PATTERN = "dd/MM/yyyy HH:mm"

# JSON options under which an instant keeps its microseconds.
EXACT_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE_PATTERN}\z"
_ALERT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d+)?"


def parse_time(
    text: Column, pattern: str = EXPORT_TIME_PATTERN, zone: str = "UTC"
) -> Column:
    """Read a wall-clock time in ``zone``; every digit of the numeric ``pattern`` must be there."""
    shape = re.sub("[yMdHmsS]", "[0-9]", re.escape(pattern.replace("'", "")))
    shape = shape.replace("[0-9]" * 4, "(?!0000)[0-9]{4}", 1)
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(f" {zone}")), F.lit(f"{pattern} VV")
    )
    return F.when(text.rlike(rf"\A{shape}\z"), parsed)


def parse_iso_instant(text: Column) -> Column:
    """Read an ISO time that ends in ``Z`` or an offset, as JSON readings carry."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp")


def parse_alert_time(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` with optional fraction and offset; without one it is UTC."""
    bare = F.trim(text)
    zoned = F.when(
        bare.rlike(rf"{_ALERT_TIMESTAMP_PATTERN}\z"), F.concat(bare, F.lit("Z"))
    )
    return zoned.when(
        bare.rlike(rf"{_ALERT_TIMESTAMP_PATTERN}{_ZONE_PATTERN}\z"), bare
    ).try_cast("timestamp")


def period_number(time: Column | str, seconds: int, offset: int = 0) -> Column:
    """Which period of ``seconds`` holds ``time``, counting from ``offset`` after the epoch."""
    return F.floor((F.unix_seconds(time) - offset) / seconds)


def period_start(time: Column | str, seconds: int, offset: int = 0) -> Column:
    """The start of the period that :func:`period_number` names."""
    return F.timestamp_seconds(period_number(time, seconds, offset) * seconds + offset)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """The instant ``seconds`` of elapsed time after ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed seconds, with their fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def gas_day(time: Column | str) -> Column:
    """The gas day of an instant."""
    return F.date_from_unix_date(period_number(time, DAY, GAS_DAY_OFFSET).cast("int"))


def gas_day_start(day: Column | str) -> Column:
    """The instant at which a gas day begins."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY + GAS_DAY_OFFSET)


def collect_epoch_days(day: Column | str) -> Column:
    """Aggregate the distinct dates as days since the epoch, which Python can hold for any year."""
    return F.collect_set(F.unix_date(day))


def is_in_epoch_days(day: str, numbers: Iterable[int]) -> Column:
    """A filter for the dates that :func:`day_numbers` found, simple enough to reach a scan."""
    return F.col(day).isin([F.date_from_unix_date(F.lit(number)) for number in numbers])


def format_utc_timestamp(time: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, followed by its fraction if it has one."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def format_window_label(window: Column) -> Column:
    """A time window as reports name it: ``2024-01-01 00:00:10 - 2024-01-01 00:00:15``."""
    return F.concat_ws(
        " - ",
        format_utc_timestamp(window["start"]),
        format_utc_timestamp(window["end"]),
    )
