"""Decode, filter and format alerts. Works on both batch and streaming DataFrames.

Example producer payload: ``"2024-03-26 08:15:10.250000", "HIGH", "300", "battery low "``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.delimited import (
    null_if_empty,
    split_fields,
    strip_quotes,
    unquote,
)
from pilotlight.functions.times import parse_alert_time, format_utc_timestamp
from pilotlight.operators.projection import with_columns_once
from pilotlight.schema import ALERT_FIELDS, CRITICAL

# Format sent to subscribers: time, code and message; or window start, code and count.
OUTPUT_LINE_FORMAT = "%s,%s,%s"


def payload_without_quotes() -> Column:
    """Return the payload as a string with all double quotes removed."""
    return strip_quotes(F.col("payload").cast("string"))


def decode_alerts(records: DataFrame) -> DataFrame:
    """Add the four alert fields by removing quotes and splitting on every comma.

    Padding is kept and a comma truncates the message, as subscribers of the routed topics expect.
    """
    fields = F.split(payload_without_quotes(), ",", len(ALERT_FIELDS) + 1)
    values = [F.get("_pieces", index) for index in range(len(ALERT_FIELDS))]
    return _with_alert_fields(records, fields, values)


def decode_quoted_alerts(records: DataFrame) -> DataFrame:
    """Add the four alert fields using quote-aware parsing. Fields are trimmed and null if empty."""
    fields = split_fields(F.col("payload").cast("string"), ",", padded=True)
    values = [
        null_if_empty(F.trim(unquote(F.trim(F.get("_pieces", index)))))
        for index in range(len(ALERT_FIELDS))
    ]
    return _with_alert_fields(records, fields, values)


def usable_alerts(records: DataFrame) -> DataFrame:
    """Return alerts that have a timestamp and a code, with fields trimmed and level uppercased."""
    normalized = {
        "level": normalize_level(),
        "code": F.trim("code"),
        "message": F.trim("message"),
    }
    alerts = decode_alerts(records).withColumns(normalized)
    return alerts.where(F.col("alert_time").isNotNull() & (F.col("code") != ""))


def normalize_level() -> Column:
    """Trim and uppercase the alert level."""
    return F.upper(F.trim("level"))


def filter_by_level(
    alerts: DataFrame, levels: Sequence[str] = (CRITICAL,)
) -> DataFrame:
    """Filter alerts to the given levels, ignoring case and spaces around the alert's level."""
    return alerts.where(normalize_level().isin(*(level.upper() for level in levels)))


def format_critical_messages(
    alerts: DataFrame, readable_times: bool = False
) -> DataFrame:
    """Format alerts as keyless ``time,code,message`` messages."""
    return _format_messages(alerts, F.col("alert_time"), "message", readable_times)


def format_burst_messages(counts: DataFrame, readable_times: bool = False) -> DataFrame:
    """Format counts per window and code as keyless ``window start,code,count`` messages."""
    return _format_messages(
        counts, F.col("window.start"), "alert_count", readable_times
    )


def _with_alert_fields(
    records: DataFrame, fields: Column, values: Sequence[Column]
) -> DataFrame:
    raw_alerts = with_columns_once(records, _pieces=fields).withColumns(
        dict(zip(ALERT_FIELDS, values))
    )
    alerts = with_columns_once(
        raw_alerts, alert_time=parse_alert_time(F.col("alert_time"))
    )
    return alerts.drop("_pieces")


def _format_messages(
    df: DataFrame, time: Column, value_col: str, readable_times: bool
) -> DataFrame:
    """Format times as epoch microseconds unless ``readable_times``, and nulls as ``null``."""
    output_time = format_utc_timestamp(time) if readable_times else F.unix_micros(time)
    return df.select(
        F.format_string(OUTPUT_LINE_FORMAT, output_time, "code", value_col).alias(
            "payload"
        )
    )
