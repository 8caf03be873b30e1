"""Time window aggregations for batch and streaming DataFrames.

Windows are epoch-aligned and end-exclusive. Rows with a null timestamp are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    add_seconds,
    format_window_label,
)
from pilotlight.schema import CONVERTED_VOLUME, METER, RAW_VOLUME

# Volumes are reported every five seconds. A burst is more than two alerts per code in ten seconds.
VOLUME_WINDOW = "5 seconds"
BURST_WINDOW_SECONDS = 10
BURST_WINDOW = f"{BURST_WINDOW_SECONDS} seconds"
BURST_THRESHOLD = 2

# Key and columns of the volume report table.
REPORT_KEY = ("interval_timestamp", "pce")
REPORT_COLUMNS = (*REPORT_KEY, "total_volume")

_TWO_MILLENNIA = 730_485 * DAY


def combined_volume() -> Column:
    """Return raw plus converted volume; null, and so excluded from totals, if either is null."""
    return F.col(RAW_VOLUME) + F.col(CONVERTED_VOLUME)


def aggregate_volume(
    readings: DataFrame, time_col: str, window: str = VOLUME_WINDOW, *aggregates: Column
) -> DataFrame:
    """Compute ``record_count``, ``total_volume`` and ``aggregates`` per time window and meter."""
    return readings.groupBy(F.window(time_col, window), METER).agg(
        F.count("*").alias("record_count"),
        F.sum(combined_volume()).alias("total_volume"),
        *aggregates,
    )


def build_volume_report(
    totals: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Format totals as a report; ``columns`` may include ``window_start`` and ``record_count``."""
    derived_columns = {
        "interval_timestamp": format_window_label(F.col("window")),
        "window_start": F.col("window.start"),
        "pce": F.col(METER),
    }
    return totals.withColumns(derived_columns).select(*columns)


def count_alerts(alerts: DataFrame, window: str = BURST_WINDOW) -> DataFrame:
    """Compute ``alert_count`` per code and tumbling ``window`` of alert time, across all levels."""
    grouped = alerts.groupBy(F.window("alert_time", window), "code")
    return grouped.agg(F.count("*").alias("alert_count"))


def count_alerts_with_watermark(
    alerts: DataFrame, window: str, watermark_delay: str
) -> DataFrame:
    """Run :func:`count_alerts` on a stream, finalizing each window once the watermark passes it.

    Spark's initial watermark is 1970, which would drop older alerts even when they are not late.
    Timestamps are therefore shifted forward by a whole number of windows, about 2000 years. The
    shift is visible in the query progress but not in the output rows.
    """
    shift_seconds = _floor_to_window_multiple(
        alerts.sparkSession, _TWO_MILLENNIA, window
    )
    shifted = alerts.withColumn("alert_time", add_seconds("alert_time", shift_seconds))
    counts = count_alerts(shifted.withWatermark("alert_time", watermark_delay), window)
    bounds = (
        add_seconds(f"window.{bound}", -shift_seconds).alias(bound)
        for bound in ("start", "end")
    )
    return counts.withColumn("window", F.struct(*bounds))


def filter_bursts(counts: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Keep rows whose ``alert_count`` is strictly greater than ``threshold``."""
    return counts.where(F.col("alert_count") > threshold)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return df.select(*bounds, *(name for name in df.columns if name != "window"))


def _floor_to_window_multiple(spark: SparkSession, seconds: int, window: str) -> int:
    """Round ``seconds`` down to a whole-second multiple of the ``window`` duration."""
    epoch = spark.sql("VALUES (timestamp_seconds(0)) AS epoch(instant)")
    first_window = epoch.select(F.window("instant", window))
    (window_micros,) = first_window.select(F.unix_micros("window.end")).first()
    return seconds - seconds % (
        math.lcm(window_micros, MICROS_PER_SECOND) // MICROS_PER_SECOND
    )
