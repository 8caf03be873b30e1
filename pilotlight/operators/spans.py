"""Gap-based sessionization of events and time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.times import period_number, add_seconds


def aggregate_event_spans(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events to one ``span_start`` and ``span_end`` per key and ``gap_seconds`` bucket.

    A span cannot contain a gap longer than ``gap_seconds``. Spans per key are bounded by the time
    range regardless of event count, which makes :func:`sessionize_spans` safe for skewed keys.
    """
    bucket = period_number(time_col, gap_seconds).alias("_cell")
    bounds = F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end")
    return events.groupBy(*key, bucket).agg(*bounds, *aggregates).drop("_cell")


def sessionize_spans(
    spans: DataFrame, key: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a session number, ``run_no``, incremented after each gap longer than ``gap_seconds``."""
    window = Window.partitionBy(*key).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "run_no", F.col("span_start") > add_seconds(max_previous_end, gap_seconds)
    )
    return flagged.withColumn("run_no", F.count_if("run_no").over(window))
