"""Detect partition outages in the reading topic and the hourly readings missed during them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
)
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.messages import decode_readings
from pilotlight.operators.spans import aggregate_event_spans
from pilotlight.schema import END, METER, START
from pilotlight.workspace import checkpoint, measured_checkpoint

OUTAGE_SECONDS = 5 * MINUTE

_PARTITION = "topic_partition"
_OUTAGE_KEY = [_PARTITION, "silent_since"]


def topic_outages(
    records: DataFrame, max_gap_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find partition outages longer than ``max_gap_seconds``, with ``missing_hours`` per meter.

    An outage still ongoing at the topic's latest record has a null ``resumed_at``. An outage with
    no missing readings produces a single row with a null meter.
    """
    outages, hour_range = measured_checkpoint(
        _find_partition_outages(records, max_gap_seconds),
        first=F.min("first_hour"),
        last=F.max("last_hour"),
    )
    gaps = _find_missing_hours(records).withColumns(
        {
            "hole_first": F.greatest("hole_first", F.lit(hour_range["first"] or 0)),
            "hole_last": F.least("hole_last", F.lit(hour_range["last"] or 0)),
        }
    )
    # Bin this range join by day, since only a bounded number of outages fit in one day.
    per_day = _explode_by_day(outages, "first_hour", "last_hour").groupBy(
        _PARTITION, "day"
    )
    outage = F.struct("silent_since", "first_hour", "last_hour")
    daily_outages = per_day.agg(F.collect_list(outage).alias("outages"))
    joined = lookup_join(
        _explode_by_day(gaps, "hole_first", "hole_last"),
        daily_outages,
        [_PARTITION, "day"],
    )

    first = F.greatest("hole_first", "first_hour")
    last = F.least("hole_last", "last_hour")
    overlap_starts_on_day = (first <= last) & (_hour_to_day(first) == F.col("day"))
    overlaps = joined.select("*", F.inline("outages")).where(overlap_starts_on_day)
    missing = overlaps.groupBy(*_OUTAGE_KEY, METER).agg(
        F.sum(last - first + 1).alias("missing_hours")
    )
    without_loss = outages.join(
        missing.select(_OUTAGE_KEY).distinct(), _OUTAGE_KEY, "left_anti"
    )
    with_loss = lookup_join(missing, outages, _OUTAGE_KEY)
    combined = with_loss.unionByName(without_loss, allowMissingColumns=True).fillna(
        {"missing_hours": 0}
    )
    return combined.select(*_OUTAGE_KEY, "resumed_at", METER, "missing_hours")


def _find_partition_outages(records: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return each partition's outages with the first and last hour number they overlap."""
    spans, latest = measured_checkpoint(
        aggregate_event_spans(records, [_PARTITION], "received_at", max_gap_seconds),
        micros=F.unix_micros(F.max("span_end")),
    )
    resumed_at = F.lead("span_start").over(
        Window.partitionBy(_PARTITION).orderBy("span_start")
    )
    gaps = spans.select(_PARTITION, "span_end", resumed_at).toDF(
        *_OUTAGE_KEY, "resumed_at"
    )
    end_micros = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest["micros"]))
    is_outage = (
        end_micros - F.unix_micros("silent_since") > max_gap_seconds * MICROS_PER_SECOND
    )
    hour_bounds = {
        "first_hour": period_number("silent_since", HOUR),
        "last_hour": period_number(F.timestamp_micros(end_micros - 1), HOUR),
    }
    return gaps.where(is_outage).withColumns(hour_bounds)


def _find_missing_hours(records: DataFrame) -> DataFrame:
    """Find gaps in each meter's hourly readings, repeated for each partition with those readings."""
    hour_start = period_start(START, HOUR)
    is_hourly = (F.col(START) == hour_start) & (
        F.col(END) == add_seconds(hour_start, HOUR)
    )
    hourly = decode_readings(records, [METER, START, END]).where(
        (F.col(METER) != "") & is_hourly
    )
    meter_hours = hourly.select(
        METER, _PARTITION, period_number(START, HOUR).alias("hour")
    )
    distinct_hours = checkpoint(meter_hours.distinct())
    next_hour = F.lead("hour").over(Window.partitionBy(METER).orderBy("hour"))
    bounds = (F.col("hour") + 1).alias("hole_first"), (next_hour - 1).alias("hole_last")
    candidate_gaps = distinct_hours.select(METER, *bounds)
    gaps = candidate_gaps.where(F.col("hole_first") <= F.col("hole_last"))
    return gaps.join(distinct_hours.select(METER, _PARTITION).distinct(), METER)


def _explode_by_day(ranges: DataFrame, first_col: str, last_col: str) -> DataFrame:
    days = F.sequence(_hour_to_day(F.col(first_col)), _hour_to_day(F.col(last_col)))
    return ranges.where(F.col(first_col) <= F.col(last_col)).withColumn(
        "day", F.explode(days)
    )


def _hour_to_day(hour: Column) -> Column:
    return F.floor(hour / 24)
