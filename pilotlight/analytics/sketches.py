"""Approximate reports that shuffle fixed-size sketches instead of input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.times import (
    DAY,
    HOUR,
    MONDAY_OFFSET,
    WEEK,
    period_start,
    seconds_between,
    utc_date,
)
from pilotlight.operators.messages import decode_readings
from pilotlight.operators.periods import daily_readings
from pilotlight.schema import END

# A theta sketch of 2**14 hashes is exact up to that many keys, with about 0.8% error above that.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Keeps the count error of a frequent key below 0.1% of all records.
MAX_TRACKED_KEYS = 4000

# Length and offset from the epoch, in seconds.
GRAINS = {"hour": (HOUR, 0), "day": (DAY, 0), "week": (WEEK, MONDAY_OFFSET)}


def estimate_active_meters(records: DataFrame) -> DataFrame:
    """Estimate distinct message keys per hour, day and week by merging hourly sketches."""
    keyed = records.where(F.col("msg_key") != "")
    hourly_sketches = keyed.groupBy(
        period_start("received_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("records"),
        F.theta_sketch_agg("msg_key", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    periods = (
        F.struct(
            F.lit(name).alias("grain"),
            period_start("hour", *grain).alias("period_start"),
        )
        for name, grain in GRAINS.items()
    )
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    per_period = hourly_sketches.select("*", F.inline(F.array(*periods))).groupBy(
        "grain", "period_start"
    )
    return per_period.agg(
        F.sum("records").alias("record_count"),
        F.theta_sketch_estimate(merged_sketch).alias("meter_estimate"),
    )


def estimate_volume_quantiles(
    periods: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate volume percentiles across meters for each gas day."""
    per_day = daily_readings(periods).groupBy("gas_day")
    return per_day.agg(
        F.count("*").alias("reading_count"),
        *_approx_quantile_columns("volume", percentiles),
    )


def estimate_delivery_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from period end to topic arrival, per arrival day."""
    readings = decode_readings(records, [END]).dropna(subset=[END])
    lags = readings.withColumn("lag", seconds_between(END, "received_at"))
    return lags.groupBy(utc_date("received_at").alias("received_day")).agg(
        F.count("*").alias("record_count"),
        *_approx_quantile_columns("lag", percentiles),
        F.max("lag").alias("max_lag"),
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the keys whose estimated share of an hour's records is at least ``min_share``."""
    # Upper bound on the number of keys that can reach min_share, even with overestimated counts.
    k = F.lit(int(2 / min_share))
    top_keys = F.call_function(
        "approx_top_k", F.col("msg_key"), k, F.lit(MAX_TRACKED_KEYS)
    )
    hourly_top_keys = (
        records.dropna(subset=["msg_key"])
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(top_keys.alias("leaders"), F.count("*").alias("hour_records"))
    )
    counts = F.inline("leaders").alias("msg_key", "count_estimate")
    exploded = hourly_top_keys.select("hour_start", counts, "hour_records")
    return exploded.where(F.col("count_estimate") >= min_share * F.col("hour_records"))


def _approx_quantile_columns(column: str, percentiles: Sequence[int]) -> list[Column]:
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
