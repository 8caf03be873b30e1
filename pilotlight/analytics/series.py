"""Time series analytics on daily volume per meter. Input is the wide export.

Windows are partitioned by meter, which is safe from skew: a meter has one daily reading per date.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pilotlight.functions.numbers import hundredths
from pilotlight.operators.periods import daily_readings
from pilotlight.schema import METER

# Relative tolerances for floating-point comparisons.
_GAIN_EPSILON = 1e-15
_DEVIATION_EPSILON = 1e-9


def meter_date_window() -> WindowSpec:
    """Return a window partitioned by meter and ordered by date, with range frames in days."""
    return Window.partitionBy(METER).orderBy("day_no")


def build_daily_series(periods: DataFrame, *columns: str) -> DataFrame:
    """Return the daily readings with ``day_no``, the sort key of :func:`meter_date_window`."""
    return daily_readings(periods, *columns).withColumn(
        "day_no", F.unix_date("gas_day")
    )


def fill_missing_days(periods: DataFrame) -> DataFrame:
    """Fill missing dates between each meter's first and last reading by linear interpolation."""
    volume, step = F.col("volume"), F.col("step")
    segments = build_daily_series(periods).withColumns(
        {
            "days": F.coalesce(
                F.lead("day_no").over(meter_date_window()) - F.col("day_no"), F.lit(1)
            ),
            "rise": F.lead(volume).over(meter_date_window()) - volume,
        }
    )
    interpolated = volume + F.col("rise") * step / F.col("days")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        METER,
        F.date_add("gas_day", step).alias("gas_day"),
        F.when(step > 0, interpolated).otherwise(volume).alias("volume"),
        (step > 0).alias("is_filled"),
    )


def rolling_week_volume(periods: DataFrame) -> DataFrame:
    """Compute each reading's 7-day rolling mean and the mean of the 7 days before that window."""
    week_window = meter_date_window().rangeBetween(-6, 0)
    previous_week_window = meter_date_window().rangeBetween(-13, -7)
    return build_daily_series(periods).select(
        METER,
        "gas_day",
        "volume",
        F.count("*").over(week_window).cast("int").alias("week_readings"),
        F.avg("volume").over(week_window).alias("week_mean"),
        F.avg("volume").over(previous_week_window).alias("previous_week_mean"),
    )


def compute_smoothed_volume(periods: DataFrame, weight: float = 0.3) -> DataFrame:
    """Apply exponential smoothing: ``weight * volume + (1 - weight) * previous_smoothed``.

    The recurrence is evaluated by recursive doubling. Each iteration covers twice as many earlier
    readings, until the weight of older readings underflows to zero.
    """
    if not 0 < weight <= 1:
        raise ValueError("weight must be above 0 and at most 1")
    is_first = F.row_number().over(meter_date_window()) == 1
    current_term = F.col("volume") * F.when(is_first, 1.0).otherwise(weight)
    series = build_daily_series(periods).withColumn("smoothed", current_term)
    lag_offset = 1
    while decay := (1 - weight) ** lag_offset:
        lagged_term = decay * F.lag("smoothed", lag_offset, 0.0).over(
            meter_date_window()
        )
        series = series.withColumn("smoothed", F.col("smoothed") + lagged_term)
        lag_offset *= 2
    return series.select(METER, "gas_day", "volume", "smoothed")


def detect_consumption_spikes(
    periods: DataFrame, history_days: int = 28, min_history: int = 14, factor: float = 3
) -> DataFrame:
    """Return readings above ``factor`` times the meter's median over the prior ``history_days``."""
    history = F.collect_list("amount").over(
        meter_date_window().rangeBetween(-history_days, -1)
    )
    series = build_daily_series(periods).withColumn("amount", hundredths("volume"))
    series = series.withColumn("history", history)

    count = F.size("history")
    sorted_history = F.sort_array("history")
    middle_values = (
        F.get(sorted_history, F.shiftright(index, 1)) for index in (count - 1, count)
    )
    median = sum(middle_values) / 2
    # Compare with the minimum first to skip the array sort for nearly all rows.
    is_candidate = (F.col("amount") > factor * F.array_min("history")) & (
        count >= min_history
    )
    return series.where(
        is_candidate & (F.col("amount") > factor * median) & (median > 0)
    ).select(
        METER,
        "gas_day",
        (F.col("amount") / 100).alias("volume"),
        (median / 100).alias("usual_volume"),
        count.alias("history_count"),
    )


def detect_stalled_meters(periods: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive zero-volume days, with the last positive volume before each run."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    cumulative_window = meter_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series = build_daily_series(periods).withColumn(
        "volume_before", F.last(positive_volume, True).over(cumulative_window)
    )
    run_id = F.col("day_no") - F.row_number().over(meter_date_window())
    runs = (
        series.where(F.col("volume") == 0)
        .withColumn("run", run_id)
        .groupBy(METER, "run")
        .agg(
            F.min("gas_day").alias("first_day"),
            F.max("gas_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("volume_before").alias("volume_before"),
        )
    )
    return runs.where(F.col("day_count") >= min_days).drop("run")


def detect_level_shifts(
    periods: DataFrame, min_readings: int = 28, min_segment_size: int = 7
) -> DataFrame:
    """Find the single change point per meter that minimizes the within-segment squared error.

    This is equivalent to maximizing the between-segment sum of squares, which needs only a running
    sum. Ties are broken by the earliest date.
    """
    meter_window = Window.partitionBy(METER)
    preceding_window = meter_date_window().rowsBetween(Window.unboundedPreceding, -1)
    series = build_daily_series(periods).withColumn("amount", hundredths("volume"))
    splits = series.select(
        METER,
        "gas_day",
        F.count("*").over(preceding_window).alias("count_before"),
        F.sum("amount").over(preceding_window).alias("sum_before"),
        F.count("*").over(meter_window).alias("reading_count"),
        F.sum("amount").over(meter_window).alias("sum_all"),
    )
    count_before = F.col("count_before")
    sum_before = F.col("sum_before")
    count_after = F.col("reading_count") - count_before
    sum_after = F.col("sum_all") - sum_before
    contrast = sum_before * count_after - sum_after * count_before
    scored = (
        splits.where(F.least(count_before, count_after) >= min_segment_size)
        .where(F.col("reading_count") >= min_readings)
        .withColumn("gain", contrast * contrast / (count_before * count_after))
        .withColumn(
            "is_best",
            F.col("gain") >= F.max("gain").over(meter_window) * (1 - _GAIN_EPSILON),
        )
    )
    shift = F.struct(
        F.col("gas_day").alias("shift_day"),
        (sum_before / count_before / 100).alias("mean_before"),
        (sum_after / count_after / 100).alias("mean_after"),
        "reading_count",
    )
    earliest = scored.where("is_best").groupBy(METER).agg(F.min(shift).alias("shift"))
    return earliest.select(METER, "shift.*")


def compute_clipped_baselines(periods: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute each meter's mean and standard deviation after sigma clipping to convergence."""

    def clip(state: Column, iteration: Column) -> Column:
        inliers = state["kept"]

        def remove_outliers(mean: Column, stddev: Column) -> Column:
            threshold = num_stddevs * stddev * (1 + _DEVIATION_EPSILON)
            return F.filter(inliers, lambda value: F.abs(value - mean) <= threshold)

        next_state = F.struct(
            _apply_with_moments(inliers, remove_outliers).alias("kept"),
            F.size(inliers).alias("size_before"),
            iteration.alias("removals"),
        )
        return F.when(F.size(inliers) < state["size_before"], next_state).otherwise(
            state
        )

    volumes = F.col("volumes")
    inliers = F.col("state.kept")
    initial_state = F.struct(
        volumes.cast("array<double>").alias("kept"),
        (F.size(volumes) + 1).alias("size_before"),
        F.lit(0).alias("removals"),
    )
    per_meter = daily_readings(periods).groupBy(METER)
    converged = per_meter.agg(
        F.sort_array(F.collect_list("volume")).alias("volumes")
    ).withColumn(
        "state", F.aggregate(F.sequence(F.lit(0), F.size(volumes)), initial_state, clip)
    )
    is_constant = F.array_min(inliers) == F.array_max(inliers)
    return converged.select(
        METER,
        F.size(inliers).cast("bigint").alias("kept_count"),
        (F.size(volumes) - F.size(inliers)).cast("bigint").alias("removed_count"),
        F.col("state.removals").alias("round_count"),
        _apply_with_moments(inliers, lambda mean, _: mean).alias("baseline"),
        _apply_with_moments(
            inliers, lambda _, stddev: F.when(is_constant, 0.0).otherwise(stddev)
        ).alias("deviation"),
    )


def _apply_with_moments(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to an array's mean and population standard deviation, each computed once."""
    count = F.size(values)

    def finalize(total: Column) -> Column:
        mean = total / count
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, value: acc + (value - mean) * (value - mean),
            lambda sum_squares: func(mean, F.sqrt(sum_squares / count)),
        )

    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value, finalize)
