"""Anomaly scoring to prioritize meters for inspection."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.analytics.period_checks import (
    ENERGY_TOLERANCE,
    INDEX_TOLERANCE,
    compute_implied_volume,
)
from pilotlight.analytics.series import meter_date_window
from pilotlight.functions.identifiers import names_one_meter
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.periods import (
    CONVERSION_FACTOR,
    DAY_COUNT,
    ESTIMATED,
    FIRST_GAS_DAY,
    QUALITY,
    ROW_ID,
    VERSION_ORDER,
    covered_days,
)
from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.schema import ENERGY, METER, RAW_VOLUME
from pilotlight.workspace import checkpoint

MIN_DAYS = 14

SIGNALS = (
    "level_drop",
    "erratic_use",
    "spikes",
    "stalled_days",
    "dial_mismatches",
    "energy_mismatches",
    "estimates",
    "missing_days",
)

# Added to relative volumes before taking logs, so a zero-volume day is an outlier but stays finite.
_FLOOR = 0.1


def compute_meter_signals(periods: DataFrame) -> DataFrame:
    """Compute anomaly signals per meter with a usable reading. Healthy meters are at or near zero.

    Daily rates are normalized by the meter's own mean and by the usage of daily-read meters on the
    same days, to control for size, site type and weather. Empty and malformed ids are excluded
    because they mix readings from many meters and do not identify a meter to inspect.
    """
    rate, is_daily = F.col("rate"), F.col("is_daily")
    mean_rate = F.avg(rate).over(
        Window.partitionBy(METER, F.when(is_daily, F.weekday("gas_day")))
    )
    meter_days = checkpoint(
        _expand_to_meter_days(periods).withColumns(
            {
                "relative": F.try_divide(rate, mean_rate),
                "third": F.ntile(3).over(meter_date_window()),
            }
        )
    )
    reference_rates = F.when(is_daily, F.col("relative")), F.col("relative")
    median_rate = F.coalesce(
        *(F.percentile_approx(relative, 0.5) for relative in reference_rates)
    )
    daily_baselines = meter_days.groupBy("day_no").agg(median_rate.alias("common"))
    period_baseline = F.avg("common").over(Window.partitionBy(METER, ROW_ID))
    residuals = lookup_join(meter_days, daily_baselines, ["day_no"]).withColumn(
        "surprise", F.log((F.col("relative") + _FLOOR) / (period_baseline + _FLOOR))
    )

    def fraction_where(condition: Column | str) -> Column:
        return F.count_if(condition) / F.count("*")

    def mean_residual(tercile: int) -> Column:
        return F.avg(F.when(F.col("third") == tercile, F.col("surprise")))

    days_spanned = F.max("day_no") - F.min("day_no") + 1
    return residuals.groupBy(METER).agg(
        F.count("*").alias("day_count"),
        (fraction_where(is_daily) > 0.5).alias("is_read_daily"),
        F.zeroifnull(mean_residual(1) - mean_residual(3)).alias("level_drop"),
        F.zeroifnull(F.stddev_pop("surprise")).alias("erratic_use"),
        fraction_where(F.col("surprise") > log(2)).alias("spikes"),
        fraction_where(rate == 0).alias("stalled_days"),
        fraction_where("is_off_dial").alias("dial_mismatches"),
        fraction_where("is_misbilled").alias("energy_mismatches"),
        fraction_where("is_estimated").alias("estimates"),
        (1 - F.count("*") / days_spanned).alias("missing_days"),
    )


def compute_anomaly_scores(periods: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the anomaly ``score``, ``main_signal`` and rank (``place``) of each valid meter id.

    Baselines are computed separately for daily-read meters and all others. Each signal becomes a
    z-score relative to the peer group's median, clipped below at zero, and the score is the L2 norm
    of those z-scores. Meters with fewer than ``min_days`` days of readings have too little data:
    they are flagged ``has_short_history`` and excluded from the baselines, and their score is
    scaled down in proportion to their day count, reaching 0 with no readings.
    """
    signals = checkpoint(compute_meter_signals(periods))
    peer_groups = signals.where(F.col("day_count") >= min_days).groupBy("is_read_daily")
    baselines = peer_groups.agg(
        F.array(*(F.percentile_approx(name, 0.5, 1000) for name in SIGNALS)).alias(
            "medians"
        ),
        F.array(*(F.stddev_pop(name) for name in SIGNALS)).alias("spreads"),
    )
    meters = periods.select(METER).where(names_one_meter(F.col(METER))).distinct()
    enriched = meters.join(
        lookup_join(signals, baselines, ["is_read_daily"]), METER, "left"
    )

    def clipped_z_score(index: int) -> Column:
        deviation = F.col(SIGNALS[index]) - F.col("medians")[index]
        return F.greatest(F.try_divide(deviation, F.col("spreads")[index]), F.lit(0.0))

    z_scores = [clipped_z_score(index) for index in range(len(SIGNALS))]
    history_weight = F.least(F.col("day_count") / min_days, F.lit(1.0))
    score = history_weight * F.sqrt(sum(z * z for z in z_scores))
    named_z_scores = (
        F.struct(z.alias("size"), F.lit(name).alias("name"))
        for z, name in zip(z_scores, SIGNALS)
    )
    scored = enriched.fillna({"day_count": 0}).select(
        METER,
        score.alias("score"),
        F.when(score > 0, F.greatest(*named_z_scores)["name"]).alias("main_signal"),
        (F.col("day_count") < min_days).alias("has_short_history"),
        "is_read_daily",
        "day_count",
        *SIGNALS,
    )
    with_sort_key = scored.withColumn("descending", -F.col("score"))
    ranked = with_running_aggregates(
        with_sort_key, [], ["descending", METER], ahead=sum_before(F.lit(1))
    )
    return ranked.select(
        METER, (F.zeroifnull("ahead") + 1).alias("place"), *scored.columns[1:]
    )


def _expand_to_meter_days(periods: DataFrame) -> DataFrame:
    """Return one row per meter and gas day, from the shortest covering period's latest version."""
    volume = F.col(RAW_VOLUME)
    valid_periods = periods.where(
        names_one_meter(F.col(METER)) & (F.col(DAY_COUNT) >= 1)
    )
    is_misbilled = (
        F.abs(F.col(ENERGY) - volume * F.col(CONVERSION_FACTOR)) > ENERGY_TOLERANCE
    )
    versions = valid_periods.dropna(subset=[FIRST_GAS_DAY]).select(
        METER,
        F.explode(covered_days()).alias("gas_day"),
        (-F.col(DAY_COUNT)).alias("shortness"),
        *VERSION_ORDER,
        (volume / F.col(DAY_COUNT)).alias("rate"),
        (F.col(DAY_COUNT) == 1).alias("is_daily"),
        (F.abs(volume - compute_implied_volume()) > INDEX_TOLERANCE).alias(
            "is_off_dial"
        ),
        is_misbilled.alias("is_misbilled"),
        (F.col(QUALITY) == ESTIMATED).alias("is_estimated"),
    )
    latest = last_per_key(versions, [METER, "gas_day"], ["shortness", *VERSION_ORDER])
    return latest.where(F.col("rate") >= 0).withColumn("day_no", F.unix_date("gas_day"))
