"""Monthly energy for billing and daily volume for settlement, computed from the wide export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.times import DAY, gas_day, gas_day_start, seconds_between
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.periods import (
    DAY_COUNT,
    DELIVERED_AT,
    FIRST_GAS_DAY,
    PERIOD_KEY,
    ROW_ID,
    VERSION_ORDER,
    covered_days,
    get_latest_versions,
    has_positive_duration,
)
from pilotlight.schema import END, ENERGY, METER, RAW_VOLUME, START
from pilotlight.workspace import checkpoint

# A bill is only restated if its energy changes by more than this many kWh.
RESTATEMENT_TOLERANCE = 0.0005


def compute_monthly_meter_energy(periods: DataFrame) -> DataFrame:
    """Sum energy per meter and gas month, prorating periods that span months by duration."""
    prorated = _split_by_gas_month(
        get_latest_versions(periods, ENERGY).dropna(subset=[ENERGY])
    )
    return prorated.groupBy(METER, "gas_month").agg(
        F.sum("energy").alias("energy"),
        F.count("*").alias("period_count"),
        (F.sum("seconds") / DAY).alias("covered_days"),
    )


def find_restatements(periods: DataFrame, billing_delay_days: int = 3) -> DataFrame:
    """Find meter-months whose energy has changed since they were billed.

    A month is billed ``billing_delay_days`` after it ends, using the versions delivered by then.
    ``late_periods`` counts the periods whose current version missed that cutoff.
    """
    billed_at = gas_day_start(
        F.date_add(F.add_months("gas_month", 1), billing_delay_days)
    )
    version = F.struct(*VERSION_ORDER, "energy")
    prorated = _split_by_gas_month(periods.dropna(subset=list(PERIOD_KEY)))
    per_period = prorated.groupBy(*PERIOD_KEY, "gas_month").agg(
        F.max(F.when(F.col(DELIVERED_AT) < billed_at, version)).alias("billed"),
        F.max(version).alias("current"),
    )
    per_month = per_period.groupBy(METER, "gas_month").agg(
        F.zeroifnull(F.sum("billed.energy")).alias("billed_energy"),
        F.zeroifnull(F.sum("current.energy")).alias("current_energy"),
        F.count_if(~F.col("current").eqNullSafe(F.col("billed"))).alias("late_periods"),
    )
    change = F.col("current_energy") - F.col("billed_energy")
    return per_month.where(F.abs(change) > RESTATEMENT_TOLERANCE).withColumn(
        "change", change
    )


def _split_by_gas_month(periods: DataFrame) -> DataFrame:
    """Explode periods by ``gas_month``, adding the overlap ``seconds`` and prorated ``energy``."""
    first_month, last_month = (
        F.trunc(gas_day(bound), "month") for bound in (START, END)
    )
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    overlap_seconds = seconds_between(
        F.greatest(START, gas_day_start("gas_month")),
        F.least(END, gas_day_start(F.add_months("gas_month", 1))),
    )
    energy = F.col(ENERGY) * (overlap_seconds / seconds_between(START, END))
    overlaps = periods.where(has_positive_duration()).withColumn(
        "gas_month", F.explode(months)
    )
    return overlaps.where(overlap_seconds > 0).withColumns(
        {"seconds": overlap_seconds, "energy": energy}
    )


def allocate_daily_volume(periods: DataFrame) -> DataFrame:
    """Allocate the volume of each multi-day period's latest version across its gas days.

    Each day is weighted by the mean volume of its single-day periods (``basis`` is ``profile``).
    If any day has no weight or all weights are zero, the volume is split equally (``even``).
    """
    day_count = F.col(DAY_COUNT)
    volume = F.col(RAW_VOLUME)
    latest = get_latest_versions(periods, FIRST_GAS_DAY, DAY_COUNT, RAW_VOLUME)
    valid = latest.where(F.col(FIRST_GAS_DAY).isNotNull() & (volume >= 0))
    valid = checkpoint(
        valid.select(ROW_ID, METER, FIRST_GAS_DAY, DAY_COUNT, RAW_VOLUME)
    )
    per_day = valid.where(day_count == 1).groupBy(F.col(FIRST_GAS_DAY).alias("gas_day"))
    period_days = valid.where(day_count > 1).withColumn(
        "gas_day", F.explode(covered_days())
    )

    period_window = Window.partitionBy(ROW_ID)
    total_weight = F.sum("weight").over(period_window)
    has_profile = (F.count("weight").over(period_window) == day_count) & (
        total_weight > 0
    )
    share = F.when(has_profile, F.col("weight") / total_weight).otherwise(1 / day_count)
    return lookup_join(
        period_days, per_day.agg(F.avg(volume).alias("weight")), ["gas_day"]
    ).select(
        ROW_ID,
        "gas_day",
        METER,
        F.when(has_profile, "profile").otherwise("even").alias("basis"),
        (volume * share).alias("volume"),
    )
