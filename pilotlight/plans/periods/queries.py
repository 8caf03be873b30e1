"""Tables, checks, reports and models over the recorded wide meter export."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.analytics import (
    billing,
    dials,
    id_recovery,
    network,
    period_checks,
    series,
    sketches,
)
from pilotlight.jobs import history, totals
from pilotlight.models import anomalies, classifiers, factors, forecast
from pilotlight.operators.periods import DELIVERED_AT
from pilotlight.plans.replay import Replay
from pilotlight.sources.recordings import meter_periods
from pilotlight.sources.tables import DataFrameSource

DELIVERY_TIME = datetime(2024, 3, 15, tzinfo=timezone.utc)
FIRST_CLASSIFIED_DAY = date(2024, 3, 11)
FIRST_FORECAST_DAY = date(2024, 3, 25)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current version of each meter period."""
    table = Replay(spark).table("current")
    history.store_current_readings(
        spark, DataFrameSource(meter_periods(spark, data_dir)), table
    )
    return table.read(spark)


def reading_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of each meter period for point-in-time queries."""
    table = Replay(spark).table("versions")
    history.store_version_history(
        spark, DataFrameSource(meter_periods(spark, data_dir)), table
    )
    return table.read(spark)


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, delivered_from: datetime = DELIVERY_TIME
) -> DataFrame:
    """Incrementally refresh the daily totals and return them with their previous values."""
    periods = meter_periods(spark, data_dir)
    table = Replay(spark).table("daily_totals")
    is_before_cutoff = (F.col(DELIVERED_AT) < delivered_from).eqNullSafe(True)
    initial_load = DataFrameSource(periods.where(is_before_cutoff))
    increment = DataFrameSource(periods.where(~is_before_cutoff))

    totals.refresh_daily_totals(spark, initial_load, table)
    previous_totals = table.read(spark).toDF(
        "gas_day", "previous_meter_count", "previous_energy"
    )
    refreshed_days = totals.refresh_daily_totals(
        spark, increment, table, history=initial_load
    )
    return (
        table.read(spark)
        .join(previous_totals, "gas_day", "left")
        .join(refreshed_days.withColumn("refreshed", F.lit(True)), "gas_day", "left")
        .fillna({"refreshed": False})
    )


def period_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between reading periods."""
    return period_checks.find_gaps_and_overlaps(meter_periods(spark, data_dir))


def index_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes and opening indexes that are inconsistent with the dial readings."""
    return period_checks.check_index_continuity(meter_periods(spark, data_dir))


def dial_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map periods onto a continuous index, distinguishing dial replacements from index errors."""
    return dials.compute_continuous_indexes(meter_periods(spark, data_dir))


def energy_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversion factors and energy values inconsistent with the rest of their row."""
    return period_checks.check_energy_conversion(meter_periods(spark, data_dir))


def wide_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, cardinality and most frequent value."""
    return period_checks.profile_columns(meter_periods(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 measured and 20 estimated readings per gas day for manual review."""
    return period_checks.audit_sample(meter_periods(spark, data_dir))


def recover_mangled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose id was corrupted by a spreadsheet, with the recovered meter id."""
    return id_recovery.recover_mangled_ids(meter_periods(spark, data_dir))


def monthly_meter_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's energy per gas month for billing."""
    return billing.compute_monthly_meter_energy(meter_periods(spark, data_dir))


def billing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter months whose energy was restated by readings delivered after billing."""
    return billing.find_restatements(meter_periods(spark, data_dir))


def profiled_daily_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each multi-day period's volume to its gas days, weighted by the load curve."""
    return billing.allocate_daily_volume(meter_periods(spark, data_dir))


def network_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up network volume and energy into daily, monthly and grand totals."""
    return network.compute_energy_rollup(meter_periods(spark, data_dir))


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers for each gas day."""
    return network.top_consumers(meter_periods(spark, data_dir))


def consumption_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily meters by total volume and compute their cumulative share."""
    return network.consumption_concentration(meter_periods(spark, data_dir))


def meter_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily meter's peak, load factor and consumption on the network's peak day."""
    return network.compute_meter_peak_load(meter_periods(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily meter's time series with missing days imputed."""
    return series.fill_missing_days(meter_periods(spark, data_dir))


def rolling_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's seven-day rolling mean with the previous week's."""
    return series.rolling_week_volume(meter_periods(spark, data_dir))


def smoothed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's exponentially smoothed daily volume."""
    return series.compute_smoothed_volume(meter_periods(spark, data_dir))


def consumption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a meter exceeded three times its baseline volume."""
    return series.detect_consumption_spikes(meter_periods(spark, data_dir))


def stalled_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of three or more consecutive days with zero consumption."""
    return series.detect_stalled_meters(meter_periods(spark, data_dir))


def consumption_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the largest level shift in each meter's consumption."""
    return series.detect_level_shifts(meter_periods(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's baseline daily volume, removing outliers until convergence."""
    return series.compute_clipped_baselines(meter_periods(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of meter volume for each gas day."""
    return sketches.estimate_volume_quantiles(meter_periods(spark, data_dir))


def meter_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the value expected from meter (size) and day (weather) factors."""
    return factors.meter_day_factors(meter_periods(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each meter's daily volume for one week."""
    return forecast.volume_forecast(meter_periods(spark, data_dir), first_day)


def estimated_reading_classifier(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_CLASSIFIED_DAY
) -> DataFrame:
    """Classify each recent reading as estimated or measured."""
    return classifiers.classify_estimates(meter_periods(spark, data_dir), first_day)


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters by an anomaly score that indicates possible tampering or faults."""
    return anomalies.compute_anomaly_scores(meter_periods(spark, data_dir))
