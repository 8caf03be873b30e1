"""Multiplicative model of expected volume: a level per meter times a factor per gas day."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.constants import array_literal
from pilotlight.operators.periods import daily_readings
from pilotlight.schema import METER
from pilotlight.workspace import checkpoint

TOLERANCE = 1e-10
MAX_ITERATIONS = 2000
ANDERSON_HISTORY_SIZE = 40


def meter_day_factors(periods: DataFrame) -> DataFrame:
    """Return positive daily readings with ``expected_volume`` and the actual-to-expected ``ratio``.

    Expected volumes sum to the observed totals for every meter and every day, so a missing day is
    not treated as zero usage. Day factors are estimated by iterative proportional fitting, and
    meter levels follow from them in closed form. Each iteration runs one aggregation over meters
    grouped by their reporting days, and collects one value per calendar day to the driver.
    """
    positive_readings = daily_readings(periods).where(F.col("volume") > 0)
    readings = checkpoint(positive_readings.select(METER, "gas_day", "volume"))
    day_no = F.unix_date("gas_day")
    days, day_volumes = _collect_daily_values(
        readings.groupBy(day_no).agg(F.sum("volume"))
    )
    day_index = F.array_position(array_literal(days, "array<int>"), day_no) - 1
    readings = readings.withColumn("slot", day_index.cast("int"))

    meters = readings.groupBy(METER).agg(
        F.sort_array(F.collect_list("slot")).alias("slots"),
        F.sum("volume").alias("volume"),
    )
    reporting_patterns = checkpoint(
        meters.groupBy("slots").agg(F.sum("volume").alias("volume"))
    )

    def compute_log_residuals(log_factors: np.ndarray) -> np.ndarray:
        """Return the log ratio of observed to expected volume for each day."""
        factors = _to_factor_array(log_factors)
        factor_sum = F.aggregate(
            "slots", F.lit(0.0), lambda acc, index: acc + factors[index]
        )
        levels = reporting_patterns.select(
            "slots", (F.col("volume") / factor_sum).alias("level")
        )
        per_day = levels.select(F.explode("slots").alias("slot"), "level").groupBy(
            "slot"
        )
        _, level_sums = _collect_daily_values(per_day.agg(F.sum("level")))
        return np.log(day_volumes / level_sums) - log_factors

    fitted_factors = _to_factor_array(
        _solve_fixed_point(compute_log_residuals, len(days))
    )
    with_factors = readings.withColumn("factor", fitted_factors[F.col("slot")])
    meter_window = Window.partitionBy(METER)
    level = F.sum("volume").over(meter_window) / F.sum("factor").over(meter_window)
    expected = with_factors.withColumn("expected_volume", level * F.col("factor"))
    ratio = (F.col("volume") / F.col("expected_volume")).alias("ratio")
    return expected.select(METER, "gas_day", "volume", "expected_volume", ratio)


def _solve_fixed_point(
    residual_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Find the vector at which ``residual_fn`` is zero, using Anderson acceleration.

    Plain fixed-point iteration converges slowly when few meters link one date range to the next.
    Extrapolating from recent iterates avoids this. An accelerated step is rolled back if it more
    than doubles the residual norm.
    """
    x = np.zeros(size)
    iterates, steps = [], []
    for _ in range(MAX_ITERATIONS):
        step = residual_fn(x)
        if np.all(np.abs(step) <= TOLERANCE):
            return x
        if len(steps) > 1 and not np.linalg.norm(step) <= 2 * np.linalg.norm(steps[-1]):
            x = iterates[-1] + steps[-1]
            iterates = []
            steps = []
            continue
        iterates = [*iterates, x][-ANDERSON_HISTORY_SIZE:]
        steps = [*steps, step][-ANDERSON_HISTORY_SIZE:]
        x_deltas = np.diff(iterates, axis=0).T
        step_deltas = np.diff(steps, axis=0).T
        coefficients = np.linalg.lstsq(step_deltas, step, rcond=None)[0]
        x = x + step - np.clip((x_deltas + step_deltas) @ coefficients, -10, 10)
    raise RuntimeError(f"the day factors did not settle in {MAX_ITERATIONS} passes")


def _collect_daily_values(totals: DataFrame) -> tuple[list[int], np.ndarray]:
    """Collect a DataFrame with one row per day and return its days and values, sorted by day."""
    rows = sorted(totals.collect())
    return [day for day, _ in rows], np.array([value for _, value in rows])


def _to_factor_array(log_factors: np.ndarray) -> Column:
    return array_literal(np.exp(log_factors).tolist(), "array<double>")
