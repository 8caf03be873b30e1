"""Data-quality checks on the wide export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.operators.joins import salted_lookup
from pilotlight.operators.periods import (
    CALORIFIC_VALUE,
    CLOSING_INDEX,
    CONVERSION_FACTOR,
    DIAL_CAPACITY,
    ESTIMATED,
    OPENING_INDEX,
    PRESSURE_FACTOR,
    QUALITY,
    ROLLED_OVER,
    ROW_ID,
    get_latest_versions,
    daily_readings,
    has_positive_duration,
    split_skewed_meters,
)
from pilotlight.operators.running import max_before, with_running_aggregates
from pilotlight.schema import END, ENERGY, METER, RAW_VOLUME, START
from pilotlight.workspace import checkpoint

# Maximum absolute difference between a value and the one computed from its inputs.
INDEX_TOLERANCE = 0.005
FACTOR_TOLERANCE = 0.0001
ENERGY_TOLERANCE = 0.01


def find_gaps_and_overlaps(periods: DataFrame) -> DataFrame:
    """Return the gaps and overlaps between each meter's periods."""
    start = F.col(START)
    end = F.col(END)
    covered_until = F.col("covered")
    latest = (
        get_latest_versions(periods)
        .where(has_positive_duration())
        .drop("version_count")
    )
    with_coverage = with_running_aggregates(
        latest, [METER], [START, END], covered=max_before(end)
    )
    is_gap = start > covered_until
    return with_coverage.where(start != covered_until).select(
        ROW_ID,
        METER,
        F.when(is_gap, "gap").otherwise("overlap").alias("finding"),
        F.least(start, covered_until).alias("span_start"),
        F.when(is_gap, start).otherwise(F.least(covered_until, end)).alias("span_end"),
    )


def compute_implied_volume() -> Column:
    """Compute the volume from the opening and closing indexes, accounting for dial rollover."""
    rollover = F.when(F.col(ROLLED_OVER), DIAL_CAPACITY).otherwise(0)
    return F.col(CLOSING_INDEX) - F.col(OPENING_INDEX) + rollover


def check_index_continuity(periods: DataFrame) -> DataFrame:
    """Check each volume against its indexes, and each opening index against the previous closing.

    The previous closing index usually comes from the preceding row in the meter's history. A join
    is used only for overlapping periods and for skewed meters too large to sort in one task.
    """
    index_cols = OPENING_INDEX, CLOSING_INDEX, ROLLED_OVER, RAW_VOLUME
    volume_check = _check_tolerance(
        "volume", F.col(RAW_VOLUME), compute_implied_volume(), INDEX_TOLERANCE
    )
    opening_check = _check_tolerance(
        "opening", F.col(OPENING_INDEX), F.col("left_at"), INDEX_TOLERANCE
    )
    needs_lookup = F.col("seeks_closing")
    is_lookup_source = F.col("offers_closing")

    non_skewed, skewed = split_skewed_meters(
        periods.where(has_positive_duration()), *index_cols
    )
    non_skewed_latest = _with_previous_closing(
        get_latest_versions(non_skewed.repartition(METER), *index_cols)
    )
    skewed_latest = get_latest_versions(skewed, *index_cols).withColumns(
        {"seeks_closing": F.lit(True), "offers_closing": F.lit(True)}
    )
    latest = non_skewed_latest.unionByName(
        skewed_latest, allowMissingColumns=True
    ).drop("version_count")
    candidates = checkpoint(
        latest.where(
            volume_check.isNotNull()
            | opening_check.isNotNull()
            | needs_lookup
            | is_lookup_source
        )
    )

    unresolved = candidates.where(needs_lookup).drop("left_at")
    lookup_source = candidates.where(is_lookup_source)
    closing_indexes = lookup_source.groupBy(METER, END).agg(
        F.max_by(CLOSING_INDEX, START).alias("left_at")
    )
    joined = salted_lookup(
        unresolved, closing_indexes.withColumnRenamed(END, START), [METER, START]
    )
    findings = _get_failed_checks(candidates, volume_check, opening_check).unionByName(
        _get_failed_checks(joined, opening_check)
    )
    return findings.withColumn("expected", F.round("expected", 2))


def check_energy_conversion(periods: DataFrame) -> DataFrame:
    """Report conversion factors and energy values that are inconsistent with the row's inputs."""
    factor = F.col(CONVERSION_FACTOR)
    return _get_failed_checks(
        periods,
        _check_tolerance(
            "factor",
            factor,
            F.col(PRESSURE_FACTOR) * F.col(CALORIFIC_VALUE),
            FACTOR_TOLERANCE,
        ),
        _check_tolerance(
            "energy", F.col(ENERGY), F.col(RAW_VOLUME) * factor, ENERGY_TOLERANCE
        ),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every column."""
    value = F.col("value")
    string_values = F.array(
        *(_to_canonical_string(F.col(name), dtype) for name, dtype in rows.dtypes)
    )
    unpivoted = rows.select(
        F.posexplode(string_values).alias("place", "value"), F.lit(1).alias("weight")
    )
    # Add a zero-weight row per column so that every column is reported even if the table is empty.
    placeholders = rows.sparkSession.range(len(rows.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("weight")
    )
    per_value = unpivoted.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "place", value
    )
    value_counts = per_value.agg(F.sum("weight").alias("weight"))
    return value_counts.groupBy(
        F.lit(rows.columns)[F.col("place")].alias("column_name")
    ).agg(
        F.sum("weight").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("weight"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNull(), 0).otherwise(F.col("weight"))).alias(
            "top_value_count"
        ),
    )


def audit_sample(periods: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` readings per gas day and estimated flag.

    Readings are ranked by a hash of their row id, so the sample is uniform within each stratum
    and deterministic for a given seed.
    """
    stratum_cols = ["gas_day", "is_estimated"]
    is_estimated = F.col(QUALITY).eqNullSafe(ESTIMATED)
    readings = daily_readings(periods, QUALITY).withColumn("is_estimated", is_estimated)
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), ROW_ID), ROW_ID
    )
    sampled = readings.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= sample_size
    )
    stratum_sizes = readings.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw", "stratum_size", ROW_ID, METER
    )


def _with_previous_closing(periods: DataFrame) -> DataFrame:
    """Add ``left_at``, the previous period's closing index, if the two periods are contiguous.

    Also add two flags for the fallback join. ``seeks_closing`` is true if the previous period is
    not contiguous but some earlier period ends at or after this one's start. ``offers_closing`` is
    true if this period ends at or after the start of the period two rows ahead.
    """
    meter_window = Window.partitionBy(METER).orderBy(START, END)
    covered_until = F.max(END).over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = F.lag(END).over(meter_window) == F.col(START)
    return periods.select(
        "*",
        F.when(is_contiguous, F.lag(CLOSING_INDEX).over(meter_window)).alias("left_at"),
        (~is_contiguous & (covered_until >= F.col(START))).alias("seeks_closing"),
        (F.col(END) >= F.lead(START, 2).over(meter_window)).alias("offers_closing"),
    )


def _check_tolerance(
    name: str, found: Column, expected: Column, tolerance: float
) -> Column:
    """Return a finding struct, or null if the values are within ``tolerance`` or either is null."""
    finding = F.struct(
        F.lit(name).alias("check_name"),
        F.col(METER),
        found.alias("found"),
        expected.alias("expected"),
    )
    return F.when(F.abs(found - expected) > tolerance, finding)


def _get_failed_checks(rows: DataFrame, *checks: Column) -> DataFrame:
    return rows.select(ROW_ID, F.inline(F.array(*checks))).dropna(subset=["check_name"])


def _to_canonical_string(value: Column, kind: str) -> Column:
    """Cast to a string that preserves equality, even for DST-ambiguous timestamps and -0.0."""
    if kind == "timestamp":
        value = F.unix_micros(value)
    elif kind in ("float", "double"):
        value = value + 0.0
    return value.cast("string")
