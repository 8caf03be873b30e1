"""Operators for the wide meter export, which has one row per version of a meter's period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.running import find_skewed_keys
from pilotlight.schema import END, METER, RAW_VOLUME, START
from pilotlight.workspace import measured_checkpoint

# Columns of the wide export in addition to the seven reading fields.
ROW_ID = "row_id"
FIRST_GAS_DAY = "journee_gaziere"
DAY_COUNT = "nb_jours_gaziers"
OPENING_INDEX = "ard_index_brut_valeur_index"
CLOSING_INDEX = "arf_index_brut_valeur_index"
ROLLED_OVER = "flag_retour_zero"
QUALITY = "arf_qualite_releve"
REMARK = "arf_libelle_raison_releve"
PRESSURE_FACTOR = "coef_pta"
CALORIFIC_VALUE = "valeur_pcs"
CONVERSION_FACTOR = "coef_conversion"
STATUS = "statut_conso"
MODIFIED_AT = "date_derniere_modif_mesure"
DELIVERED_AT = "eca_date_creation"

# Quality codes, and the index at which a meter dial rolls over to zero.
MEASURED = 31
ESTIMATED = 32
DIAL_CAPACITY = 100_000

PERIOD_KEY = (METER, START, END)
VERSION_ORDER = (MODIFIED_AT, ROW_ID)

# Once a group reaches 4,096 rows, each window allocates task memory pages to buffer it. The
# threshold is lower to allow for the error from sampling one in ``PERIODS_PER_SAMPLE`` periods.
LONG_HISTORY_THRESHOLD = 3000
PERIODS_PER_SAMPLE = 32


def get_latest_versions(periods: DataFrame, *columns: str) -> DataFrame:
    """Return each period's latest version, with ``row_id``, ``columns`` and ``version_count``."""
    versions = periods.dropna(subset=list(PERIOD_KEY)).select(
        *PERIOD_KEY, *VERSION_ORDER, *columns
    )
    version_count = F.count("*").alias("version_count")
    return last_per_key(versions, PERIOD_KEY, VERSION_ORDER, version_count).drop(
        MODIFIED_AT
    )


def split_skewed_meters(
    periods: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split all period versions, with ``columns``, by meter into (non-skewed, skewed) DataFrames.

    Skewed meters have too many rows for one task. The others can be partitioned by meter, so that
    :func:`get_latest_versions` and windows over a meter's history share one shuffle.
    """
    versions = periods.dropna(subset=list(PERIOD_KEY)).select(
        *PERIOD_KEY, *VERSION_ORDER, *columns
    )
    versions, metrics = measured_checkpoint(versions, count=F.count("*"))
    is_skewed = F.col(METER).isin(find_skewed_keys(versions, METER, metrics["count"]))
    return versions.where(~is_skewed), versions.where(is_skewed)


def has_long_history(versions: DataFrame) -> bool:
    """Estimate whether any meter has more than ``LONG_HISTORY_THRESHOLD`` distinct periods."""
    period_hash = F.xxhash64(*PERIOD_KEY)
    sampled = versions.where(period_hash % PERIODS_PER_SAMPLE == 0)
    counts = sampled.groupBy(METER).agg(
        F.approx_count_distinct(period_hash).alias("probed")
    )
    return not counts.where(
        F.col("probed") * PERIODS_PER_SAMPLE > LONG_HISTORY_THRESHOLD
    ).isEmpty()


def has_positive_duration() -> Column:
    """Check whether a period ends after it starts."""
    return F.col(END) > F.col(START)


def covered_days() -> Column:
    """Return the array of gas days a period covers. The period must last at least one day."""
    return F.sequence(FIRST_GAS_DAY, F.date_add(FIRST_GAS_DAY, F.col(DAY_COUNT) - 1))


def get_daily_versions(periods: DataFrame) -> DataFrame:
    """Return all versions of one-day periods with a non-null meter and ``gas_day``."""
    daily = periods.where(F.col(DAY_COUNT) == 1).dropna(subset=[METER, FIRST_GAS_DAY])
    return daily.withColumnRenamed(FIRST_GAS_DAY, "gas_day")


def get_latest_daily_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest daily version per meter and gas day, with ``columns``."""
    projected = versions.select(METER, "gas_day", *VERSION_ORDER, *columns)
    return last_per_key(projected, [METER, "gas_day"], VERSION_ORDER)


def daily_readings(periods: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version per meter and ``gas_day``, if its ``volume`` is non-negative.

    Each meter has at most one output row per day, regardless of its version count. Analyses can
    therefore safely sort or collect one meter's daily readings in a single task.
    """
    latest = get_latest_daily_versions(
        get_daily_versions(periods), RAW_VOLUME, *columns
    )
    return latest.withColumnRenamed(RAW_VOLUME, "volume").where(F.col("volume") >= 0)
