"""Continuous meter indexes, adjusted for dial rollovers and replacements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.identifiers import names_one_meter
from pilotlight.functions.numbers import hundredths
from pilotlight.operators.periods import (
    CLOSING_INDEX,
    DIAL_CAPACITY,
    OPENING_INDEX,
    PERIOD_KEY,
    ROW_ID,
    get_latest_versions,
    has_long_history,
    has_positive_duration,
    split_skewed_meters,
)
from pilotlight.operators.running import max_before, sum_before, with_running_aggregates
from pilotlight.schema import END, METER, PERIOD, RAW_VOLUME, START

# After a gap in the history, an index decrease is a rollover only if it implies at most this volume.
MAX_UNOBSERVED_VOLUME = 10_000

_VALUE_COLUMNS = {
    "opening": OPENING_INDEX,
    "closing": CLOSING_INDEX,
    "volume": RAW_VOLUME,
}


def compute_continuous_indexes(periods: DataFrame) -> DataFrame:
    """Compute ``finding``, ``dial_index`` and ``continuous_index`` for each period's latest version.

    A break is a period that starts when the previous one ends but opens at a different index.
    ``dial_index`` is the opening index, corrected at a break to the previous closing index if the
    period's volume is consistent with it. If it has decreased and no rollover explains that, the
    dial was ``replaced``, and the previous period's volume is used as the increment. Any other
    break is a ``wrong_index``. All sums are in whole hundredths.
    """
    valid = periods.where(names_one_meter(F.col(METER)) & has_positive_duration())
    regular, skewed = split_skewed_meters(valid, *_VALUE_COLUMNS.values())
    indexes = _track_dial_indexes(regular, is_busy=False)
    return (
        indexes
        if skewed.isEmpty()
        else indexes.unionByName(_track_dial_indexes(skewed, is_busy=True))
    )


def _track_dial_indexes(versions: DataFrame, is_busy: bool) -> DataFrame:
    """Compute the indexes in three dependent passes over each meter's history.

    For short histories, all three passes share one sort. Long histories use one stage per pass,
    because passes in the same task would each buffer the full history.
    """
    is_short = not has_long_history(versions)
    partitioned = versions if is_busy else versions.repartition(METER)
    scaled = get_latest_versions(partitioned, *_VALUE_COLUMNS.values()).select(
        ROW_ID,
        *PERIOD_KEY,
        *(hundredths(column).alias(name) for name, column in _VALUE_COLUMNS.items()),
    )
    complete = scaled.dropna(subset=["opening", "closing"])
    with_previous = _with_previous_values(
        complete, "closing", balanced=is_short or not is_busy
    )

    is_contiguous = F.col(START) == F.col("previous")[END]
    prev_closing = F.col("previous.closing")
    is_break = is_contiguous & (F.col("opening") != prev_closing)
    is_correctable = is_break & (
        _index_delta_with_rollover(prev_closing, F.col("closing")) == F.col("volume")
    )
    dial = F.when(is_correctable, prev_closing).otherwise(F.col("opening"))
    corrected = with_previous.withColumns({"is_break": is_break, "dial": dial}).drop(
        "previous"
    )

    dial, prev_dial, prev_volume = map(
        F.col, ("dial", "previous.dial", "previous.volume")
    )
    delta = _index_delta_with_rollover(prev_dial, dial)
    is_unexplained = F.when(
        is_contiguous, F.col("is_break") & ~delta.eqNullSafe(prev_volume)
    )
    is_replaced = (dial < prev_dial) & is_unexplained.otherwise(
        delta > 100 * MAX_UNOBSERVED_VOLUME
    )
    finding = (
        F.when(is_replaced, "replaced")
        .when(F.col("is_break"), "wrong_index")
        .otherwise("ok")
    )
    replacement_delta = F.greatest(prev_volume, F.lit(0.0))
    increment = F.when(is_replaced, replacement_delta).otherwise(
        F.coalesce(delta, dial)
    )
    classified = _with_previous_values(
        corrected, "dial", "volume", balanced=is_short
    ).select(
        ROW_ID, *PERIOD_KEY, "dial", finding.alias("finding"), increment.alias("gain")
    )
    prev_total = sum_before(F.col("gain"))
    return with_running_aggregates(
        classified, [METER], PERIOD, balanced=is_short, before=prev_total
    ).select(
        ROW_ID,
        METER,
        START,
        "finding",
        (dial / 100).alias("dial_index"),
        ((F.zeroifnull("before") + F.col("gain")) / 100).alias("continuous_index"),
    )


def _with_previous_values(df: DataFrame, *columns: str, balanced: bool) -> DataFrame:
    previous = max_before(F.struct(*PERIOD, *columns))
    return with_running_aggregates(
        df, [METER], PERIOD, balanced=balanced, previous=previous
    )


def _index_delta_with_rollover(start: Column, end: Column) -> Column:
    """Return the index increase from ``start`` to ``end``, allowing for dial rollover."""
    return F.pmod(end - start, F.lit(100.0 * DIAL_CAPACITY))
