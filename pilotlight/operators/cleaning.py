"""Cleaning steps for readings. No step raises on invalid values, regardless of ANSI mode."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.numbers import parse_integer, parse_measure, parse_number
from pilotlight.functions.times import EXPORT_TIME_PATTERN, parse_time
from pilotlight.operators.dedup import last_per_key
from pilotlight.schema import (
    END,
    MEASURES,
    METER,
    NUMBER_FIELDS,
    PERIOD,
    READING_TYPE,
    START,
)

Step = Callable[[DataFrame], DataFrame]

# A meter's latest reading is the one with the latest end time; the other fields are tie-breakers.
RECENCY_ORDER = (END, START, *MEASURES, READING_TYPE)


def parse_periods(
    readings: DataFrame, pattern: str = EXPORT_TIME_PATTERN, zone: str = "UTC"
) -> DataFrame:
    """Parse the period start and end strings as timestamps."""
    return readings.withColumns(
        {name: parse_time(F.col(name), pattern, zone) for name in PERIOD}
    )


def parse_numbers(
    readings: DataFrame, columns: Sequence[str] = NUMBER_FIELDS
) -> DataFrame:
    """Parse string columns as doubles, without rounding."""
    return readings.withColumns({name: parse_number(F.col(name)) for name in columns})


def round_measures(readings: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Convert string or numeric columns to decimals rounded to two places."""
    rounded = {name: parse_measure(F.col(name).cast("string")) for name in columns}
    return readings.withColumns(rounded)


def keep_numeric_ids(readings: DataFrame, integer_type: str = "bigint") -> DataFrame:
    """Parse the meter id as an integer, dropping readings with a non-integer or negative id."""
    meter_id = parse_integer(F.col(METER).cast("string"), integer_type)
    return readings.withColumn(METER, meter_id).where(F.col(METER) >= 0)


def keep_any_per_meter(readings: DataFrame) -> DataFrame:
    """Deduplicate by meter, keeping an arbitrary reading for each."""
    return readings.dropDuplicates([METER])


def keep_latest_per_meter(readings: DataFrame) -> DataFrame:
    """Keep each meter's latest reading. Parse periods first: day-first strings sort incorrectly."""
    return last_per_key(readings, [METER], RECENCY_ORDER)


def blank_null_text(rows: DataFrame) -> DataFrame:
    """Replace nulls with empty strings in all string columns, so that every message has a key."""
    return rows.fillna("")


STEPS: dict[str, Step] = {
    "ids": keep_numeric_ids,
    "dedup": keep_any_per_meter,
    "latest": keep_latest_per_meter,
    "periods": parse_periods,
    "numbers": parse_numbers,
    "measures": round_measures,
    "blanks": blank_null_text,
}


def clean(readings: DataFrame, steps: Iterable[str | Step]) -> DataFrame:
    """Apply ``steps`` in order. Each step is a key of ``STEPS`` or a custom function."""
    transforms = [
        STEPS.get(step, step) if isinstance(step, str) else step for step in steps
    ]
    unknown = [step for step in transforms if isinstance(step, str)]
    if unknown:
        raise ValueError(f"unknown cleaning steps {unknown}; choose from {list(STEPS)}")
    return reduce(lambda df, step: df.transform(step), transforms, readings)
