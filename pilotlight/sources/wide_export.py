"""Reader for the raw wide meter export: ``;``-delimited, ISO timestamps, about 60 columns."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.numbers import parse_integer, parse_number
from pilotlight.functions.times import gas_day, parse_iso_instant
from pilotlight.operators import periods
from pilotlight.schema import END, MEASURES, METER, PERIOD, READING_TYPE, START
from pilotlight.sources.exports import read_named

_INDEX_FIELDS = (periods.OPENING_INDEX, periods.CLOSING_INDEX)
_FACTOR_FIELDS = (
    periods.PRESSURE_FACTOR,
    periods.CALORIFIC_VALUE,
    periods.CONVERSION_FACTOR,
)
_INTEGER_FIELDS = (READING_TYPE, periods.QUALITY, periods.STATUS, periods.DAY_COUNT)

# Parsers for the columns that contain meaningful data.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys([METER, periods.REMARK], lambda col: col),
    **dict.fromkeys(
        [*PERIOD, periods.MODIFIED_AT, periods.DELIVERED_AT], parse_iso_instant
    ),
    **dict.fromkeys([*MEASURES, *_INDEX_FIELDS, *_FACTOR_FIELDS], parse_number),
    **dict.fromkeys(_INTEGER_FIELDS, partial(parse_integer, integer_type="int")),
    periods.FIRST_GAS_DAY: lambda col: col.try_cast("date"),
    periods.ROLLED_OVER: lambda col: col.try_cast("boolean"),
}


@dataclass(frozen=True)
class WideExport:
    """A source that parses the files at ``path`` into typed meter period versions.

    Columns are resolved by name from each file's header: missing columns are null and extra ones
    are ignored. A missing day count is derived from the period. ``row_id`` is unique but not stable
    across reads, so write the rows to storage before analysing them.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        parsed_df = read_named(spark, self.path, list(_PARSERS)).select(
            F.monotonically_increasing_id().alias(periods.ROW_ID),
            *(parse(F.col(name)).alias(name) for name, parse in _PARSERS.items()),
        )
        day_count = F.coalesce(
            periods.DAY_COUNT, F.datediff(gas_day(END), gas_day(START))
        )
        return parsed_df.withColumn(periods.DAY_COUNT, day_count)
