"""Validate CSV export lines and quarantine the invalid ones with a rejection reason."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.identifiers import fits_meter_key
from pilotlight.functions.numbers import parse_measure, parse_number
from pilotlight.operators import export_lines
from pilotlight.operators.cleaning import parse_periods, round_measures
from pilotlight.schema import END, MEASURES, METER, READING_FIELDS, START
from pilotlight.sources.tables import Source, Table, write_and_count
from pilotlight.workspace import cached

log = logging.getLogger(__name__)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed readings; ``reason`` is the first failed check, or null."""
    reason = (
        F.when(~F.col("field_count").eqNullSafe(F.col("header_width")), "field_count")
        .when(~fits_meter_key(F.col(METER)), "meter_id")
        .when(F.col(START).isNull() | F.col(END).isNull(), "date")
        .when(F.col(END) <= F.col(START), "period")
        .when(
            reduce(or_, (_is_invalid_measure(F.col(name)) for name in MEASURES)),
            "measure",
        )
    )
    parsed_df = parse_periods(export_lines.parse_by_header(lines))
    return round_measures(parsed_df.withColumn("reason", reason)).drop(
        "field_count", "header_width"
    )


def quarantine_lines(
    spark: SparkSession, lines: Source, accepted: Table, quarantine: Table
) -> tuple[int, int]:
    """Overwrite ``accepted`` with valid readings and ``quarantine`` with invalid lines.

    Returns the valid and invalid row counts.
    """
    is_invalid = F.col("reason").isNotNull()
    validated_df = validate_lines(lines.read(spark))
    with cached(
        validated_df.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    ) as validated_df:
        invalid_df = validated_df.where(is_invalid).select(
            "file_name", "line_no", "line_text", "reason"
        )
        valid_df = validated_df.where(~is_invalid).select(
            "file_name", "line_no", *READING_FIELDS
        )
        invalid_count = write_and_count(quarantine.overwrite, invalid_df)
        valid_count = write_and_count(accepted.overwrite, valid_df)
    log.info("accepted %d lines and quarantined %d", valid_count, invalid_count)
    return valid_count, invalid_count


def _is_invalid_measure(text: Column) -> Column:
    """Flag measures that are unparseable, out of range or negative. Missing values are allowed."""
    return text.isNotNull() & (parse_measure(text).isNull() | (parse_number(text) < 0))
