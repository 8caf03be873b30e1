"""Parse readings from CSV export lines, given as ``file_name``, ``line_no``, ``line_text``.

Line 1 of each file is the header. Fields are untrimmed strings, or null if empty or missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.delimited import null_if_empty, split_fields, unquote
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.projection import with_columns_once
from pilotlight.schema import READING_FIELDS

SEPARATOR = ";"
DECLARED_HEADER = SEPARATOR.join(READING_FIELDS)


def is_header() -> Column:
    """Check whether a line is its file's header."""
    return (F.col("line_no") == 1) & (F.trim("line_text") != "")


def is_data() -> Column:
    """Check whether a line is a data line: not blank and not the first in its file."""
    return (F.col("line_no") != 1) & (F.trim("line_text") != "")


def matches_declared_header(header: Column) -> Column:
    """Check whether a header lists exactly the reading fields in declared order, ignoring case."""
    return F.lower(header).eqNullSafe(DECLARED_HEADER)


def parse_header_names(header: Column) -> Column:
    """Split a header into unquoted column names, preserving case and whitespace."""
    return F.transform(split_fields(header, SEPARATOR), unquote)


def find_field_positions(
    header: Column, field_names: Sequence[str] = READING_FIELDS
) -> Column:
    """Return the zero-based index of each field's first occurrence in a header, or -1 if absent."""
    header_names = parse_header_names(F.lower(header))
    return F.array(
        *(
            (F.array_position(header_names, name) - 1).cast("int")
            for name in field_names
        )
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array of raw values."""
    return with_columns_once(lines, fields=split_fields(F.col("line_text"), SEPARATOR))


def field_at(position: Column | int) -> Column:
    """Return the unquoted value at ``position`` in ``fields``, or null if empty or missing."""
    return null_if_empty(unquote(F.get("fields", position)))


def with_declared_fields(lines: DataFrame) -> DataFrame:
    """Add the reading fields, parsed in declared order, to any DataFrame with ``line_text``."""
    columns = {name: field_at(position) for position, name in enumerate(READING_FIELDS)}
    return with_fields(lines).withColumns(columns).drop("fields")


def with_fields_at_positions(
    lines: DataFrame, field_names: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Extract ``field_names`` at the positions in each row's ``places`` and add ``field_count``."""
    columns = {name: field_at(F.col("places")[i]) for i, name in enumerate(field_names)}
    columns["field_count"] = F.size("fields")
    return with_fields(lines).withColumns(columns).drop("fields", "places")


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse data lines using the declared field order, ignoring the header."""
    return with_declared_fields(lines.where(is_data()))


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse data lines using the field positions from each file's header.

    Also adds ``field_count`` and ``header_width``; the latter is null if the file has no header.
    """
    layouts = lines.where(is_header()).select(
        "file_name",
        find_field_positions(F.col("line_text")).alias("places"),
        F.size(parse_header_names(F.col("line_text"))).alias("header_width"),
    )
    return with_fields_at_positions(
        lookup_join(lines.where(is_data()), layouts, ["file_name"])
    )
