"""Helpers for order-independent comparison of Spark and DuckDB results."""

import math
import re
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from pilotlight.plans.cross_check import load_statement

TABLES = (
    "reading_messages",
    "alert_messages",
    "export_lines",
    "meter_periods",
    "conso",
    "conso_json",
    "volume_total",
)


def connect(data_dir):
    """Open a DuckDB connection with one view per recorded table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def get_expected_table(data_dir, query_name):
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(load_statement(query_name)))


def to_dicts(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result):
    """Convert a DataFrame or Arrow table to a sorted list of tuples."""
    return sort_rows(tuple(row.values()) for row in to_dicts(result))


def sort_rows(rows):
    """Sort tuples with nulls first, using float values only to break ties."""

    def sort_key(row):
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match in any order, within float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(actual, data_dir, query_name):
    """Assert that an Arrow table matches the reference query's columns, types and rows."""
    expected = get_expected_table(data_dir, query_name)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def get_physical_plan(df):
    """Return a DataFrame's formatted ``explain`` output."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_size_estimate_digits(df):
    """Return the number of digits in the optimized plan's ``sizeInBytes`` estimate."""
    summary = df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    size, unit = re.search(r"sizeInBytes=(\S+) (\w)", summary).groups()
    return Decimal(size).adjusted() + 1 + 3 * "BKMGTPE".index(unit)


def _get_column_types(table):
    return [
        (column.name, str(column.type).replace(", tz=UTC", ""))
        for column in table.schema
    ]


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
