"""Projections that avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, so filtering on three decoded
    fields would parse each payload four times. Spark cannot push such a filter below a generator,
    so a single-row generator acts as an optimization barrier.
    """
    new_columns = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_columns = (name for name in rows.columns if name not in columns)
    return rows.select(*passthrough_columns, F.inline(F.array(new_columns)))
