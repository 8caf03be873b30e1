"""Deduplication that keeps one complete row per key.

Uses aggregations rather than window functions: partial aggregation runs before the shuffle, so
even a key with a third of the rows causes no skew. Null keys are grouped like any other value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_COLUMN = "_row"


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), plus per-key ``aggregates``."""
    return _select_per_key(F.max, df, key, order_by, aggregates)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), plus per-key ``aggregates``."""
    return _select_per_key(F.min, df, key, order_by, aggregates)


def _select_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    # Break ties on the remaining columns so the result is deterministic across task retries.
    tiebreakers = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *tiebreakers)).alias(_ROW_COLUMN), *aggregates
    )
    columns = (
        name if name in key else F.col(_ROW_COLUMN)[name].alias(name)
        for name in df.columns
    )
    return deduplicated.select(*columns, *deduplicated.columns[len(key) + 1 :])
