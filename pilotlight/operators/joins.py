"""Joins that handle skewed keys.

Salted joins evaluate ``df`` twice, so checkpoint any non-deterministic input first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.session import get_shuffle_partitions
from pilotlight.workspace import measured_checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

_SALT_COLUMN = "_salt"
_MATCH_COLUMN = "_match"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per join key and is usually small.

    Measures the lookup table's size as JSON first. Uses a broadcast join if it is at most
    ``broadcast_limit`` bytes, and falls back to :func:`salted_lookup` otherwise.
    """
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*lookup_df.columns))))
    lookup_df, metrics = measured_checkpoint(lookup_df, size=size_bytes)
    if (metrics["size"] or 0) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), list(key), "left")
    return salted_lookup(df, lookup_df, key)


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``other_df``, using :func:`lookup_join`."""
    return (
        _with_match_flag(df, other_df, key)
        .where(F.col(_MATCH_COLUMN).isNotNull())
        .drop(_MATCH_COLUMN)
    )


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose join key does not exist in ``other_df``, using :func:`lookup_join`."""
    return (
        _with_match_flag(df, other_df, key)
        .where(F.col(_MATCH_COLUMN).isNull())
        .drop(_MATCH_COLUMN)
    )


def salted_lookup(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per join key and may be as large as ``df``.

    Salting spreads each key's rows across all partitions. Lookup rows are replicated only for the
    salts that occur with their key, so rare keys cause no unnecessary replication.
    """
    salted = _with_salt(df)
    replicated = salted.select(*key, _SALT_COLUMN).distinct().join(lookup_df, list(key))
    return salted.join(replicated, [*key, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def with_group_aggregate(
    df: DataFrame,
    key: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` per non-null key to each row.

    Equivalent to an unordered window aggregate, but avoids shuffling a whole group to one task.
    """
    salted = _with_salt(df)
    partial_aggs = salted.groupBy(*key, _SALT_COLUMN).agg(
        agg_func(value).alias(output_col)
    )
    group_aggs = partial_aggs.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*key))
    )
    return salted.join(group_aggs, [*key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _with_match_flag(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return lookup_join(
        df, other_df.select(*key, F.lit(True).alias(_MATCH_COLUMN)).distinct(), key
    )


def _with_salt(df: DataFrame) -> DataFrame:
    # Use a row hash rather than a random number so the salt is deterministic across task retries.
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(*df.columns), num_salts))
