"""Running sum, min and max over ordered groups of any size.

A window function sorts each group in one task, which does not scale to a global ordering or a
heavily skewed key. This module range-partitions the rows into slices of roughly equal size, runs
the window within each slice, and merges in a one-row aggregate of the group's other slices.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pilotlight.functions.constants import array_literal
from pilotlight.functions.times import EXACT_JSON_TIMES
from pilotlight.operators.projection import with_columns_once
from pilotlight.session import get_shuffle_partitions
from pilotlight.workspace import measured_checkpoint

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over rows strictly before or after the current row; null if none has a value."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    balanced: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by ``order_by`` per ``key``, or globally if ``key`` is empty.

    ``order_by`` must be unique within each key. The result is exact for any slice boundaries.

    Set ``balanced`` if the input is known to have no skewed keys. This skips checkpointing and
    sampling, which preserves any existing partitioning and sort order.
    """
    if balanced:
        return _with_window_aggregates(rows, key, order_by, columns)

    rows, metrics = measured_checkpoint(rows, count=F.count("*"))
    boundary_list = _sample_slice_boundaries(rows, key, order_by, metrics["count"])
    boundary_keys = [[boundary.get(name) for name in key] for boundary in boundary_list]
    if key and all(left != right for left, right in pairwise(boundary_keys)):
        # No key spans a whole slice, so regular window functions are already balanced.
        return _with_window_aggregates(rows, key, order_by, columns)

    boundary_schema = ArrayType(rows.select(*key, *order_by).schema)
    boundaries = F.sort_array(array_literal(boundary_list, boundary_schema))
    sliced = with_slice_index(
        rows, _SLICE_COLUMN, F.struct(*key, *order_by), boundaries, len(boundary_list)
    )
    within_slice = _with_window_aggregates(
        sliced, [*key, _SLICE_COLUMN], order_by, columns
    ).alias("own")
    other_slices = _aggregate_other_slices(sliced, key, boundaries, columns).alias(
        "other"
    )
    join_conditions = (
        F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}"))
        for name in [*key, _SLICE_COLUMN]
    )
    combined = (
        spec.combine(F.col(f"other.{name}"), F.col(f"own.{name}")).alias(name)
        for name, spec in columns.items()
    )
    # Safe to broadcast: only each slice's first and last key appear, at most 2 * MAX_SLICES rows.
    joined = within_slice.join(
        F.broadcast(other_slices), reduce(and_, join_conditions), "left"
    )
    return joined.select(*(f"own.{name}" for name in rows.columns), *combined)


def find_skewed_keys(rows: DataFrame, key: str, row_count: int) -> list[str]:
    """Return the values of the non-null string column ``key`` that span at least one whole slice.

    Estimated from a random sample. There are always fewer keys than slices, at any table size.
    """
    boundary_keys = (
        boundary[key]
        for boundary in _sample_slice_boundaries(rows, [key], [], row_count)
    )
    return sorted({left for left, right in pairwise(boundary_keys) if left == right})


def with_slice_index(
    rows: DataFrame,
    output_col: str,
    sort_key: Column,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add the number of sorted ``boundaries`` less than ``sort_key``, found by binary search."""
    index = F.col(output_col)
    indexed = rows.withColumns({"_position": sort_key, output_col: F.lit(0)})
    # One projection per step keeps the search in codegen, which a loop over an array would not.
    for step in reversed(range(num_boundaries.bit_length())):
        is_below = F.try_element_at(boundaries, index + 2**step) < F.col("_position")
        indexed = indexed.withColumn(
            output_col, index + F.when(is_below, 2**step).otherwise(0)
        )
    return with_columns_once(indexed.drop("_position"), **{output_col: index})


def _with_window_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.frame(partition_by, order_by))
            for name, spec in columns.items()
        }
    )


def _sample_slice_boundaries(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], row_count: int
) -> list[dict]:
    """Return slice upper bounds, evenly spaced in a sorted random sample of fixed target size."""
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    sampled = rows.sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / max(row_count, 1)), seed=0
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct(*key, *order_by)))
    quantiles = F.filter(sorted_samples, lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0)
    boundaries_json = F.to_json(F.slice(quantiles, 1, num_slices - 1), EXACT_JSON_TIMES)
    return json.loads(sampled.agg(boundaries_json).first()[0])


def _aggregate_other_slices(
    sliced: DataFrame,
    key: Sequence[str],
    boundaries: Column,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a boundary key, aggregate that key's preceding or following slices."""
    if key:
        is_lower_key, is_upper_key = (
            reduce(and_, (F.col(name).eqNullSafe(boundary[name]) for name in key))
            for boundary in (
                F.get(boundaries, F.col(_SLICE_COLUMN) - 1),
                F.get(boundaries, F.col(_SLICE_COLUMN)),
            )
        )
        sliced = sliced.where(is_lower_key | is_upper_key)
    slice_aggs = sliced.groupBy(*key, _SLICE_COLUMN).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    return slice_aggs.withColumns(
        {
            name: spec.aggregate(F.col(name)).over(spec.frame(key, [_SLICE_COLUMN]))
            for name, spec in columns.items()
        }
    )
