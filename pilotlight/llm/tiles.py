"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each member is a *host* or a *guest*, as set by ``is_guest``. Hosts are compared with every other
member of their group; guest-guest pairs are skipped. Large groups are partitioned into blocks, and
each pair of blocks to compare forms one tile. Member pairs exist only as a matrix inside a task
and are never shuffled as rows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.batches import Columns, groups, map_groups, to_numpy_columns
from pilotlight.operators.joins import lookup_join

TILE_KEY = ("group", "left_block", "right_block")


class Tile(NamedTuple):
    """A block pair. Rows ``left[i]`` and ``right[j]`` are compared if ``wanted[i, j]`` is true."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray


def replicate_to_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Replicate each row to its tiles, based on ``group``, ``node`` and ``is_guest``.

    ``load`` is the fraction of a block's capacity that the row uses, at most 1.
    """
    group_loads = members.groupBy("group").agg(
        F.sum(F.when(F.col("is_guest"), 0).otherwise(load)).alias("hosts"),
        F.sum(F.when(F.col("is_guest"), load).otherwise(0)).alias("guests"),
    )
    large_groups = group_loads.where(F.col("hosts") + F.col("guests") > 1).select(
        "group",
        F.ceil("hosts").alias("host_blocks"),
        F.ceil("guests").alias("guest_blocks"),
    )
    host_blocks = F.col("host_blocks")
    guest_blocks = F.col("guest_blocks")
    node_hash = F.xxhash64("node")
    block = (
        F.when(host_blocks.isNull(), 0)
        .when(F.col("is_guest"), host_blocks + F.pmod(node_hash, guest_blocks))
        .otherwise(F.pmod(node_hash, host_blocks))
    )
    n_replicas = (
        F.when(host_blocks.isNull(), 1)
        .when(F.col("is_guest"), host_blocks)
        .otherwise(host_blocks + guest_blocks)
    )
    replicated = lookup_join(members, large_groups, ["group"]).select(
        *members.columns,
        block.alias("block"),
        F.explode(F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1))).alias(
            "partner"
        ),
    )
    return replicated.select(
        *members.columns,
        "block",
        F.least("block", "partner").alias("left_block"),
        F.greatest("block", "partner").alias("right_block"),
    )


def map_tiles(
    tiles: DataFrame, compare: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile. Every pair to compare is selected in exactly one tile."""

    def compare_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = map(_build_tile, groups(batch, TILE_KEY))
        results = [
            pa.record_batch(compare(tile)) for tile in candidates if tile.wanted.any()
        ]
        if results:
            combined = pa.concat_batches(results)
            yield dict(zip(combined.column_names, combined.columns))

    return map_groups(tiles, TILE_KEY, compare_batch, schema)


def _build_tile(rows: pa.RecordBatch) -> Tile:
    node, is_guest, block, left_block, right_block = to_numpy_columns(
        rows, "node", "is_guest", "block", "left_block", "right_block"
    )
    left = np.flatnonzero(~is_guest & (block == left_block))
    right = np.flatnonzero(block == right_block)
    is_right_only = is_guest[right] | (block[right] != left_block[0])
    return Tile(rows, left, right, is_right_only | (node[left, None] < node[right]))
