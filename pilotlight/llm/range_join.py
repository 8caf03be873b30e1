"""Find near-duplicate embeddings with an exact metric-space range join.

For unit vectors, a cosine similarity of at least ``c`` equals a distance of at most
``sqrt(2 - 2c)``. Each vector is assigned to the cell of its nearest pivot and replicated to the
cells that the triangle inequality cannot prune. Each cell is then joined independently.

The choice of pivots affects only cost, never recall. Clustered data is cheap, while vectors spread
uniformly over many dimensions may require comparing all pairs within a label.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.arrays import normalize_rows
from pilotlight.llm.batches import (
    Columns,
    groups,
    map_groups,
    to_numpy_columns,
    to_matrix,
)
from pilotlight.llm.clusters import (
    find_connected_components,
    contract_to_stars,
    with_component,
)
from pilotlight.llm.documents import text_digest, deterministic_random
from pilotlight.llm.tiles import Tile, map_tiles, replicate_to_tiles
from pilotlight.operators.joins import lookup_join, salted_lookup, with_group_aggregate
from pilotlight.workspace import stage_as_parquet

# Tolerance added to the bounds so that floating-point error cannot prune a true neighbour.
_EPSILON = 1e-6

_BATCH_KEY = ("space", "batch")


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    cell_rows: int = 1024,
    max_pivots: int = 1024,
) -> DataFrame:
    """Link rows whose embeddings have a cosine similarity of at least ``min_cosine``.

    Expects ``vec_id``, ``label`` and ``embedding`` columns. Only vectors with the same dimension
    and the same non-null label are compared. Null, empty and zero vectors, and those with a null
    or non-finite element, are never linked. Each row counts as a separate vector, so duplicate
    rows link to each other.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    in the connected component; null if all are null) and ``kept`` (whether the row has that id).
    Each label gets about one pivot per ``cell_rows`` vectors, up to ``max_pivots``; neither
    setting affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    rows = _with_space_and_digest(vectors)
    nodes = _deduplicate_vectors(rows)
    tile_assignments = replicate_to_tiles(
        stage_as_parquet(
            _partition_into_cells(nodes, min_cosine, cell_rows, max_pivots)
        ),
        F.lit(1 / cell_rows),
    )
    tiled_vectors = tile_assignments.join(
        nodes.select("node", "copies", "vector"), "node"
    )
    join_fn = partial(_join_tile, min_cosine=min_cosine)
    edges = stage_as_parquet(
        map_tiles(tiled_vectors, join_fn, "node long, other long, links long")
    )

    linked_nodes = with_component(
        nodes.select("node", "digest", "first_id", "copies"),
        find_connected_components(edges.drop("links")),
    ).join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    results_by_digest = with_group_aggregate(
        linked_nodes, ["component"], "smallest", F.min, F.col("first_id")
    ).select(
        "digest",
        "smallest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    component_id = F.coalesce("smallest", "vec_id")
    return salted_lookup(
        stage_as_parquet(rows.select("vec_id", "digest")), results_by_digest, ["digest"]
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def find_reachable_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest pivot and a mask of cells that may contain a neighbour.

    A neighbour is a point within ``radius``. By the triangle inequality, its pivot is at most
    ``2 * radius`` farther away than the nearest pivot. The distance to the hyperplane bisecting
    the two pivots tightens that bound.
    """
    distances = _pairwise_distances(points, pivots)
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    pivot_distances = _pairwise_distances(pivots, pivots)[nearest_pivot]
    is_near_pivot = distances - min_distance <= 2 * radius + _EPSILON
    is_near_plane = (
        distances**2 - min_distance**2 <= 2 * radius * pivot_distances + _EPSILON
    )
    return nearest_pivot, is_near_pivot & is_near_plane


def _with_space_and_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and a content ``digest``, which is null for invalid rows."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda component: F.abs(component) < math.inf)
        & F.exists(vector, lambda component: component != 0)
    )
    return vectors.select(
        "vec_id",
        vector.alias("vector"),
        F.to_json(F.struct("label", F.size(vector))).alias("space"),
        F.when(is_valid, text_digest(F.to_json(F.struct("label", "embedding")))).alias(
            "digest"
        ),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector, so that exact duplicates are never compared."""
    distinct = (
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest", "space")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    return stage_as_parquet(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )


def _partition_into_cells(
    nodes: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each node to its primary cell and any replica cells, identified by their pivots.

    The nodes of a space are hash-partitioned into small batches, and the space's pivots are
    replicated to every batch.
    """
    space_stats = nodes.groupBy("space").agg(
        F.count("*").alias("size"), F.min("node").alias("lowest")
    )
    nodes_with_stats = lookup_join(nodes, space_stats, ["space"])
    num_batches = F.ceil(F.col("size") / cell_rows)
    is_sampled = (
        deterministic_random("digest") * F.col("size")
        < F.least(num_batches, F.lit(max_pivots)) - 1
    )
    pivots = nodes_with_stats.where(
        is_sampled | (F.col("node") == F.col("lowest"))
    ).withColumns(
        {
            "batch": F.explode(F.sequence(F.lit(0), num_batches - 1)),
            "is_pivot": F.lit(True),
        }
    )
    batched_nodes = nodes_with_stats.withColumns(
        {"batch": F.pmod(F.xxhash64("node"), num_batches), "is_pivot": F.lit(False)}
    )
    pivots_and_nodes = pivots.unionByName(batched_nodes).select(
        *_BATCH_KEY, "node", "vector", "is_pivot"
    )
    assign_fn = partial(_assign_batch_to_cells, radius=math.sqrt(2 - 2 * min_cosine))
    return map_groups(
        pivots_and_nodes,
        _BATCH_KEY,
        assign_fn,
        "group long, node long, is_guest boolean",
    )


def _assign_batch_to_cells(batch: pa.RecordBatch, radius: float) -> Iterator[Columns]:
    for rows in groups(batch, _BATCH_KEY):
        node, is_pivot = to_numpy_columns(rows, "node", "is_pivot")
        points = _to_unit_vectors(rows)
        cell_ids = node[is_pivot]
        nearest_pivot, is_reachable = find_reachable_cells(
            points[~is_pivot], points[is_pivot], radius
        )
        # Either node of a linked pair can reach the other's cell, so replicate in one direction.
        is_replica = is_reachable & (cell_ids < cell_ids[nearest_pivot, None])
        point_idx, cell_idx = np.nonzero(
            is_replica | (cell_ids == cell_ids[nearest_pivot, None])
        )
        yield {
            "group": cell_ids[cell_idx],
            "node": node[~is_pivot][point_idx],
            "is_guest": is_replica[point_idx, cell_idx],
        }


def _join_tile(tile: Tile, min_cosine: float) -> Columns:
    """Return each linked node with its component representative and link count within the tile."""
    points, (node, copies) = _to_unit_vectors(tile.rows), to_numpy_columns(
        tile.rows, "node", "copies"
    )
    is_linked = tile.wanted & (points[tile.left] @ points[tile.right].T >= min_cosine)
    link_counts = np.zeros(len(node), np.int64)
    link_counts[tile.left] += is_linked @ copies[tile.right]
    link_counts[tile.right] += copies[tile.left] @ is_linked
    left, right = np.nonzero(is_linked)
    star_edges = contract_to_stars(tile.left[left], tile.right[right])
    representative = node.copy()
    representative[star_edges["node"]] = node[star_edges["other"]]
    return {
        "node": node[link_counts > 0],
        "other": representative[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the vectors, first scaling by the largest magnitude to avoid overflow."""
    vectors = to_matrix(rows["vector"])
    return normalize_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ others.T, 0))
