"""Cluster similar rows by finding the connected components of their similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.batches import Columns, map_groups, to_numpy_columns
from pilotlight.operators.components import connected_components

EDGE_SCHEMA = "node long, other long"

EDGES_PER_TASK = 500_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[root]
    return {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node except the smallest in each component.

    ``edges_df`` should already be materialized. Tasks first contract bounded buckets of edges in
    memory, which avoids most global iterations.
    """

    def contract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield contract_to_stars(*to_numpy_columns(batch, "node", "other"))

    num_buckets = edges_df.count() // links_per_task + 1
    bucketed_df = edges_df.withColumn(
        "share", F.pmod(F.xxhash64("node", "other"), num_buckets)
    )
    return connected_components(
        map_groups(bucketed_df, ["share"], contract_batch, EDGE_SCHEMA)
    )


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, given the result of :func:`find_connected_components`."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))
