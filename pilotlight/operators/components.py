"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in a component's diameter, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.operators.joins import with_group_aggregate
from pilotlight.workspace import checkpoint, measured_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph, given as two columns of non-null node ids.

    Returns ``node`` and ``component``, the minimum node id in its component. The minimum node
    itself is omitted from the result.
    """
    src, dst = edges.columns
    current_edges = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = checkpoint(current_edges.distinct())
    changed = True
    while changed:
        contracted = _small_star(_large_star(current_edges.select("high", "low")))
        current_edges, metrics = measured_checkpoint(
            contracted, moved=F.count_if("moved")
        )
        changed = metrics["moved"] > 0
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    with_min = with_group_aggregate(
        edges.select(F.inline(both_directions)),
        ["node"],
        "lowest",
        F.min,
        F.least("node", "neighbour"),
    )
    new_edges = with_min.where(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"),
        F.col("lowest").alias("low"),
        (F.col("lowest") != F.col("node")).alias("moved"),
    )
    return _deduplicate_edges(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregate(edges, ["high"], "lowest", F.min, F.col("low"))
    is_moved = F.col("low") != F.col("lowest")
    new_edges = with_min.select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | is_moved).alias("moved"),
    )
    return _deduplicate_edges(new_edges)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
