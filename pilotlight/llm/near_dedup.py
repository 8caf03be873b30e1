"""Cluster near-duplicate documents using BagMinHash over multisets of word shingles.

Exact duplicates are first collapsed into one *node*. Nodes whose signatures match in a band share
an LSH bucket. Two nodes in a bucket get an edge if the exact weighted Jaccard similarity of their
shingles reaches the threshold, and each connected component is a cluster (a duplicate class).

Buckets are searched in two passes, so that a large group of near duplicates needs only a linear
number of comparisons. The first pass compares each member with its bucket's leader. The second
compares only the pairs that are still in different components. Bucket size is never capped.

Texts that only share a template also produce large buckets, but do not match the leader. Between
the passes, large buckets are therefore pruned of members whose unique shingles rule out any match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.llm.arrays import (
    combine,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    rolling_hashes,
)
from pilotlight.llm.bag_minhash import compute_signatures
from pilotlight.llm.batches import (
    Columns,
    iter_chunks,
    from_matrix,
    map_batches,
    to_numpy_columns,
    map_texts,
    take_rows,
    sanitize_text,
)
from pilotlight.llm.clusters import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_to_stars,
    with_component,
)
from pilotlight.llm.documents import (
    DOCUMENT_KEY,
    text_digest,
    key_columns,
    select_one_per_key,
)
from pilotlight.llm.texts import Bags, Texts
from pilotlight.llm.tiles import Tile, map_tiles, replicate_to_tiles
from pilotlight.operators.joins import lookup_join, salted_lookup, with_group_aggregate
from pilotlight.workspace import stage_as_parquet

# A pair at the threshold falls this many standard deviations short about once in a million times.
_SKETCH_MARGIN = 5

# Sketches are much smaller than texts, so a block holds this many times more of them.
_SKETCHES_PER_TEXT = 12

_MEMBER_COLUMNS = ("group", "node", "component", "bytes", "is_guest")
_MEMBER_SCHEMA = "group long, node long, component long, bytes int, is_guest boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band 3 times in a million. The
    block sizes limit how much a task compares at once and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 5
    block_rows: int = 256
    block_bytes: int = 2 * 1024 * 1024

    @property
    def slots(self) -> int:
        return self.bands * self.slots_per_band


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Case and whitespace are ignored. A text shorter than a shingle counts as one shingle, so all
    null and blank texts form one cluster. The document with the smallest id is kept, with nulls
    last and ties broken by hash; exact duplicates of that row are also flagged as kept.
    """
    clusters = stage_as_parquet(
        _cluster_texts(docs, likeness).select("digest", "first")
    )
    joined = salted_lookup(
        stage_as_parquet(_select_keys_and_digests(docs).drop("text")),
        clusters,
        ["digest"],
    )
    is_canonical = (F.col("own") == F.col("first")).alias("kept")
    return joined.select(
        "own.doc_id", F.col("first.doc_id").alias("class_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of :func:`near_duplicate_classes`."""
    canonical_keys = (
        _cluster_texts(docs, likeness)
        .where(F.col("first") == F.col("own"))
        .select("first.*")
    )
    return select_one_per_key(docs, canonical_keys)


def build_shingle_bags(column: pa.Array, width: int) -> Bags:
    """Build each text's multiset of lowercase shingles of ``width`` words."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words()
    word_counts = np.diff(words.offsets)
    offsets = counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = texts.names(
        words.starts, words.lengths
    )
    shingle_counts = np.diff(offsets) - width + 1
    return Bags.of(
        rolling_hashes(padded, width)[concat_ranges(offsets[:-1], shingle_counts)],
        shingle_counts,
    )


def _select_keys_and_digests(docs: DataFrame) -> DataFrame:
    text = sanitize_text("text")
    doc_key = F.struct(*key_columns("text"), "doc_id")
    return docs.select(
        doc_key.alias("own"), text_digest(text).alias("digest"), text.alias("text")
    )


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, its smallest key (``own``) and its cluster's (``first``)."""
    nodes = _build_nodes(docs, likeness)
    members = _get_bucket_members(nodes)
    candidates = _load_candidates(docs, nodes.join(members, "node", "left_semi"))
    labels = _find_bucket_components(members, candidates, likeness)
    labelled = with_component(nodes.select("node", "digest", "own"), labels)
    return with_group_aggregate(labelled, ["component"], "first", F.min, F.col("own"))


def _find_bucket_components(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find the connected components formed by the verified edges from all buckets."""
    find_edges = partial(_find_verified_edges, candidates=candidates, likeness=likeness)
    labels = find_connected_components(find_edges(_group_by_leader(members)))
    unresolved = _find_unresolved_buckets(members, labels)

    is_oversized = F.col("hosts") > likeness.block_rows
    if not unresolved.where(is_oversized).isEmpty():
        with_counts = _with_shingle_counts(
            unresolved.where(is_oversized), candidates, likeness.shingle_words
        )
        pruned = _reassign_leaders(_filter_by_similarity_bound(with_counts, likeness))
        labels = find_connected_components(
            find_edges(_group_by_leader(pruned)).union(labels)
        )
        unresolved = _find_unresolved_buckets(pruned, labels).unionByName(
            unresolved.where(~is_oversized)
        )
    return find_connected_components(find_edges(unresolved).union(labels))


def _build_nodes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text. Computing signatures first keeps texts out of the shuffle."""
    schema = "struct<bands: array<long>, sketch: binary>"
    signatures = _select_keys_and_digests(docs).select(
        "digest",
        "own",
        F.octet_length("text").alias("bytes"),
        map_texts(
            F.col("text"),
            partial(_compute_bands_and_sketches, likeness=likeness),
            schema,
        ).alias("signature"),
    )
    deduplicated = signatures.groupBy("digest").agg(
        F.min("own").alias("own"),
        *(F.first(name).alias(name) for name in ("bytes", "signature")),
    )
    nodes = deduplicated.withColumn("node", F.monotonically_increasing_id())
    return stage_as_parquet(
        nodes.select("node", "digest", "own", "bytes", "signature.*")
    )


def _compute_bands_and_sketches(
    texts: pa.Array, likeness: SimilarityConfig
) -> pa.Array:
    """Compute each text's LSH band keys and a sketch of one byte per signature slot."""
    signatures = compute_signatures(
        build_shingle_bags(texts, likeness.shingle_words), likeness.slots
    )
    bands = np.arange(likeness.bands, dtype=np.uint64)
    for slot in range(likeness.slots_per_band):
        bands = combine(bands, signatures[:, slot :: likeness.slots_per_band])
    sketches = Texts(
        signatures.astype(np.uint8).ravel(), np.arange(len(texts) + 1) * likeness.slots
    )
    fields = [from_matrix(bands.view(np.int64)), sketches.to_arrow().cast(pa.binary())]
    return pa.StructArray.from_arrays(fields, ["bands", "sketch"])


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all buckets with more than one node, along with each bucket's ``leader``.

    The leader is the member with the largest total bucket size. Among edited copies it is the one
    closest to the original, which matches the most members and leads in every band.
    """
    members = nodes.select("node", "bytes", F.explode("bands").alias("group"))
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    # With both sides read from storage, adaptive execution can split the join for a skewed bucket.
    collisions = members.join(stage_as_parquet(sizes.where(F.col("size") > 1)), "group")
    scored = stage_as_parquet(
        collisions.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )
    with_leader = with_group_aggregate(
        scored, ["group"], "leader", F.max, F.struct("company", "node")
    )
    return stage_as_parquet(
        with_leader.withColumn("leader", F.col("leader.node")).drop("company")
    )


def _load_candidates(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Load the sketch and text for each node in ``nodes``."""
    node_keys = nodes.select(
        "node", "sketch", *(f"own.{name}" for name in DOCUMENT_KEY)
    )
    return stage_as_parquet(
        select_one_per_key(docs.select("doc_id", "text"), node_keys, "node", "sketch")
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group by leader, so each member is compared with it once however many buckets they share."""
    leader_groups = members.select(
        F.col("leader").alias("group"), "node", "bytes"
    ).distinct()
    member_columns = {
        "component": F.col("node"),
        "is_guest": F.col("node") != F.col("group"),
    }
    return leader_groups.withColumns(member_columns)


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Find buckets that still span several components. Pairs within the largest need no comparison."""
    non_leaders = members.where(
        (F.col("size") > 2) & (F.col("node") != F.col("leader"))
    )
    labelled = with_component(non_leaders, labels)
    component_sizes = labelled.groupBy("group", "component").count()
    bucket_stats = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("hosts"),
    )
    unresolved = labelled.join(bucket_stats.where(F.col("hosts") > 0), "group")
    return stage_as_parquet(
        unresolved.withColumn("is_guest", F.col("component") == F.col("largest"))
    )


def _with_shingle_counts(
    members: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Add each member's ``total`` shingles and a lower bound on those unique to its component (``own``)."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(build_shingle_bags(texts, width).sizes())

    nodes = (
        members.select("node", "component")
        .distinct()
        .join(_select_texts(candidates), "node")
    )
    totals = stage_as_parquet(
        nodes.withColumn(
            "total", map_texts(F.col("text"), count_shingles, "long")
        ).drop("text")
    )
    min_unique = F.greatest(F.col("total") - F.col("shared"), F.lit(0))
    counts = lookup_join(
        totals, _count_shared_shingles(nodes, width), ["component"]
    ).withColumn("own", min_unique)
    return stage_as_parquet(members.join(counts.select("node", "total", "own"), "node"))


def _count_shared_shingles(nodes: DataFrame, width: int) -> DataFrame:
    """Count each ``component``'s shingles that are ``shared`` with another, including repeats.

    The count is the total minus the component's unique shingles, which avoids joining on hot keys.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch):
            bags = build_shingle_bags(chunk["text"], width)
            components = take_rows(
                chunk, counts_to_row_indices(np.diff(bags.offsets)), "component"
            )
            yield {**components, "shingle": bags.elements, "weight": bags.weights}

    shingles = map_batches(
        nodes, explode_shingles, "component long, shingle long, weight long"
    )
    component_shingles = shingles.groupBy("component", "shingle").agg(
        F.max("weight").alias("weight")
    )
    shingle_stats = component_shingles.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.max("component").alias("component"),
        F.max("weight").alias("weight"),
    )
    negated_unique = shingle_stats.where(F.col("classes") == 1).select(
        "component", -F.col("weight")
    )
    signed_weights = component_shingles.select("component", "weight").union(
        negated_unique
    )
    return signed_weights.groupBy("component").agg(F.sum("weight").alias("shared"))


def _filter_by_similarity_bound(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound allows a match with another component in their bucket.

    Shingles unique to a component cannot be in the intersection. The other text adds to the union
    at least its own unique shingles, and at least the part of its total that exceeds the overlap.
    """
    minimums = members.groupBy("group").agg(
        F.min("total").alias("least_total"), F.min("own").alias("least_own")
    )
    max_overlap = F.col("total") - F.col("own")
    min_union = F.col("total") + F.greatest(
        "least_own", F.col("least_total") - max_overlap
    )
    return lookup_join(members, minimums, ["group"]).where(
        max_overlap / min_union >= likeness.threshold
    )


def _reassign_leaders(members: DataFrame) -> DataFrame:
    """Make the member with the fewest unique shingles the leader, as it is closest to the template."""
    members = members.select("group", "node", "bytes", "size", "own")
    with_leader = with_group_aggregate(
        members, ["group"], "leader", F.min, F.struct("own", "node")
    )
    return stage_as_parquet(
        with_leader.withColumn("leader", F.col("leader.node")).drop("own")
    )


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find verified edges within buckets. Only texts that pass the sketch filter are shuffled to tiles."""
    tiled = replicate_to_tiles(
        members.select(*_MEMBER_COLUMNS),
        F.lit(1 / (_SKETCHES_PER_TEXT * likeness.block_rows)),
    )
    sketches = tiled.join(candidates.select("node", "sketch"), "node")
    filtered = map_tiles(
        sketches, partial(_filter_by_sketch, likeness=likeness), _MEMBER_SCHEMA
    )

    block_fraction = F.greatest(
        F.col("bytes") / likeness.block_bytes, F.lit(1 / likeness.block_rows)
    )
    tiled = replicate_to_tiles(
        stage_as_parquet(filtered.distinct()), F.least(block_fraction, F.lit(1.0))
    )
    texts = tiled.join(_select_texts(candidates), "node")
    return stage_as_parquet(
        map_tiles(texts, partial(_verify_pairs, likeness=likeness), EDGE_SCHEMA)
    )


def _select_texts(candidates: DataFrame) -> DataFrame:
    return candidates.select("node", sanitize_text("text").alias("text"))


def _filter_by_sketch(tile: Tile, likeness: SimilarityConfig) -> Columns:
    """Keep rows whose sketch matches another candidate's in enough slots."""
    sketches = Texts.of(tile.rows["sketch"]).data.reshape(-1, likeness.slots)
    expected = likeness.slots * likeness.threshold
    min_matches = expected - _SKETCH_MARGIN * math.sqrt(
        expected * (1 - likeness.threshold)
    )
    is_close = _unresolved_pair_mask(tile)
    right_sketches = sketches[tile.right].T.copy()
    for i, sketch in enumerate(sketches[tile.left]):
        is_close[i] &= (right_sketches == sketch[:, None]).sum(
            axis=0, dtype=np.uint16
        ) >= min_matches
    row_indices = np.union1d(
        tile.left[is_close.any(axis=1)], tile.right[is_close.any(axis=0)]
    )
    return take_rows(tile.rows, row_indices, *_MEMBER_COLUMNS)


def _verify_pairs(tile: Tile, likeness: SimilarityConfig) -> Columns:
    """Return edges connecting the pairs whose exact weighted Jaccard similarity reaches the threshold."""
    bags = build_shingle_bags(tile.rows["text"], likeness.shingle_words)
    vocabulary, shingle_ids = np.unique(bags.elements, return_inverse=True)
    sizes = bags.sizes()
    is_match = _unresolved_pair_mask(tile)
    for i, row in enumerate(tile.left):
        row_slice = slice(*bags.offsets[row : row + 2])
        row_weights = np.zeros(len(vocabulary), np.int64)
        row_weights[shingle_ids[row_slice]] = bags.weights[row_slice]
        intersection = row_sums(
            np.minimum(row_weights[shingle_ids], bags.weights), bags.offsets
        )
        similarity = intersection / (sizes + sizes[row] - intersection)
        is_match[i] &= similarity[tile.right] >= likeness.threshold
    (node,), (left, right) = to_numpy_columns(tile.rows, "node"), np.nonzero(is_match)
    return contract_to_stars(node[tile.left[left]], node[tile.right[right]])


def _unresolved_pair_mask(tile: Tile) -> np.ndarray:
    (component,) = to_numpy_columns(tile.rows, "component")
    return tile.wanted & (component[tile.left, None] != component[tile.right])
