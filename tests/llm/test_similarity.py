"""Test fingerprints, near-duplicate detection and embedding links against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pilotlight.llm import near_dedup, queries
from pilotlight.llm.arrays import normalize_rows
from pilotlight.llm.bag_minhash import compute_signatures
from pilotlight.llm.clusters import EDGE_SCHEMA, find_connected_components
from pilotlight.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from pilotlight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    build_shingle_bags,
)
from pilotlight.llm.range_join import link_embeddings, find_reachable_cells
from pilotlight.llm.tiles import map_tiles, replicate_to_tiles
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, label int, embedding array<double>"


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[item], right[item]) for item in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def compute_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_component_min_ids(ids, edges):
    labels = compute_component_labels(len(ids), edges)
    components = [
        [row_id for row_id, row_label in zip(ids, labels) if row_label == label]
        for label in labels
    ]
    return [
        min((row_id for row_id in component if row_id is not None), default=None)
        for component in components
    ]


def compute_expected_clusters(rows):
    bags = []
    for row in rows:
        words = (row[1] or "").replace("İ", "i").lower().encode().split()
        bags.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        )
    pairs = combinations(range(len(rows)), 2)
    edges = [(i, j) for i, j in pairs if jaccard(bags[i], bags[j]) >= 0.8]
    ids = [row[0] for row in rows]
    return list(zip(ids, get_component_min_ids(ids, edges)))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


WEIGHTED_PAIRS = [
    ("a", "a a a a"),
    ("a " * 900 + "b " * 100, "a " * 300 + "b " * 300 + "c"),
    ("a b c d e f g h", "a b c d w x y z"),
    (generate_text(random.Random(0), 900), generate_text(random.Random(1), 700)),
]


@pytest.mark.parametrize("pair", WEIGHTED_PAIRS, ids=range(len(WEIGHTED_PAIRS)))
def test_bag_signatures_approximate_weighted_jaccard(pair):
    left, right = compute_signatures(build_shingle_bags(pa.array(pair), 1), 20_000)
    expected = jaccard(*(Counter(text.split()) for text in pair))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = [text for pair in WEIGHTED_PAIRS for text in pair]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 160), unbatched
    )


def test_fingerprints_approximate_weighted_jaccard(spark):
    # Suffixing each word with the trial number gives independent samples for the same pair of bags.
    rows = [
        (pair_id, trial, side, " ".join(f"{word}{trial}" for word in text.split()))
        for pair_id, texts in enumerate(WEIGHTED_PAIRS)
        for trial in range(100)
        for side, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "pair int, trial int, side int, text string")
    grouped = compute_fingerprints(docs_df, "pair", "trial", "side").groupBy(
        "pair", "trial"
    )
    pairs_df = grouped.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    actual = dict(
        pairs_df.groupBy("pair")
        .agg(F.avg(fingerprint_similarity(F.col("one"), F.col("other"))))
        .collect()
    )
    expected = [
        jaccard(*(Counter(text.split()) for text in pair)) for pair in WEIGHTED_PAIRS
    ]
    assert actual == pytest.approx(dict(enumerate(expected)), abs=0.02)


def test_fingerprints_handle_edge_cases_without_python_udfs(either_mode):
    rows = generate_edge_case_rows(random.Random(1))
    fingerprints_df = compute_fingerprints(
        with_conflicting_columns(documents(either_mode, rows)), "doc_id", "text"
    )
    actual = fingerprints_df.collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in rows
    )
    pairs = {((row.text or "").strip(), row.fingerprint) for row in actual}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert compute_fingerprints(documents(either_mode, [])).collect() == []


@pytest.fixture(scope="module")
def near_copies():
    """Return duplicates, an edit chain, borderline matches and texts with shared or repeated words."""
    rng = random.Random(2)
    base, cluster_base, passage, *chain = (
        generate_text(rng, num_words) for num_words in (200, 200, 100, 300)
    )
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    unique_words = [f"w{i}" for i in range(94)]
    texts = [
        base,
        base,
        base.upper(),
        apply_random_edits(rng, base, 2),
        apply_random_edits(rng, base, 30),
        *chain,
    ]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(60)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(40)]
    texts += [" ".join(unique_words[:end]) for end in (94, 76, 60)]
    texts += ["spam " * count for count in (100, 110, 300)]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows(rng)]


@pytest.mark.parametrize("block_rows", [256, 4])
def test_clusters_match_brute_force(spark, near_copies, block_rows):
    docs_df = with_conflicting_columns(documents(spark, near_copies))
    actual = near_duplicate_classes(
        docs_df, SimilarityConfig(block_rows=block_rows)
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        compute_expected_clusters(near_copies)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_candidate_pruning_preserves_matches_near_threshold(spark):
    rng = random.Random(7)
    template = generate_text(rng, 100)
    texts = [f"{template} {generate_text(rng, rng.randint(6, 40))}" for _ in range(400)]
    texts += [f"{text} {generate_text(rng, 2)}" for text in texts[:50]]
    texts += [f"{template} {'spam ' * count}" for count in range(30, 200, 24)]
    actual = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_rows=16)
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        compute_expected_clusters(list(enumerate(texts)))
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    template = generate_text(rng, 100)
    texts = [
        f"{template} {generate_text(rng, rng.randint(16, 40))}" for _ in range(3000)
    ]
    comparison_count = spark.sparkContext.accumulator(0)

    def counting_map_tiles(tiles_df, compare, schema):
        def counting_compare(tile):
            comparison_count.add(int(tile.wanted.sum()))
            return compare(tile)

        return map_tiles(tiles_df, counting_compare, schema)

    monkeypatch.setattr(near_dedup, "map_tiles", counting_map_tiles)
    actual = near_duplicate_classes(documents(spark, texts)).collect()
    assert sum(row.kept for row in actual) == len(texts)
    assert comparison_count.value < math.comb(len(texts), 2) / 100


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (9, other_text),
        (9, other_text),
        (9, "own"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(rows[1::2])


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_expected_clusters(queries.read_table(spark, data_dir).collect())
    assert to_multiset(
        queries.near_duplicates(spark, data_dir).drop("kept").collect()
    ) == to_multiset(expected)


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert link_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []


def test_tiles_are_bounded_and_cover_each_eligible_pair_once(spark):
    rows = [(node % 3 == 0, node, node % 5 > 1) for node in range(90)]
    rows = [
        *((int(group), *rest) for group, *rest in rows),
        (2, 0, False),
        (2, 1, True),
    ]
    members_df = spark.createDataFrame(rows, "group long, node long, is_guest boolean")

    def extract_pairs(tile):
        nodes, (left, right) = tile.rows["node"].to_numpy(), np.nonzero(tile.wanted)
        endpoints = np.sort([nodes[tile.left[left]], nodes[tile.right[right]]], axis=0)
        return {
            "low": endpoints[0],
            "high": endpoints[1],
            "rows": np.full(len(left), len(nodes)),
        }

    tiles_df = replicate_to_tiles(members_df, F.lit(1 / 6))
    actual = map_tiles(
        tiles_df, extract_pairs, "low long, high long, rows int"
    ).collect()
    assert max(row.rows for row in actual) <= 24
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (left_row[1], right_row[1])
        for left_row, right_row in combinations(rows, 2)
        if left_row[0] == right_row[0] and not (left_row[2] and right_row[2])
    )


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=20
    )
    labels = enumerate(compute_component_labels(300, edges))
    assert dict(components_df.collect()) == {
        node: label for node, label in labels if node != label
    }


def cosine(left, right):
    elements = [*(left or [None]), *(right or [None])]
    if (
        None in elements
        or not all(map(math.isfinite, elements))
        or len(left) != len(right)
    ):
        return -1
    norms = math.hypot(*left), math.hypot(*right)
    return np.divide(left, norms[0]) @ np.divide(right, norms[1]) if all(norms) else -1


@pytest.mark.parametrize("cell_rows", [1024, 12])
def test_embedding_links_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    labelled_vectors = [(i % 2, rng.normal(size=4).tolist()) for i in range(200)]
    labelled_vectors += [
        (2, (centre + rng.normal(0, 0.3, 16)).tolist()) for _ in range(70)
    ]
    labelled_vectors += [(2, centre.tolist())] * 20 + [(None, centre.tolist())] * 2
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1e300, 1e300],
    ]
    labelled_vectors += [
        (3, vector)
        for vector in [*edge_cases, *edge_cases, [1e-300, 1e-300], [1.0, 1.0, 0.0]]
    ]
    rows = [(i, *row) for i, row in enumerate(labelled_vectors)]
    rows += [rows[0], (None, 2, centre.tolist()), (None, 4, [1.0]), (5, 5, [1.0])]

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if rows[i][1] is not None and rows[i][1] == rows[j][1]
        if cosine(rows[i][2], rows[j][2]) >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    ids = [row[0] for row in rows]
    expected = [
        (vec_id, degrees[i], min_id, vec_id == min_id)
        for i, (vec_id, min_id) in enumerate(
            zip(ids, get_component_min_ids(ids, edges))
        )
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert to_multiset(
        link_embeddings(vectors_df, cell_rows=cell_rows).collect()
    ) == to_multiset(expected)


def test_prunes_distant_cells_without_false_negatives():
    points = normalize_rows(np.random.default_rng(6).normal(size=(800, 3)))
    cell_ids, reachable_mask = find_reachable_cells(points, points[:40], radius=0.2)
    left, right = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) <= 0.2)
    assert reachable_mask[left, cell_ids[right]].all() and reachable_mask.mean() < 0.15
