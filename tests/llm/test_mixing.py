"""Tests for source mixing, checked against sequential Sainte-Lague apportionment."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from pilotlight.llm import queries
from pilotlight.llm.mixing import (
    MixConfig,
    mix_documents,
    build_shard_excerpts,
    compute_shard_quotas,
    compute_corpus_stats,
    compute_source_targets,
    allocate_document_words,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "Web", "books", "é", None], [12, 1, 3, 2, 2], k=300)
    rows = [
        (n, generate_text(rng, rng.randint(1, 400)), "north", source)
        for n, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        documents(spark, [*rows, *generate_edge_case_rows(rng), (0, "", None, "blank")])
    )


@pytest.fixture(scope="module")
def census(docs):
    return compute_corpus_stats(docs)


@pytest.fixture(scope="module")
def mix(census):
    return replace(queries.build_standard_mix(census), shard_blocks=700)


def test_weights_follow_code_point_order_with_null_last(mix):
    assert mix.weights == {
        "": 3,
        "Web": 1,
        "blank": 2,
        "books": 3,
        "web": 1,
        "é": 2,
        None: 3,
    }


def test_shortfall_from_capped_sources_is_redistributed():
    mix = MixConfig({"a": 3, "b": 2, "c": 1, "absent": 9}, share=1.5, max_repeats=2)
    sizes = {"a": 10, "b": 40, "c": 90, "unweighted": 0}
    assert compute_source_targets(sizes, mix) == {
        "a": 20,
        "b": 80,
        "c": 110,
        "unweighted": 0,
    }
    assert compute_source_targets(sizes, replace(mix, share=9)) == {
        "a": 20,
        "b": 80,
        "c": 180,
        "unweighted": 0,
    }


def test_shard_quotas_match_sainte_lague_apportionment(census, mix):
    targets = compute_source_targets(census.sizes, mix)
    allocated = Counter()
    expected = Counter()
    for block_index in range(round(sum(targets.values()) / mix.block_words)):
        selected_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected_source] += 1
        expected[block_index // mix.shard_blocks, selected_source] += 1
    quotas = compute_shard_quotas(census, mix).collect()
    assert Counter({(row.shard, row.source): row.blocks for row in quotas}) == expected


def test_shards_match_word_allocations_and_meet_source_targets(census, mix):
    allocations_df = allocate_document_words(census, mix)
    excerpts = build_shard_excerpts(census, mix).collect()
    words_by_doc = Counter()
    words_by_source = Counter()
    words_by_shard = Counter()
    for row in excerpts:
        words_by_doc[row.doc_id] += row.n_words
        words_by_source[row.source] += row.n_words
        words_by_shard[row.shard] += row.n_words
    assert words_by_doc == Counter(
        dict(allocations_df.groupBy("doc_id").sum("taken").collect())
    )
    for source, target in compute_source_targets(census.sizes, mix).items():
        assert words_by_source[source] == pytest.approx(target, abs=2 * mix.block_words)
    assert words_by_shard[0] == words_by_shard[5] == mix.shard_blocks * mix.block_words
    assert allocations_df.count() == census.documents.count()
    assert allocations_df.where("NOT taken BETWEEN 0 AND 2 * size").isEmpty()


def test_sampling_depends_on_seed_but_not_partitioning(docs, census, mix):
    baseline = to_multiset(allocate_document_words(census, mix).collect())
    assert (
        to_multiset(
            allocate_document_words(
                compute_corpus_stats(docs.repartition(7, "text")), mix
            ).collect()
        )
        == baseline
    )
    assert (
        to_multiset(allocate_document_words(census, replace(mix, seed=1)).collect())
        != baseline
    )


def test_mixing_resamples_whole_documents(docs, census, mix):
    mixed_df = mix_documents(docs, census, mix)
    assert mixed_df.dtypes == docs.dtypes
    sizes = compute_corpus_stats(mixed_df).sizes
    for source, target in compute_source_targets(census.sizes, mix).items():
        max_doc_words = 60_000 if source == "" else 400
        assert sizes.get(source, 0) == pytest.approx(target, abs=max_doc_words / 2 + 32)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_mixing_handles_empty_input(either_mode, texts):
    docs = documents(either_mode, texts)
    corpus_stats = compute_corpus_stats(docs)
    mix = queries.build_standard_mix(corpus_stats)
    assert [
        row[1:] for row in allocate_document_words(corpus_stats, mix).collect()
    ] == [(0, 0, 0, 0)] * len(texts)
    assert (
        build_shard_excerpts(corpus_stats, mix).isEmpty()
        and mix_documents(docs, corpus_stats, mix).isEmpty()
    )


def test_mixing_query_upsamples_corpus_by_50_percent(spark, recorded):
    totals = queries.source_mix(spark, recorded).groupBy().sum("size", "taken").first()
    assert totals[1] == pytest.approx(1.5 * totals[0], rel=0.001)
