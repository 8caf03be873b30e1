"""Tests for token chunking and packing, checked against the tokenizer and a lower bound."""

import math
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pilotlight.llm import queries, tokens
from pilotlight.llm.packing import best_two_fit, pack, build_training_sequences
from pilotlight.llm.tokens import ID_TYPE, tokenize_and_split, resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "it's ́a ΟΔΟΣ x y z \x1c\x85 'S",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    *("a " * count for count in (2046, 2047, 2048, 4095)),
]


def compute_expected_chunks(rows, tokenizer_name, max_tokens=2048):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = np.array(token_ids[start : start + max_tokens], ID_TYPE)
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_validated_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = []
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id):
        end = 0
        for chunk in chunks:
            assert chunk.offset == end
            end += chunk.length
        lengths.append(end)
    return lengths


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, word_by_word):
    rows = [
        *enumerate(TOKENIZER_EDGE_CASES),
        *generate_edge_case_rows(random.Random(1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks_df = tokenize_and_split(
        docs, resolve_tokenizer_path(name), word_by_word=word_by_word
    )
    assert to_multiset(chunks_df.collect()) == to_multiset(
        compute_expected_chunks(rows, name)
    )


@pytest.mark.parametrize("remembered", [10, 10_000])
def test_word_cache_does_not_change_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    rng = random.Random(3)
    tokenizer_json = resolve_tokenizer_path(queries.TOKENIZER).read_bytes()
    encoder = tokens._Encoder(tokenizer_json)
    caching_encoder = tokens._CachingWordEncoder(tokenizer_json)
    for text in [
        "a b",
        "b a",
        "",
        "a \x01 c\x01",
        *(generate_text(rng, 300) for _ in range(4)),
    ]:
        texts = pa.array([text, text.upper()])
        assert all(
            map(np.array_equal, caching_encoder.encode(texts), encoder.encode(texts))
        )


def test_best_two_fit_swaps_shortest_chunk_for_two_to_save_a_bin():
    assert best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10) == [[5, 3, 2], [4, 4, 2]]
    assert best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10) == [[4, 3, 3], [4, 3, 3]]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None)
def test_every_length_is_packed_once_and_no_bin_overflows(lengths):
    bins = best_two_fit(np.array(lengths, np.int64), 30)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= 30 for bin_items in bins)


def test_chunk_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="between 1 and 10"):
        best_two_fit(np.array([3, 11]), 10)


def test_multi_shard_packing_preserves_all_chunks(spark):
    rng = random.Random(2)
    rows = [
        *enumerate(generate_text(rng, rng.randint(1, 40)) for _ in range(400)),
        *generate_edge_case_rows(rng),
    ]
    chunks_df = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER), 128
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "1 AS row", "2 AS shard", "3 AS offset"), 128, 500
    )
    lengths = get_validated_sequence_lengths(packed_df.collect())
    assert max(lengths) <= 128 and len(lengths) <= 1.02 * sum(lengths) / 128

    unpacked = []
    for row in build_training_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths)[:-1])
        unpacked += zip(row.doc_ids, (chunk.tobytes() for chunk in chunks))
    expected = compute_expected_chunks(rows, queries.TOKENIZER, 128)
    assert to_multiset(unpacked) == to_multiset(
        (chunk[0], chunk[-1]) for chunk in expected
    )


def test_null_and_zero_length_rows_are_not_assigned_a_sequence(spark):
    packed_df = pack(spark.createDataFrame([(None,), (0,), (5,)], "length int"))
    assert to_multiset(packed_df.collect()) == to_multiset(
        [(None, None, None), (0, None, None), (5, 0, 0)]
    )
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_packing_query_is_within_one_sequence_of_lower_bound(spark, recorded):
    packed_rows = queries.packed_sequences(spark, recorded).collect()
    lengths = get_validated_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
    expected = compute_expected_chunks(
        queries.read_table(spark, recorded).collect(), queries.TOKENIZER
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    )


def test_packing_is_independent_of_input_order(spark):
    chunks = [(doc_id, 1 + doc_id % 7) for doc_id in range(200)] + [(999, 3)] * 100

    def collect_assignments(rows):
        packed_df = pack(
            spark.createDataFrame(rows, "doc_id long, length long"), 16, 80
        )
        return sorted(map(tuple, packed_df.collect()))

    assert collect_assignments(chunks) == collect_assignments(chunks[::-1])
