"""Tests for word- and byte-level deduplication against brute-force sliding-window references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pilotlight.llm import queries
from pilotlight.llm.arrays import mix64
from pilotlight.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from pilotlight.llm.recompression import select_best_interior_symbols, recompress
from pilotlight.llm.substring_dedup import remove_repeated_passages
from pilotlight.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def by_id(row):
    return row[0] is None, row[0] or 0


def remove_duplicate_windows_reference(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=by_id):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduped_bytes = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            deduped_bytes.decode(),
        )
    return [results[row[:2]] for row in rows]


def remove_repeated_substrings_reference(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    substrings = (
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    counts = Counter(substrings)
    for row, text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_removed[start : start + length] = True
        num_spans = int((np.diff(is_removed.astype(int), prepend=0) == 1).sum())
        deduped_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield row[0], len(text), int(is_removed.sum()), num_spans, deduped_bytes


def collect_byte_results(result_df):
    return [
        (*row[:3], len(row.removed), bytes(row.kept)) for row in result_df.collect()
    ]


@pytest.fixture(scope="module")
def tangled():
    """Return rows with duplicates, edits, overlaps near the window size, runs and boilerplate."""
    rng = random.Random(3)
    base = generate_text(rng, 300)
    boilerplate = generate_text(rng, 14)
    texts = [
        base,
        base,
        base.replace(" ", "\n\t ", 40),
        base[:700] + " changed " + base[700:],
    ]
    for size in (18, 19, 20, 21, 27, 30, 33, 60):
        passage = generate_text(rng, size, "south")
        texts += [
            f"{generate_text(rng, 9)} {passage} {generate_text(rng, 30)}",
            f"{passage} x",
            passage,
        ]
    for size in (199, 200, 201):
        substring = generate_text(rng, 80)[:size]
        texts += [f"<{substring}>", f"[{substring}]", chr(size - 100) * size]
    texts += [f"w{size} " * size for size in (19, 20, 21, 22, 45, 400)]
    texts += ["ab cd " * 11, "one two three " * 70, "p q q q r " * 30]
    texts += [
        f"{generate_text(rng, 25)} {boilerplate} {generate_text(rng, 25)}"
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows(rng)]


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 2**21), (20, 64), (3, 2**12)])
def test_passage_dedup_matches_reference(spark, tangled, window, block_bytes):
    docs = with_conflicting_columns(documents(spark, tangled))
    result = (
        remove_repeated_passages(docs, window, block_bytes).drop("removed").collect()
    )
    assert to_multiset(result) == to_multiset(
        remove_duplicate_windows_reference(tangled, window)
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(200, 2**18), (200, 600), (24, 2**12)]
)
def test_byte_dedup_matches_reference(spark, tangled, length, block_bytes):
    docs = with_conflicting_columns(documents(spark, tangled))
    result = collect_byte_results(remove_repeated_bytes(docs, length, block_bytes))
    assert to_multiset(result) == to_multiset(
        remove_repeated_substrings_reference(tangled, length)
    )


def test_spans_report_removed_word_positions(spark):
    docs = documents(spark, ["a b c d", "x a b c y b c d"])
    last_doc = remove_repeated_passages(docs, window=3).where("doc_id = 1").first()
    assert (list(map(tuple, last_doc.removed)), last_doc.text) == (
        [(1, 3), (5, 3)],
        "x y",
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_dedup_handles_empty_input(spark, remove, texts):
    assert [row.n_removed for row in remove(documents(spark, texts)).collect()] == [
        0
    ] * len(texts)


def test_dedup_queries_match_reference(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    rows = [tuple(row) for row in queries.read_table(spark, dataset_dir).collect()]
    assert to_multiset(
        queries.repeated_passages(spark, dataset_dir).collect()
    ) == to_multiset(
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in remove_duplicate_windows_reference(rows, 20)
    )
    assert to_multiset(
        queries.repeated_bytes(spark, dataset_dir).collect()
    ) == to_multiset(
        (*counts, hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, deduped_bytes in remove_repeated_substrings_reference(rows, 200)
    )


word_ids_strategy = st.lists(st.integers(0, 4), max_size=30)


@given(
    st.lists(st.integers(0, 4), min_size=20, max_size=20),
    word_ids_strategy,
    word_ids_strategy,
)
@settings(deadline=None, max_examples=300, database=None)
def test_window_symbol_selection_is_independent_of_context(passage, prefix, suffix):
    def select_symbol(words, start):
        symbols = recompress(mix64(np.array(words, np.uint64)), rounds=4)
        index = select_best_interior_symbols(symbols, np.array(words) + 1, 20)[start]
        return (
            symbols.name[index],
            symbols.low[index] - start,
            symbols.high[index] - start,
        )

    assert select_symbol(prefix + passage + suffix, len(prefix)) == select_symbol(
        passage, 0
    )


@given(st.text("abc", min_size=1, max_size=80), st.integers(1, 25))
@settings(deadline=None, max_examples=300, database=None)
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    block = np.frombuffer(text.encode(), np.uint8)
    suffix_array = build_suffix_array(block, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    expected = [
        next((i for i in range(limit) if left[i] != right[i]), limit)
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert prefixes == sorted(prefixes)
    assert build_lcp_array(block[suffix_array - 1], limit).tolist() == [0, *expected]
