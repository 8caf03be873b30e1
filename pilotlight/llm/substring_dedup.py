"""Substring deduplication: use recompression to remove passages seen earlier in the corpus.

Each window of words is anchored at one of its interior symbols. Only windows that share an anchor
can be duplicates, and they are verified within that anchor by a fingerprint of all their words.
A false positive requires two different windows to match on both anchor and 64-bit fingerprint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.arrays import (
    combine,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    rolling_hashes,
)
from pilotlight.llm.batches import Columns, iter_chunks, map_batches, to_numpy_columns
from pilotlight.llm.documents import DOCUMENT_KEY
from pilotlight.llm.recompression import select_best_interior_symbols, recompress
from pilotlight.llm.repeats import (
    SPANS_TYPE,
    WindowRuns,
    deduplicate_segments,
    select_keyed_texts,
    find_repeated_spans,
    build_window_runs,
    find_candidate_runs,
    with_repeat_flags,
    split_skewed_anchors,
)
from pilotlight.llm.texts import SPACE, Texts

_FINGERPRINT_BYTES = 8


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Null ids sort
    last, and different texts with the same id are ordered by hash. Exact duplicate rows count as
    the same document and get the same result. No words are removed from texts shorter than a window.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans
    as zero-based word ranges, and ``text``: the remaining words joined by single spaces, or an
    empty string for a null text. ``block_bytes`` limits how much data a task compares at once and
    does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    candidates = find_candidate_runs(texts, partial(_split_at_symbols, window=window))
    segments = deduplicate_segments(
        texts, candidates, partial(_get_window_fingerprints, window=window)
    )
    segments = split_skewed_anchors(
        segments, [_split_into_windows], _slice_fingerprints, block_bytes
    )
    flagged_texts = with_repeat_flags(
        texts, candidates, segments, _is_first_occurrence, block_bytes
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
    )
    deduplicated = map_batches(
        flagged_texts, partial(_remove_duplicate_spans, window=window), schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _split_at_symbols(texts: Texts, window: int) -> WindowRuns:
    words = texts.words()
    word_hashes = texts.names(words.starts, words.lengths)
    # Symbol contexts roughly double each round, so later rounds create none that fit in a window.
    symbols = recompress(word_hashes, rounds=window.bit_length() - 1)
    fingerprints = rolling_hashes(word_hashes, window)

    def hash_runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
        # Together, the first and last windows of a run cover all of its words.
        return combine(
            combine(fingerprints[start], fingerprints[start + count - 1]), count
        )

    # Identical windows also share the symbol's context, so hash it to exclude coincidental matches.
    prefix_sums = np.cumsum(np.insert(word_hashes, 0, 0))
    context_hashes = prefix_sums.take(symbols.high, mode="clip") - prefix_sums.take(
        symbols.low, mode="clip"
    )
    anchor_indices = select_best_interior_symbols(symbols, words.lengths, window)
    return build_window_runs(
        words.offsets,
        window,
        anchor_indices,
        combine(symbols.name, context_hashes),
        hash_runs,
    )


def _get_window_fingerprints(
    texts: Texts, row: np.ndarray, start: np.ndarray, count: np.ndarray, window: int
) -> Texts:
    """Encode each segment as its window fingerprints, which are much smaller than their words."""
    words = texts.words()
    fingerprints = rolling_hashes(texts.names(words.starts, words.lengths), window)
    packed_fingerprints = Texts(
        fingerprints.view(np.uint8), words.offsets * _FINGERPRINT_BYTES
    )
    return _slice_fingerprints(packed_fingerprints, row, start, count)


def _slice_fingerprints(
    pieces: Texts, row: np.ndarray, start: np.ndarray, count: np.ndarray
) -> Texts:
    fingerprints = pieces.data.view(np.uint64)[
        concat_ranges(pieces.offsets[row] // _FINGERPRINT_BYTES + start, count)
    ]
    return Texts(
        fingerprints.view(np.uint8), counts_to_offsets(count) * _FINGERPRINT_BYTES
    )


def _split_into_windows(pieces: Texts) -> WindowRuns:
    fingerprints = pieces.data.view(np.uint64)
    offsets = pieces.offsets // _FINGERPRINT_BYTES
    return build_window_runs(
        offsets,
        1,
        np.arange(len(fingerprints)),
        fingerprints,
        lambda start, _: fingerprints[start],
    )


def _is_first_occurrence(block: pa.RecordBatch) -> np.ndarray:
    anchor, doc_order, tiebreak, start, count = to_numpy_columns(
        block, "anchor", *DOCUMENT_KEY, "start", "count"
    )
    fingerprints = Texts.of(block["text"]).data.view(np.uint64)
    window_anchors = anchor[counts_to_row_indices(count)]
    segment_order = np.lexsort([start, tiebreak, doc_order, anchor])
    window_order = concat_ranges(
        counts_to_offsets(count)[segment_order], count[segment_order]
    )
    window_order = window_order[np.argsort(fingerprints[window_order], kind="stable")]
    is_first = np.zeros(len(fingerprints), bool)
    is_first[
        window_order[
            run_offsets(fingerprints[window_order], window_anchors[window_order])[:-1]
        ]
    ] = True
    return is_first


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batch):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        is_removed, spans = find_repeated_spans(chunk, words.offsets, window)
        n_words = np.diff(words.offsets)
        n_removed = row_sums(is_removed, words.offsets)
        starts = words.starts[~is_removed]
        lengths = words.lengths[~is_removed]
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": spans,
            "text": _join_words(
                texts, starts, lengths, counts_to_offsets(n_words - n_removed)
            ).to_arrow(),
        }


def _join_words(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> Texts:
    """Join the given words of each text with single spaces."""
    needs_separator = np.ones(len(starts) + 1, bool)
    needs_separator[offsets] = False
    needs_separator = needs_separator[1:]
    data = texts.data[concat_ranges(starts, lengths + needs_separator)]
    output_offsets = counts_to_offsets(lengths + needs_separator)
    data[output_offsets[1:][needs_separator] - 1] = SPACE
    return Texts(data, output_offsets[offsets])
