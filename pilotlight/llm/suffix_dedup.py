"""Exact substring deduplication using the Burrows-Wheeler transform (BWT).

A single suffix array over the corpus would be many times the corpus size. Instead, suffixes are
partitioned by the minimizer of their first ``min_bytes`` bytes, so all suffixes that could share a
prefix of that length land in the same block. Each block is transformed independently, and interval
expansion finds the suffixes with a common prefix of at least ``min_bytes``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pilotlight.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    sliding_minima,
    rolling_hashes,
)
from pilotlight.llm.batches import Columns, iter_chunks, map_batches, to_numpy_columns
from pilotlight.llm.burrows_wheeler import (
    MAX_BLOCK_BYTES,
    build_lcp_array,
    build_suffix_array,
)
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
from pilotlight.llm.texts import Texts

_LANE_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 256 * 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Each row is a separate document regardless of its id,
    so duplicate rows match each other.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (0-based
    byte spans) and ``kept`` (the remaining bytes). ``kept`` is binary because a span may end
    mid-character, and is empty for null text. ``block_bytes`` sets the BWT block size and does not
    affect the result.
    """
    if not _LANE_BYTES <= min_bytes <= block_bytes <= MAX_BLOCK_BYTES // 2:
        raise ValueError(
            f"a match needs {_LANE_BYTES} bytes and must fit a block of at most 1 MiB"
        )
    initial_splitter, *finer_splitters = (
        partial(_split_at_minimizers, window=min_bytes, gram=gram)
        for gram in _get_ngram_sizes(min_bytes)
    )
    extract_substrings = partial(_extract_substrings, window=min_bytes)
    texts = select_keyed_texts(docs)
    candidates = find_candidate_runs(texts, initial_splitter)
    segments = deduplicate_segments(texts, candidates, extract_substrings)
    segments = split_skewed_anchors(
        segments, finer_splitters, extract_substrings, block_bytes
    )
    is_unique = partial(_is_unique, window=min_bytes)
    flagged = with_repeat_flags(texts, candidates, segments, is_unique, block_bytes)
    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return map_batches(
        flagged, partial(_remove_duplicate_spans, window=min_bytes), schema
    )


def _get_ngram_sizes(window: int) -> list[int]:
    """Return increasing minimizer sizes, ending at ``window``. Shorter ones yield fewer runs."""
    sizes = [max(_LANE_BYTES, window // 6 // _LANE_BYTES * _LANE_BYTES)]
    while sizes[-1] < window:
        sizes.append(window - (window - sizes[-1]) // 4)
    return sizes


def _split_at_minimizers(texts: Texts, window: int, gram: int) -> WindowRuns:
    """Anchor each window at its lowest-hash n-gram of ``gram`` bytes, the leftmost on ties."""
    ngram_hashes = rolling_hashes(mix64(texts.lanes()), gram, covered=_LANE_BYTES)
    sort_keys = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    minimizer_positions = sliding_minima(sort_keys, window - gram + 1).astype(np.uint32)

    def hash_runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
        return texts.names(start, count + window - 1)

    return build_window_runs(
        texts.offsets, window, minimizer_positions, ngram_hashes, hash_runs
    )


def _extract_substrings(
    texts: Texts, row: np.ndarray, start: np.ndarray, count: np.ndarray, window: int
) -> Texts:
    lengths = count + window - 1
    return Texts(
        texts.data[concat_ranges(texts.offsets[row] + start, lengths)],
        counts_to_offsets(lengths),
    )


def _is_unique(block: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag windows that occur once in their suffix array interval, counting segment duplicates."""
    segments, (count, weight) = Texts.of(block["text"]), to_numpy_columns(
        block, "count", "weight"
    )
    suffixes = build_suffix_array(segments.data, window)
    lcp = build_lcp_array(segments.data[suffixes - 1], window)
    intervals = np.append(np.flatnonzero(lcp < window), len(lcp))

    # Suffixes whose window crosses a segment boundary get zero weight, so no separators are needed.
    starts = concat_ranges(segments.offsets[:-1], count)
    weights = np.zeros(len(suffixes), np.uint8)
    weights[starts] = np.repeat(np.minimum(weight, 2), count)
    is_unique = np.empty(len(suffixes), bool)
    is_unique[suffixes] = np.repeat(
        row_sums(weights[suffixes], intervals) == 1, np.diff(intervals)
    )
    return is_unique[starts]


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batch):
        texts = Texts.of(chunk["text"])
        is_removed, spans = find_repeated_spans(chunk, texts.offsets, window)
        n_bytes = np.diff(texts.offsets)
        n_removed = row_sums(is_removed, texts.offsets)
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": spans,
            "kept": Texts(
                texts.data[~is_removed], counts_to_offsets(n_bytes - n_removed)
            ).to_arrow(),
        }
