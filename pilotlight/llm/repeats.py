"""Spark stages for finding repeated *windows*: fixed-length sequences of words or bytes.

Shuffling every window would move many times the corpus size. Instead, each window selects an
*anchor* that depends only on its content, and adjacent windows with the same anchor form a *run*.
Identical windows have identical anchors, which makes three steps safe:

1. Drop runs whose anchor is unique, as they contain no repeats. The rest are *candidates*.
2. Deduplicate candidates into weighted *segments*, so a million copies cost the same as one.
3. Group segments by anchor into bounded-size blocks and decide which windows to *keep*.

Candidate windows that are not kept are repeats. The caller supplies the anchors and the keep mask.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.llm.arrays import (
    combine,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from pilotlight.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    to_numpy_columns,
    iter_slices,
    take_rows,
)
from pilotlight.llm.documents import DOCUMENT_KEY, key_columns
from pilotlight.llm.texts import Spans, Texts, find_true_runs
from pilotlight.operators.joins import anti_join, semi_join
from pilotlight.workspace import measured_checkpoint, stage_as_parquet

SPANS_TYPE = "array<struct<start: long, length: long>>"

_SALT_GROUP_BYTES = 8 * 1024 * 1024

_LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "count")
_LOCATION_SCHEMA = (
    f"{DOCUMENT_KEY[0]} long, {DOCUMENT_KEY[1]} long, start int, count int"
)
_WINDOW_RUN_SCHEMA = (
    f"{_LOCATION_SCHEMA}, anchor long, name long, recurs boolean, salt int"
)
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, weight long, text binary"


class WindowRuns(NamedTuple):
    """Runs of ``count`` windows, beginning at ``start`` in the chunk's text at index ``row``.

    ``name`` is a content hash, and ``recurs`` flags anchors already known to occur more than once.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    name: np.ndarray
    recurs: np.ndarray


SplitFunction = Callable[[Texts], WindowRuns]
ExcerptFunction = Callable[[Texts, np.ndarray, np.ndarray, np.ndarray], Texts]
KeepMaskFunction = Callable[[pa.RecordBatch], np.ndarray]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOCUMENT_KEY`` columns and ``text`` cast to binary."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", *key_columns("text"), text.alias("text"))


def build_window_runs(
    offsets: np.ndarray,
    window: int,
    anchor_indices: np.ndarray,
    anchors: np.ndarray,
    hash_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> WindowRuns:
    """Merge adjacent windows with the same anchor into runs of at most ``window`` windows.

    The window at chunk position ``i`` uses the anchor occurrence ``anchors[anchor_indices[i]]``.
    Windows that cross a text boundary in ``offsets`` are dropped. ``hash_fn`` receives the start
    positions and window counts of the runs.
    """
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets(anchor_indices), offsets, ends]))
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_in_bounds = boundaries[:-1] < ends[row]
    row = row[is_in_bounds]
    start = boundaries[:-1][is_in_bounds]
    count = np.diff(boundaries)[is_in_bounds]
    anchor = anchors[anchor_indices[start]]

    run_bounds = run_offsets(row, anchor)
    count = row_sums(count, run_bounds)
    num_splits = -(-count // window)
    run_idx = counts_to_row_indices(num_splits)
    split_offset = concat_ranges(0, num_splits) * window
    row = row[run_bounds[run_idx]]
    start = start[run_bounds[run_idx]] + split_offset
    anchor = anchor[run_bounds[run_idx]]
    count = np.minimum(count[run_idx] - split_offset, window)
    hashes = hash_fn(start, count).view(np.int64)
    recurs = np.diff(run_bounds)[run_idx] > 1
    return WindowRuns(
        row, start - offsets[row], count, anchor.view(np.int64), hashes, recurs
    )


def find_candidate_runs(texts: DataFrame, split_fn: SplitFunction) -> DataFrame:
    """Return the runs whose anchor occurs more than once in the corpus.

    Each batch contributes at most two runs per anchor to the count. Any others are already known
    to be candidates and are salted, so a hot anchor cannot overload a task.
    """

    def split_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        runs = split_fn(Texts.of(chunk["text"]))._asdict()
        return pa.record_batch(take_rows(chunk, runs.pop("row"), *DOCUMENT_KEY) | runs)

    def split_and_salt_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for salt_group in iter_chunks(batch, _SALT_GROUP_BYTES):
            runs = pa.concat_batches(
                [split_chunk(chunk) for chunk in iter_chunks(salt_group)]
            )
            anchor, tiebreak, start = to_numpy_columns(
                runs, "anchor", DOCUMENT_KEY[1], "start"
            )
            order = np.argsort(anchor, kind="stable")
            excess_idx = order[2:][anchor[order[2:]] == anchor[order[:-2]]]
            salt = np.zeros(len(runs), np.int32)
            salt[excess_idx] = (tiebreak[excess_idx] ^ start[excess_idx]).astype(
                np.int32
            ) | 1
            yield dict(zip(runs.column_names, runs.columns), salt=salt)

    window_runs = map_batches(
        texts.drop("doc_id"), split_and_salt_batch, _WINDOW_RUN_SCHEMA
    )
    runs_with_counts = window_runs.withColumn(
        "met", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    is_candidate = F.col("recurs") | (F.col("salt") != 0) | (F.col("met") > 1)
    return stage_as_parquet(
        runs_with_counts.where(is_candidate).select(
            *_LOCATION_COLUMNS, "anchor", "name"
        )
    )


def deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, excerpt_fn: ExcerptFunction
) -> DataFrame:
    """Keep the first of each group of identical candidates, with the group size as ``weight``.

    ``excerpt_fn`` builds the ``text`` column from the chunk and each segment's row, start and count.
    """

    def extract_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch):
            row, segments = _flatten_document_entries(chunk)
            text = excerpt_fn(
                Texts.of(chunk["text"]), row, segments["start"], segments["count"]
            )
            yield take_rows(chunk, row, *DOCUMENT_KEY) | segments | {
                "text": text.to_arrow()
            }

    first_occurrences = _merge_duplicate_segments(
        candidates.withColumn("weight", F.lit(1)), "name"
    ).drop("name")
    texts_with_segments = texts.drop("doc_id").join(
        _collect_per_document(first_occurrences), list(DOCUMENT_KEY)
    )
    return stage_as_parquet(
        map_batches(texts_with_segments, extract_segments, _SEGMENT_SCHEMA)
    )


def split_skewed_anchors(
    segments: DataFrame,
    split_fns: Iterable[SplitFunction],
    excerpt_fn: ExcerptFunction,
    block_bytes: int,
) -> DataFrame:
    """Re-split segments until each anchor's segments fit in one block.

    A boilerplate phrase can anchor many distinct segments. Each of ``split_fns`` is applied in turn
    to give them more selective anchors; the last must anchor a window on its entire content.
    """
    unskewed_parts = []
    for split_fn in split_fns:
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("load")
        )
        skewed_anchors, metrics = measured_checkpoint(
            anchor_sizes.where(F.col("load") > block_bytes), anchors=F.count("*")
        )
        if not metrics["anchors"]:
            break
        unskewed_parts.append(anti_join(segments, skewed_anchors, ["anchor"]))
        resplit = _resplit_segments(
            semi_join(segments, skewed_anchors, ["anchor"]), split_fn, excerpt_fn
        )
        segments = stage_as_parquet(_merge_duplicate_segments(resplit, "text"))
    return reduce(DataFrame.unionByName, unskewed_parts, segments)


def with_repeat_flags(
    texts: DataFrame,
    candidates: DataFrame,
    segments: DataFrame,
    keep_mask_fn: KeepMaskFunction,
    block_bytes: int,
) -> DataFrame:
    """Join each text with its candidate and kept window ranges, for :func:`find_repeated_spans`.

    ``keep_mask_fn`` receives all segments for a set of anchors and returns a mask of the windows
    to keep.
    """

    def find_kept_ranges(batch: pa.RecordBatch) -> Iterator[Columns]:
        anchor_offsets = run_offsets(*to_numpy_columns(batch, "anchor"))
        block_offsets = run_offsets(
            Texts.of(batch["text"]).offsets[anchor_offsets[:-1]] // block_bytes
        )
        for block in iter_slices(batch, anchor_offsets[block_offsets]):
            start, count = to_numpy_columns(block, "start", "count")
            window_offsets = counts_to_offsets(count)
            runs = find_true_runs(keep_mask_fn(block), window_offsets)
            segment_idx = counts_to_row_indices(np.diff(runs.offsets))
            range_starts = (
                start[segment_idx] + runs.starts - window_offsets[segment_idx]
            )
            yield take_rows(block, segment_idx, *DOCUMENT_KEY) | {
                "start": range_starts,
                "count": runs.lengths,
            }

    kept_ranges = map_groups(
        segments, ["anchor"], find_kept_ranges, _LOCATION_SCHEMA
    ).withColumn("sign", F.lit(-1))
    signed_ranges = candidates.select(
        *_LOCATION_COLUMNS, F.lit(1).alias("sign")
    ).unionByName(kept_ranges)
    return texts.join(
        _collect_per_document(signed_ranges), list(DOCUMENT_KEY), "left"
    ).drop(*DOCUMENT_KEY)


def find_repeated_spans(
    chunk: pa.RecordBatch, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the words or bytes covered by a repeated window, as a mask and as spans per text."""
    row, signed_ranges = _flatten_document_entries(chunk)
    range_starts = offsets[row] + signed_ranges["start"]
    is_repeated = (
        _compute_coverage_depth(
            range_starts,
            range_starts + signed_ranges["count"],
            signed_ranges["sign"],
            offsets[-1],
        )
        > 0
    )
    starts, counts, _ = find_true_runs(is_repeated, offsets)
    is_covered = (
        _compute_coverage_depth(starts, starts + counts + window - 1, 1, offsets[-1])
        > 0
    )
    return is_covered, _to_span_lists(find_true_runs(is_covered, offsets), offsets)


def _merge_duplicate_segments(segments: DataFrame, content_column: str) -> DataFrame:
    merged = segments.groupBy("anchor", content_column).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"),
        F.sum("weight").alias("weight"),
    )
    return merged.select("first.*", "anchor", "weight", content_column)


def _resplit_segments(
    segments: DataFrame, split_fn: SplitFunction, excerpt_fn: ExcerptFunction
) -> DataFrame:
    def resplit_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch):
            texts = Texts.of(chunk["text"])
            row, start, count, anchor, _, _ = split_fn(texts)
            old_start, old_anchor = (
                column[row] for column in to_numpy_columns(chunk, "start", "anchor")
            )
            yield take_rows(chunk, row, *DOCUMENT_KEY, "weight") | {
                "start": old_start + start,
                "count": count,
                "anchor": combine(old_anchor.view(np.uint64), anchor).view(np.int64),
                "text": excerpt_fn(texts, row, start, count).to_arrow(),
            }

    return map_batches(segments, resplit_batch, _SEGMENT_SCHEMA)


def _collect_per_document(df: DataFrame) -> DataFrame:
    """Collect the non-key columns into one array per document, bounded in size by the text length."""
    entry = F.struct(*(name for name in df.columns if name not in DOCUMENT_KEY))
    return stage_as_parquet(
        df.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(entry).alias("listed"))
    )


def _flatten_document_entries(
    chunk: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten :func:`_collect_per_document` output into each entry's chunk row index and fields."""
    entries = pa.RecordBatch.from_struct_array(chunk["listed"].flatten())
    row = counts_to_row_indices(chunk["listed"].value_lengths().fill_null(0).to_numpy())
    return row, dict(
        zip(entries.column_names, to_numpy_columns(entries, *entries.column_names))
    )


def _compute_coverage_depth(
    starts: np.ndarray, ends: np.ndarray, signs: np.ndarray | int, size: int
) -> np.ndarray:
    """Sum the signs of the ranges that cover each position."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, signs)
    np.subtract.at(deltas, ends, signs)
    return np.cumsum(deltas[:-1], dtype=np.int32)


def _to_span_lists(spans: Spans, offsets: np.ndarray) -> pa.Array:
    starts = spans.starts - np.repeat(offsets[:-1], np.diff(spans.offsets))
    entries = pa.StructArray.from_arrays([starts, spans.lengths], ["start", "length"])
    return pa.ListArray.from_arrays(spans.offsets, entries)
