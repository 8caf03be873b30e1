"""Pack document chunks into training sequences using best-two-fit bin packing.

The method is from Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
Chunks are hash-partitioned into shards, so each shard sees the full length distribution. Shards are
large enough that the space wasted in their last, partially filled sequences is negligible.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.arrays import counts_to_offsets, counts_to_row_indices
from pilotlight.llm.batches import Columns, groups, map_groups, to_numpy_columns
from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.workspace import stage_as_parquet


class _RemainingLengths:
    """Multiset of the lengths still to be packed. Chunks of equal length are interchangeable."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def longest_within(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def fullest_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits, or an empty tuple if none do.

        Ties go to the most balanced pair, which saves the shortest chunks for small gaps.
        """
        lengths = np.flatnonzero(self.counts[:free_space])
        shorter = np.arange(np.searchsorted(lengths, free_space // 2, "right"))
        longer = np.searchsorted(lengths, free_space - lengths[shorter], "right") - 1
        is_available = (longer > shorter) | (self.counts[lengths[shorter]] > 1)
        if not is_available.any():
            return ()
        sums = (lengths[shorter] + lengths[longer]) * is_available
        best = len(sums) - 1 - sums[::-1].argmax()
        return int(lengths[longer[best]]), int(lengths[best])


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins and return the lengths in each bin.

    Each bin is filled greedily with the longest chunk that fits. Its shortest chunk is then swapped
    for two unpacked chunks if that leaves less free space.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    remaining = _RemainingLengths(lengths, capacity)
    bins = []
    while remaining.lengths:
        packed, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            remaining.take(length)
            packed.append(length)
            free_space -= length
        if free_space and len(packed) > 1:
            pair = remaining.fullest_pair_within(free_space + packed[-1])
            if sum(pair) > packed[-1]:
                remaining.put_back(packed.pop())
                for length in pair:
                    remaining.take(length)
                packed += pair
        bins.append(packed)
    return bins


def pack(
    chunks: DataFrame, capacity: int = 2048, chunks_per_shard: int = 100_000
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset``, contiguous from 0.

    Other columns are preserved, and duplicate rows are packed separately. A row with a null or
    non-positive length gets nulls; one longer than ``capacity`` raises an error.
    The result does not depend on the order or partitioning of the input.
    """
    structs = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    indexed = stage_as_parquet(
        structs.withColumn("row", F.monotonically_increasing_id())
    )
    shards = indexed.count() // chunks_per_shard + 1
    lengths = indexed.where(F.col("piece.length") > 0).select(
        "row", "piece.length", F.xxhash64(F.to_json("piece")).alias("content")
    )
    # Salt the hash with the copy number, so that duplicate rows spread across all shards.
    copies = with_running_aggregates(
        lengths, ["content"], ["row"], copy=sum_before(F.lit(1))
    )
    salted_hash = F.xxhash64("content", "copy")
    sharded = copies.select(
        "row",
        "length",
        salted_hash.alias("draw"),
        F.pmod(salted_hash, shards).alias("shard"),
    )
    pack_shards = partial(_places, capacity=capacity, shards=shards)
    placements = map_groups(
        sharded, ["shard"], pack_shards, "row long, sequence_id long, offset long"
    )
    return indexed.join(placements, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, its ``doc_ids`` and its ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    assigned = packed.dropna(subset="sequence_id")
    grouped = assigned.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _places(batch: pa.RecordBatch, capacity: int, shards: int) -> Iterator[Columns]:
    for shard_rows in groups(batch, ["shard"]):
        row_ids, lengths, hashes, shard = to_numpy_columns(
            shard_rows, "row", "length", "draw", "shard"
        )
        bins = best_two_fit(lengths, capacity)
        packed_lengths = np.concatenate(bins)
        chunk_counts = np.array([len(packed) for packed in bins])
        bin_indices = counts_to_row_indices(chunk_counts)
        shard_offsets = counts_to_offsets(packed_lengths)
        offsets = (
            shard_offsets[:-1]
            - shard_offsets[counts_to_offsets(chunk_counts)[bin_indices]]
        )
        by_length = np.argsort(packed_lengths, kind="stable")
        yield {
            "row": row_ids[np.lexsort([hashes, lengths])],
            "sequence_id": bin_indices[by_length] * shards + shard,
            "offset": offsets[by_length],
        }
