"""Flat array representations of a chunk of texts, as bytes, words or characters."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pilotlight.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)

SPACE = ord(" ")

_BAG_HASH_BITS = 48
_LANE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a chunk; spans ``offsets[i]`` to ``offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated byte strings; string ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the strings as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self) -> Spans:
        """Return the spans of words, delimited by ASCII whitespace."""
        return self.runs((self.data != SPACE) & (self.data - np.uint8(9) > 4))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        return find_true_runs(mask, self.offsets)

    def lanes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def names(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, deterministic across tasks."""
        counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, counts) << 3
        lanes = self.lanes()[np.repeat(starts, counts) + byte_offsets]
        lanes &= _LANE_MASKS[np.minimum(np.repeat(lengths, counts) - byte_offsets, 8)]
        lane_hashes = mix64(lanes + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        return combine(row_sums(lane_hashes, counts_to_offsets(counts)), lengths)


class Characters(NamedTuple):
    """Concatenated Unicode code points, with the same layout as :class:`Texts`."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Characters":
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        return cls(
            points, counts_to_offsets(np.array([len(text) for text in texts], np.int64))
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply ``func`` to every character, calling it once per distinct character."""
        counts = np.bincount(self.points)
        distinct_points = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), dtype)
        lookup[distinct_points] = [func(chr(point)) for point in distinct_points]
        return lookup[self.points]


class Bags(NamedTuple):
    """One multiset per text, stored as distinct elements and their counts."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> "Bags":
        """Count ``hashes``, where text ``i`` has ``counts[i]``. Requires under 65,536 texts."""
        text_keys = np.arange(len(counts) + 1, dtype=np.uint64) << _BAG_HASH_BITS
        keys = np.repeat(text_keys[:-1], counts) | hashes >> (64 - _BAG_HASH_BITS)
        keys, weights = np.unique(keys, return_counts=True)
        return cls(
            keys & (2**_BAG_HASH_BITS - 1), weights, np.searchsorted(keys, text_keys)
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return row_sums(self.weights, self.offsets)


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values within each row of a ragged array."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
    return Spans(starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets))
