"""Build a block's longest common prefix (LCP) array from its Burrows-Wheeler transform (BWT).

The method is from Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013). It computes LCP values in increasing order, so
it can stop early at the minimum match length. The block is treated as a cyclic string.
"""

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BLOCK_BYTES = 2**_POSITION_BITS


def build_suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` bytes, using prefix doubling."""
    positions = np.arange(len(block))
    keys = np.zeros(len(block), np.int64)
    prefix_length = 2 * _POSITION_BITS // 8
    for offset in range(prefix_length):
        keys = keys << 8 | np.roll(block, -offset)
    ranks = np.zeros(len(block), np.int32)
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (MAX_BLOCK_BYTES - 1)
        if prefix_length >= depth:
            return suffix_array
        keys >>= _POSITION_BITS
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        keys = ranks.astype(np.int64) << _POSITION_BITS | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The frontier holds intervals of suffixes that share a prefix of ``length`` bytes. Each is
    extended backwards by every byte that precedes it. If a new interval has a previously unseen
    upper bound, the suffixes on either side of that bound share exactly ``length`` bytes. Only
    these intervals are extended further.
    """
    size = len(bwt)
    last_to_first, prev_occurrence, next_occurrence = _build_occurrence_tables(bwt)
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        start_per_row = np.repeat(starts, widths)
        rows = np.repeat(ends - np.cumsum(widths), widths) + np.arange(
            len(start_per_row)
        )
        # A byte's first and last occurrences in an interval map to the bounds of its extension.
        # Extensions do not overlap, so sorting starts and ends separately pairs them up.
        first_rows = rows.compress(prev_occurrence[rows] < start_per_row)
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        is_new = lcp.take(ends) == max_lcp
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]


def _build_occurrence_tables(
    bwt: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the LF mapping and the previous and next occurrence of each row's byte."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    last_to_first[order] = np.arange(size, dtype=np.int32)
    prev_occurrence[order], next_occurrence[order] = np.roll(order, 1), np.roll(
        order, -1
    )
    counts = np.bincount(bwt)
    ends = np.cumsum(counts)[counts > 0]
    prev_occurrence[order[ends - counts[counts > 0]]] = -1
    next_occurrence[order[ends - 1]] = size
    return last_to_first, prev_occurrence, next_occurrence
