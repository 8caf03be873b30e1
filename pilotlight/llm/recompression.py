"""Recompression of word sequences, based on Jez, "Recompression" (2016).

Each round replaces every run of a repeated symbol, and then every pair of a *left* and a *right*
symbol, with a new symbol. A symbol's ``name`` is a hash of what it replaces, and one bit of that
hash per round marks it as left or right. All tasks therefore derive the same global grammar
without a shared dictionary.

Identical passages compress identically except near their boundaries, so each symbol tracks its
*context*: the range of words it depends on. A symbol is *interior* to a passage that contains its
entire context, and then appears at the same position in every copy of that passage.
"""

from typing import NamedTuple

import numpy as np

from pilotlight.llm.arrays import combine, counts_to_offsets, run_offsets

MIN_RARE_BYTES = 32


class Symbols(NamedTuple):
    """Symbol hashes (``name``) and their contexts, as word ranges ``[low, high)``."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return self._make(column[indices] for column in self)


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Return the input words and all symbols created, ordered by level and then by position."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    sequence = Symbols(word_hashes, positions, positions + 1)
    levels = [sequence]
    for round_number in range(rounds if len(word_hashes) else 0):
        sequence, runs = _compress_runs(sequence)
        sequence, pairs = _compress_pairs(sequence, round_number)
        levels += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*levels)))


def select_best_interior_symbols(
    symbols: Symbols, word_lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of the highest-ranked interior symbol for each window.

    A context needs many bytes to be rare, but few words to be interior to many windows. The best
    symbol therefore has the fewest context words among those with at least ``MIN_RARE_BYTES``,
    falling back to the one with the most bytes. Ties are broken by hash, level and position, so
    identical windows select the same symbol.
    """
    word_count = len(word_lengths)
    context_width = symbols.high - symbols.low
    is_eligible = (
        (context_width <= window) & (symbols.low >= 0) & (symbols.high <= word_count)
    )
    indices = np.flatnonzero(is_eligible)
    indices = indices[
        np.argsort(
            context_width[indices].astype(np.min_scalar_type(window)), kind="stable"
        )
    ]
    hashes, low, high = symbols.at(indices)
    byte_offsets = counts_to_offsets(word_lengths)
    context_bytes = byte_offsets[high] - byte_offsets[low]
    score = np.where(
        context_bytes < MIN_RARE_BYTES, context_bytes, 255 - np.minimum(high - low, 128)
    )
    rank = score.astype(np.uint64) << 56 | hashes >> 40 << 32 | indices.view(np.uint64)
    bounds = np.searchsorted(context_width[indices], np.arange(window + 1), "right")

    # The context of the best symbol in n words either spans all n or fits within n - 1 of them.
    best = np.zeros(word_count + 1, np.uint64)
    for width_slice in map(slice, bounds[:-1], bounds[1:]):
        best = np.maximum(best[:-1], best[1:])
        np.maximum.at(best, low[width_slice], rank[width_slice])
    return best.astype(np.uint32)


def _compress_runs(sequence: Symbols) -> tuple[Symbols, Symbols]:
    """Compress runs of a repeated symbol and return the resulting sequence and the new symbols."""
    offsets = run_offsets(sequence.name)
    starts, lengths = offsets[:-1], np.diff(offsets)
    # A run's boundaries depend on its neighbours, so they are part of its context.
    prev_low, next_high = _get_neighbour_bounds(sequence)
    hashes = sequence.name[starts]
    new_indices = np.flatnonzero(lengths > 1)
    hashes[new_indices] = combine(hashes[new_indices], lengths[new_indices])
    compressed = Symbols(hashes, prev_low[starts], next_high[offsets[1:] - 1])
    return compressed, compressed.at(new_indices)


def _compress_pairs(sequence: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Compress left-right pairs and return the resulting sequence and the new symbols."""
    is_left = (sequence.name >> round_number & 1).astype(bool)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    # Paired or not, a left symbol depends on its successor and a right symbol on its predecessor.
    prev_low, next_high = _get_neighbour_bounds(sequence)
    low = np.where(is_left, sequence.low, prev_low)
    high = np.where(is_left, next_high, sequence.high)
    hashes = sequence.name.copy()
    hashes[pair_starts] = combine(hashes[pair_starts], hashes[pair_starts + 1])
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[pair_starts + 1] = False
    paired = Symbols(hashes, low, high)
    return paired.at(np.flatnonzero(keep_mask)), paired.at(pair_starts)


def _get_neighbour_bounds(sequence: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the context start of each symbol's predecessor and the context end of its successor."""
    low, high = sequence.low, sequence.high
    return np.concatenate([low[:1] - 1, low[:-1]]), np.concatenate(
        [high[1:], high[-1:] + 1]
    )
