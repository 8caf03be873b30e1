"""BagMinHash signatures, based on Ertl, "BagMinHash: Minwise Hashing for Weighted Sets" (2018).

Weights are discretized into unit levels. Each level of each element has a Poisson process whose
points are assigned to random slots, and an element of weight ``w`` contributes its lowest ``w``
levels. Each slot stores its earliest point, so two bags match in a slot with probability equal to
their weighted Jaccard similarity. To avoid visiting every level, a range of levels is modeled as a
single higher-rate process, which is split only while its first point is within the time horizon.
A signature therefore costs about ``elements + slots * log(slots)`` steps instead of
``elements * slots``.
"""

from typing import NamedTuple

import numpy as np

from pilotlight.llm.arrays import combine, mix64, counts_to_row_indices, concat_ranges
from pilotlight.llm.texts import Bags

_FIRST_POINT, _SIDE, _OTHER_POINT, _LOWER_HALF, _UPPER_HALF, _LATER_POINTS = range(6)


class _Processes(NamedTuple):
    """Poisson processes over ``width`` levels, of which the lowest ``wanted`` belong to ``bag``."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    wanted: np.ndarray
    first_point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return self._make(column[indices] for column in self)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a row of ``num_slots`` 64-bit values per bag. All empty bags share one signature."""
    sizes = bags.sizes()
    slot_minima = np.full((len(sizes), num_slots), np.inf)
    # Most bags fill every slot within this horizon; the rest retry, doubling it each time.
    horizon = num_slots * (np.log(num_slots) + 3) / np.maximum(sizes, 1)
    pending_bags = np.flatnonzero(sizes)
    while len(pending_bags):
        _update_slot_minima(
            _split_to_single_levels(_init_level_ranges(bags, pending_bags), horizon),
            horizon,
            slot_minima,
        )
        pending_bags = pending_bags[np.isinf(slot_minima[pending_bags]).any(axis=1)]
        horizon = 2 * horizon
    return mix64(slot_minima.view(np.uint64))


def _init_level_ranges(bags: Bags, bag_indices: np.ndarray) -> _Processes:
    """Create a process per level range (1, 2, 3-4, 5-8, ...) up to each element's weight."""
    counts = np.diff(bags.offsets)[bag_indices]
    element_indices = concat_ranges(bags.offsets[bag_indices], counts)
    range_counts = np.frexp(bags.weights[element_indices] - 1)[1] + 1
    bag, element_indices = (
        np.repeat(indices, range_counts)
        for indices in (bag_indices[counts_to_row_indices(counts)], element_indices)
    )
    range_indices = concat_ranges(0, range_counts)
    levels_below = (1 << range_indices) >> 1
    seed = combine(bags.elements[element_indices], range_indices)
    width = np.maximum(levels_below, 1)
    first_point = _to_exponential(combine(seed, _FIRST_POINT)) / width
    return _Processes(
        bag, seed, width, bags.weights[element_indices] - levels_below, first_point
    )


def _split_to_single_levels(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Split processes down to the contributing levels with a point within their bag's horizon."""
    levels = []
    while not levels or len(processes.bag):
        is_relevant = (processes.wanted > 0) & (
            processes.first_point <= horizon[processes.bag]
        )
        levels.append(processes.where(is_relevant & (processes.width == 1)))
        processes = _split_processes(
            processes.where(is_relevant & (processes.width > 1))
        )
    return _concat_processes(*levels)


def _split_processes(parents: _Processes) -> _Processes:
    """Split each process into two halves, one of which inherits the first point.

    Poisson processes are memoryless, so the other half restarts from that point.
    """
    bag, seed, half_width, wanted, first_point = parents._replace(
        width=parents.width // 2
    )
    is_lower = combine(seed, _SIDE) & 1 == 0
    next_point = first_point + _to_exponential(combine(seed, _OTHER_POINT)) / half_width
    lower_first, upper_first = np.where(
        is_lower, [first_point, next_point], [next_point, first_point]
    )
    return _concat_processes(
        _Processes(bag, combine(seed, _LOWER_HALF), half_width, wanted, lower_first),
        _Processes(
            bag,
            combine(seed, _UPPER_HALF),
            half_width,
            wanted - half_width,
            upper_first,
        ),
    )


def _update_slot_minima(
    levels: _Processes, horizon: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Draw points up to the horizon in batches of doubling size, updating the minima in place."""
    bag = levels.bag
    seed = levels.seed
    time = levels.first_point
    num_slots = slot_minima.shape[1]
    draw_offset = _LATER_POINTS
    batch_size = 1
    while len(bag):
        draws = combine(seed, np.arange(draw_offset, draw_offset + batch_size)[:, None])
        arrival_times = np.cumsum(np.vstack([time, _to_exponential(draws)]), axis=0)
        in_horizon = arrival_times <= horizon[bag]
        flat_indices = bag * num_slots + ((draws & 0xFFFFFF) * num_slots >> 24).view(
            np.int64
        )
        np.minimum.at(
            slot_minima.reshape(-1),
            flat_indices[in_horizon[:-1]],
            arrival_times[:-1][in_horizon[:-1]],
        )
        active = np.flatnonzero(in_horizon[-1])
        bag = bag[active]
        seed = seed[active]
        time = arrival_times[-1, active]
        draw_offset = draw_offset + batch_size
        batch_size = 2 * batch_size


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits to Exp(1) samples. The lower 24 are reserved for slot selection."""
    return -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)


def _concat_processes(*parts: _Processes) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))
