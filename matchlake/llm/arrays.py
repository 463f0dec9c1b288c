"""NumPy helpers for hashing and for ragged arrays (variable-length sequences concatenated into one flat array)."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


class RangeHasher:
    """Polynomial rolling hash that uses prefix sums to hash any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables(len(values).bit_length())
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width, in order."""
        return mix64(self.polynomials(width))

    def polynomials(self, width: int) -> np.ndarray:
        """Return unmixed `windows` hashes: same collision rate, but only the high bits are well distributed."""
        differences = self._sums[width:] - self._sums[:-width]
        differences *= self._inverses[: len(differences)]
        return differences


@lru_cache(maxsize=4)
def _power_tables(bits: int) -> tuple[np.ndarray, ...]:
    bases = GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row in each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sort_rows(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort records by multiple keys, and the run-start mask of the sorted records.

    Later keys are only used to break ties, which is several times faster than `np.lexsort`.
    """
    order = np.argsort(keys[0])
    is_run_start = run_start_mask(keys[0].take(order))
    for key in keys[1:]:
        values = key.take(order)
        run_starts = np.flatnonzero(is_run_start)
        runs_to_sort = (
            np.searchsorted(
                run_starts, np.flatnonzero(run_start_mask(values) & ~is_run_start)
            )
            - 1
        )
        runs_to_sort = runs_to_sort[run_start_mask(runs_to_sort)]
        starts = run_starts.take(runs_to_sort)
        sizes = np.append(run_starts, len(order)).take(runs_to_sort + 1) - starts
        tied_indices = concat_ranges(starts, sizes)
        sorted_indices = tied_indices.take(
            _order_within_runs(values.take(tied_indices), sizes)
        )
        order[tied_indices] = order.take(sorted_indices)
        is_run_start[tied_indices[run_start_mask(values.take(sorted_indices))]] = True
    return order, is_run_start


def _order_within_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Argsort values within each run. A single sort suffices when the run index and value fit in 64 bits."""
    bits = int(values.view(np.uint64).max(initial=0)).bit_length()
    if bits + len(sizes).bit_length() <= 64:
        return np.argsort(
            np.repeat(np.arange(len(sizes), dtype=np.uint64) << bits, sizes)
            | values.view(np.uint64)
        )
    order = np.argsort(values)
    return order.take(
        np.sort(
            sizes_to_parent_indices(sizes).take(order) << 32 | np.arange(len(values))
        )
        & 0xFFFFFFFF
    )


def search_rows(
    keys: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Binary search the records sorted by `keys` and return each target's leftmost insertion index."""
    low = np.searchsorted(keys[0], targets[0])
    if len(keys) == 1:
        return low
    high = np.searchsorted(keys[0], targets[0], "right")
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = np.zeros(len(active), bool)
        for key, target in zip(keys[:0:-1], targets[:0:-1], strict=True):
            is_less = np.where(
                key[mid] == target[active], is_less, key[mid] < target[active]
            )
        low[active[is_less]], high[active[~is_less]] = mid[is_less] + 1, mid[~is_less]
    return low


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_interval], max_stops[np.roll(is_new_interval, -1)]


def merge_intervals_by(
    parent_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `merge_intervals` per parent sequence and return each merged interval's parent index, start and stop."""
    starts, stops = merge_intervals(
        parent_indices << 32 | starts, parent_indices << 32 | stops
    )
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def distinct_counts(
    parent_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and a count for each distinct (parent, hash) pair, ordered by parent."""
    parent_bits = np.uint64(int(parent_indices.max(initial=1)).bit_length())
    keys = (parent_indices.astype(np.uint64) << (np.uint64(64) - parent_bits)) | (
        hashes >> parent_bits
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return order[run_starts], np.diff(run_starts, append=len(keys))
