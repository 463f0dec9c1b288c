"""Weighted shingle sets, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

The probability Jaccard similarity of weights x and y is the sum, over shared elements i, of
1 / sum_j max(x_j / x_i, y_j / y_i). For equal weights it reduces to the ordinary Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import GOLDEN_RATIO_64, distinct_counts, mix64
from matchlake.llm.words import Words

# Maximum number of arrivals or matrix cells held in memory at once.
_BATCH_SIZE = 1 << 19


class WeightedSets(NamedTuple):
    """The distinct shingles of several texts, stored contiguously. `offsets` gives each text's start index."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Weight each shingle by sublinear term frequency, 1 + ln n, so a heavily repeated phrase can't dominate."""
    shingles = Words(texts).shingles(width, keep_short=True)
    distinct_indices, term_freqs = distinct_counts(shingles.owners, shingles.hashes)
    rows = shingles.owners[distinct_indices]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return WeightedSets(
        rows, shingles.hashes[distinct_indices], 1 + np.log(term_freqs), offsets
    )


def compute_signatures(sets: WeightedSets, num_registers: int) -> np.ndarray:
    """Return each set's signature: the hash of the first element to arrive in each register, or 0 for an empty set.

    Every element is a Poisson process with its weight as the rate, seeded by its hash, and each arrival goes to a
    random register. Two sets agree in a register with a probability equal to their similarity. Sampling stops for an
    element once its arrival time reaches the maximum over its set's registers, which takes about n + m ln m arrivals
    instead of n m.
    """
    min_times = np.full(sets.size * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    active = np.arange(len(sets.hashes))
    last_times = np.zeros(len(sets.hashes))
    num_drawn = 0
    while len(active):
        batch_draws = max(min(num_drawn // 2, _BATCH_SIZE // len(active)), 1)
        hashes = sets.hashes[active]
        rows = sets.owners[active]
        wait_times, register_indices = arrivals(
            hashes, num_drawn, batch_draws, num_registers
        )
        wait_times /= sets.weights[active]
        wait_times[0] += last_times
        times = np.cumsum(wait_times, axis=0)
        cells = rows * num_registers + register_indices
        np.minimum.at(min_times, cells.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[cells])
        signatures[cells.ravel()[min_indices]] = hashes[min_indices % len(active)]
        is_active = times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[rows]
        active = active[is_active]
        last_times = times[-1][is_active]
        num_drawn = num_drawn + batch_draws
    return signatures.reshape(-1, num_registers)


def arrivals(
    hashes: np.ndarray, start: int, count: int, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-rate exponential waiting times and register indices for `count` arrivals of each element."""
    random_bits = mix64(
        hashes
        + GOLDEN_RATIO_64 * np.arange(start, start + count, dtype=np.uint64)[:, None]
    )
    uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return (
        -np.log(uniform),
        (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24,
    )


def similarity(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two sets, each given as hashes and weights.

    With elements sorted by x / y, the maximum in element i's sum is the y term for j < i and the x term for j >= i.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_sums = left[1].sum() - (np.cumsum(x) - x)
    y_sums = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


def similarity_bounds(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of left and right sets, using two matrix products.

    If shared elements make up fractions a and b of their weights, the bound is 1 / (1/a + 1/b - 1). It is tight for
    equal weights.
    """
    shared_hashes = pc.unique(
        pa.array(left.hashes).filter(
            pc.is_in(left.hashes, value_set=pa.array(right.hashes))
        )
    )
    sides = [
        _normalized_weights_by_column(sets, shared_hashes) for sets in (left, right)
    ]
    a, b = np.zeros((2, left.size, right.size), np.float32)
    step = max(_BATCH_SIZE // max(left.size, right.size), 1)
    for start in range(0, len(shared_hashes), step):
        left_block, right_block = (
            _to_dense_matrix(*side, start, min(start + step, len(shared_hashes)))
            for side in sides
        )
        a += left_block @ np.sign(right_block).T
        b += np.sign(left_block) @ right_block.T
    rounding_tolerance = 1e-3
    return a * b / np.maximum(a + b - a * b, 1e-9) + rounding_tolerance


def _normalized_weights_by_column(
    sets: WeightedSets, columns: pa.Array
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    normalized_weights = (
        sets.weights / np.bincount(sets.owners, sets.weights)[sets.owners]
    )
    column_indices = (
        pc.index_in(sets.hashes, value_set=columns).fill_null(-1).to_numpy()
    )
    order = np.argsort(column_indices)
    return (
        sets.size,
        sets.owners[order],
        column_indices[order],
        normalized_weights[order],
    )


def _to_dense_matrix(
    num_rows: int,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    start: int,
    stop: int,
) -> np.ndarray:
    block_slice = slice(*np.searchsorted(columns, [start, stop]))
    matrix = np.zeros((num_rows, stop - start), np.float32)
    matrix[rows[block_slice], columns[block_slice] - start] = values[block_slice]
    return matrix
