"""Compact windows: represent all subsequences that share a min-hash with three integers (Peng, Wang and Deng, 2023).

The Cartesian tree of a hash sequence has the minimum at its root, and the trees of the elements to its left and right
as children. Any subsequence that contains a node and stays within its subtree has that node's hash as its min-hash.
Only about 2n / t nodes have a subtree of at least t tokens, and they cover all subsequences of at least that length.
"""

from typing import NamedTuple

import numpy as np

from matchlake.llm.arrays import sizes_to_offsets, concat_ranges

# Break ties between equal hashes by position times this odd constant, so the tree stays shallow for long repeats.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


class Windows(NamedTuple):
    """Cartesian tree nodes sorted by position (`centres`). Each subtree spans the range [`starts`, `stops`)."""

    starts: np.ndarray
    centres: np.ndarray
    stops: np.ndarray


def compact_windows(hashes: np.ndarray, sizes: np.ndarray, min_length: int) -> Windows:
    """Return the nodes whose subtree has at least `min_length` tokens, for concatenated sequences of the given sizes.

    All trees are built together, level by level, and smaller subtrees are pruned.
    """
    offsets = sizes_to_offsets(sizes)
    positions = concat_ranges(np.zeros(len(sizes), np.int64), sizes).astype(np.uint32)
    priorities = np.append(
        hashes & np.uint64(0xFFFFFFFF << 32) | positions * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    seq_offsets = offsets[:-1]
    levels = [np.zeros((3, 0), np.int64)]
    while (is_long_enough := subtrees[:, 1] - subtrees[:, 0] >= min_length).any():
        (starts, stops), seq_offsets = (
            subtrees[is_long_enough].T,
            seq_offsets[is_long_enough],
        )
        min_priorities = np.minimum.reduceat(
            priorities[: stops[-1] + 1], subtrees[is_long_enough].ravel()
        )[::2]
        centres = (
            seq_offsets + min_priorities.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([starts, centres, stops]))
        subtrees = np.column_stack([starts, centres, centres + 1, stops]).reshape(-1, 2)
        seq_offsets = seq_offsets.repeat(2)
    nodes = np.hstack(levels)
    return Windows(*nodes.take(np.argsort(nodes[1]), axis=1))
