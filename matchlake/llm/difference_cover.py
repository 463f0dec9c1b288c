"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at the sample positions (those not divisible by 3) and use their ranks as lexicographic names.
2. If the names are not unique, recursively rank the string of names to get the ranks of the sample suffixes.
3. Merge in the remaining suffixes. Any two suffixes both reach a sample position after a common shift of at most two
   symbols, so every comparison needs only two symbols and one known rank.

Each block is a string, and the suffixes of all blocks are ranked together, with one distributed sort per step. The
symbol 0 terminates a string. A suffix's rank is one plus the number of smaller suffixes, or 0 if it is empty, so
the ranks form the inverse suffix array. Suffixes are compared to exactly a given depth, which bounds the recursion
regardless of repeat length: two suffixes tie if and only if they are equal up to that depth.
"""

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matchlake.llm.arrays import sizes_to_offsets, search_rows
from matchlake.llm.batches import ColumnBatch
from matchlake.llm.block_sort import (
    BucketReducer,
    Block,
    BlockSort,
    Fields,
    SortSpec,
    SortResult,
    even_splitters,
)
from matchlake.llm.parcels import pack, unpack
from matchlake.llm.scratch import ScratchStorage

# At the text level each element of a triple is six bytes, so the first naming step distinguishes most suffixes. The
# 18 bytes are split into keys of these sizes; the later keys leave spare bits for `sort_rows` to number tie groups.
_TRIPLE_KEY_BYTES = (8, 5, 5)
_LENGTH_BITS = 5

# A triple of names is extended by one or two names when the depth is not a multiple of three.
_MAX_NAMES = 5

# For each start position modulo 3, the two shifts that reach a sample position. Any two residues share a shift.
_SHIFTS = ((1, 2), (1, 0), (2, 0))

# Bits per sort key. During a merge, the next two higher bits store the residue.
_KEY_BITS = 61

PositionMapper = Callable[[Block], np.ndarray]


class _RecursionLevel(NamedTuple):
    """The strings at one recursion level: about `size` symbols of `bits` bits each, and at most `widest` per name.

    `tuples_of` takes a block and a `_Sample`, and returns the sort keys of the tuples to name and a non-empty mask.
    """

    symbols_of: PositionMapper
    tuples_of: Callable[[Block, "_Sample"], Fields]
    size: float
    bits: int
    widest: int


class _Sample(NamedTuple):
    """Sample layout: each sample suffix is encoded as `depth` names, `stride` symbols apart, of `width` symbols each.

    The sample is ordered so that these names are contiguous, with empty names separating its strings.
    """

    stride: int
    width: int
    depth: int

    def span(self, length: int) -> int:
        """Return the number of positions to sample from, including the padding after the end of the string."""
        return self.stride * (ceil(length / self.stride) + self.depth)

    def draw(self, values: np.ndarray) -> np.ndarray:
        """Gather the values at the sample positions from a per-position array."""
        sampled = values.reshape(-1, self.stride // 3, 3)[:, :, 1:]
        return sampled.transpose(1, 2, 0).astype(np.int64, order="C").ravel()

    def reached_from(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the sample positions at most two symbols after a position set in `mask`."""
        mask = np.pad(mask, (0, self.span(len(mask)) - len(mask)))
        return self.draw(mask | np.roll(mask, 1) | np.roll(mask, 2)) > 0

    def spread(self, sampled: np.ndarray) -> np.ndarray:
        """Scatter sampled values back to their positions (the inverse of `draw`), filling the rest with 0."""
        by_position = sampled.reshape(self.stride // 3, 2, -1).transpose(2, 0, 1)
        return np.pad(by_position, ((0, 0), (0, 0), (1, 0))).ravel()


class MergePlan(NamedTuple):
    """Plan for the final sort, which merges the suffixes of all three residues into suffix array order.

    Each suffix record has one key of `words` fields for each of its two shifts. Both keys give the same order within
    a residue, so a bucket contains three sorted runs, any two of which can be merged on their shared key.
    """

    keys_of: Callable[[Block, list[np.ndarray]], Fields]
    words: int

    def question(
        self,
        get_suffixes: Callable[[Block], tuple[list[np.ndarray], np.ndarray]],
        combine: np.ufunc,
        reducer: BucketReducer,
    ) -> SortSpec:
        """Build a sort spec. `get_suffixes` returns a block's selected suffix starts by residue and a value for each."""

        def build_records(block: Block) -> Fields:
            starts, values = get_suffixes(block)
            return [*self.keys_of(block, starts), values]

        return SortSpec(build_records, combine, reducer, self.words, self._splitters)

    def smaller(
        self, records: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """For each record in a bucket, count the smaller records, or sum their `weights` if given."""
        bounds = [
            *np.searchsorted(records[0], np.arange(3) << _KEY_BITS),
            records.shape[1],
        ]
        runs = [slice(*bounds[residue : residue + 2]) for residue in range(3)]
        key_pair = [
            records[0] & (1 << _KEY_BITS) - 1,
            *records[1 : self.words],
        ], records[self.words : -1]
        keys = [
            {
                shift: [word[run] for word in key]
                for shift, key in zip(shifts, key_pair, strict=True)
            }
            for run, shifts in zip(runs, _SHIFTS, strict=True)
        ]
        counts = np.zeros(records.shape[1], np.int64)
        for run, run_keys in zip(runs, keys, strict=True):
            for other_run, other_keys in zip(runs, keys, strict=True):
                shift = min(run_keys.keys() & other_keys.keys())
                num_smaller = (
                    np.arange(run.stop - run.start)
                    if run_keys is other_keys
                    else search_rows(other_keys[shift], run_keys[shift])
                )
                counts[run] += (
                    num_smaller
                    if weights is None
                    else sizes_to_offsets(weights[other_run]).take(num_smaller)
                )
        return counts

    def _splitters(self, sample: np.ndarray, num_buckets: int) -> np.ndarray:
        """Range-partition all three runs at the same residue-0 suffixes, so equal suffixes land in the same bucket."""
        boundaries = even_splitters(
            sample[:, sample[0] >> _KEY_BITS == 0], num_buckets
        )[:, 0]
        boundaries[:, 0] = 0
        by_shift = dict(zip(_SHIFTS[0], np.split(boundaries, 2), strict=True))
        splitters = np.stack([by_shift[shift] for shift, _ in _SHIFTS], axis=1)
        splitters[0] |= np.arange(3)[:, None] << _KEY_BITS
        return splitters


class SuffixSorter:
    """Sorts the suffixes of the blocks from `split_into_passes`. Each step replaces `waves` with wider DataFrames."""

    def __init__(
        self, passes: list[DataFrame], scratch: ScratchStorage, bucket_records: int
    ):
        self.waves = passes
        self._scratch = scratch
        self._bucket_records = bucket_records

    def rank_texts(self, size: int, depth: int) -> list[DataFrame]:
        """Rank the suffixes of the binary `text` column (`size` bytes in total) by their first `depth` bytes.

        Returns the blocks with an added column that `get_suffix_ranks` reads.
        """
        self._rank(_build_text_level(size), depth, "ranks")
        return self.waves

    def merge_texts(self, size: int, depth: int, get_mask: PositionMapper) -> MergePlan:
        """Like `rank_texts`, but return the plan for the final sort so the caller can read the suffix array in place.

        Only suffixes selected by `get_mask` may be included in that sort.
        """
        return self._rank_sample(_build_text_level(size), depth, "sample", get_mask)

    def _rank(self, level: _RecursionLevel, depth: int, output_col: str) -> None:
        plan = self._rank_sample(level, depth, f"{output_col}_sample")

        def get_suffixes(block: Block) -> tuple[list[np.ndarray], np.ndarray]:
            symbols = level.symbols_of(block)
            starts = [np.arange(residue, len(symbols), 3) for residue in range(3)]
            return starts, symbols.take(np.concatenate(starts)) > 0

        def restore_text_order(block: Block, ranks: np.ndarray) -> np.ndarray:
            return ranks.take(
                np.argsort(np.concatenate(get_suffixes(block)[0]), kind="stable")
            )

        def rank_bucket(records: np.ndarray) -> tuple[np.ndarray, list[int]]:
            return plan.smaller(records, records[-1]), _summarize_counts(records[-1])

        self._store_ranks(
            plan.question(get_suffixes, np.add, rank_bucket),
            level.size,
            output_col,
            restore_text_order,
        )

    def _rank_sample(
        self,
        level: _RecursionLevel,
        depth: int,
        output_col: str,
        get_mask: PositionMapper | None = None,
    ) -> MergePlan:
        """Rank the sample suffixes by their first `depth - 2` symbols. The merge compares the other two."""
        if depth <= 2:
            return _plan_merge(level, depth, None, 0)
        sample = _plan_sample(depth - 2, level.widest)
        size = level.size * 2 / 3
        num_tuples, all_unique = self._name(
            lambda block: level.tuples_of(block, sample), size, output_col
        )
        next_level = _names(output_col, size, num_tuples.bit_length())

        def build_suffix_tuples(block: Block) -> Fields:
            fields = _build_tuples(
                next_level.symbols_of(block), sample.depth, next_level.bits
            )
            is_needed = (
                True if get_mask is None else sample.reached_from(get_mask(block))
            )
            return [field * is_needed for field in fields]

        if not all_unique and sample.depth > _MAX_NAMES:
            self._rank(next_level, sample.depth, output_col)
        elif not all_unique and sample.depth > 1:
            self._name(build_suffix_tuples, size, output_col)
        return _plan_merge(
            level,
            depth,
            lambda block: sample.spread(next_level.symbols_of(block)),
            next_level.bits,
        )

    def _name(
        self, get_tuples: Callable[[Block], Fields], size: float, output_col: str
    ) -> tuple[int, bool]:
        """Store each tuple's rank. Returns the number of non-empty tuples and whether they are all unique."""
        spec = SortSpec(
            get_tuples,
            np.add,
            lambda records: (
                sizes_to_offsets(records[-1])[:-1],
                _summarize_counts(records[-1]),
            ),
        )
        return self._store_ranks(spec, size, output_col, lambda _, ranks: ranks)

    def _store_ranks(
        self,
        spec: SortSpec,
        size: float,
        output_col: str,
        reorder: Callable[[Block, np.ndarray], np.ndarray],
    ) -> tuple[int, bool]:
        """Run a sort that ranks records within each bucket, then add the bucket offsets and store the global ranks."""
        sort = BlockSort(self.waves, spec, size, self._bucket_records, self._scratch)
        bucket_counts = np.zeros(sort.buckets[-1] + 1, np.int64)
        bucket_counts[sort.buckets] = sort.summaries[:, 0]
        first_ranks = sizes_to_offsets(bucket_counts) + 1
        passthrough_cols = self.waves[0].drop(output_col, f"{output_col}_sample").dtypes

        def to_global_ranks(result: SortResult) -> np.ndarray:
            return result.answers + first_ranks.take(result.buckets)

        def build_output(
            block: Block, records: Fields, ranks: np.ndarray
        ) -> ColumnBatch:
            return {name: [block[name]] for name, _ in passthrough_cols} | {
                output_col: [pack(reorder(block, ranks * records[-1]))]
            }

        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*passthrough_cols, (output_col, "binary")]
        )
        self.waves = sort.deliver(to_global_ranks, build_output, schema)
        return int(bucket_counts.sum()), sort.summaries[:, 1].max() <= 1


def get_suffix_ranks(block: Block) -> np.ndarray:
    """Return the suffix rank at each byte offset of a block produced by `rank_texts`."""
    return unpack(block["ranks"])[0]


def _summarize_counts(counts: np.ndarray) -> list[int]:
    return [int(counts.sum()), int(counts.max())]


def _plan_sample(depth: int, max_width: int) -> _Sample:
    """Choose the largest stride at which names, overlapping if necessary, cover exactly `depth` symbols."""
    if depth <= max_width:
        return _Sample(3, depth, 1)
    stride = max(
        stride
        for stride in range(3, max_width + 1, 3)
        if stride + depth % stride <= max_width
    )
    return _Sample(stride, stride + depth % stride, depth // stride)


def _build_text_level(size: int) -> _RecursionLevel:
    """Build the top recursion level from the blocks' text. Each symbol is a byte plus one, so it is never 0."""

    def get_symbols(block: Block) -> np.ndarray:
        return np.frombuffer(block["text"], np.uint8).astype(np.int16) + 1

    def get_triples(block: Block, sample: _Sample) -> Fields:
        length = len(block["text"])
        span = sample.span(len(block["text"]))
        padded = block["text"].ljust(span + sample.width + 8, b"\0")
        keys = []
        for offset, max_bytes in zip(
            sizes_to_offsets(_TRIPLE_KEY_BYTES).tolist(),
            _TRIPLE_KEY_BYTES,
            strict=False,
        ):
            if (num_bytes := min(max_bytes, sample.width - offset)) > 0:
                words = sample.draw(
                    np.ndarray(span, ">i8", padded, offset, strides=(1,))
                )
                keys.append(
                    words ^ np.iinfo(np.int64).min
                    if num_bytes == 8
                    else words >> 64 - 8 * num_bytes & 256**num_bytes - 1
                )
        valid_lengths = np.zeros(span, np.int8)
        valid_lengths[:length] = sample.width
        valid_lengths[:length][::-1][: sample.width] = (
            np.arange(min(length, sample.width)) + 1
        )
        valid_lengths = sample.draw(valid_lengths)
        # The unpadded length distinguishes end-of-text padding from zero bytes in the text.
        last_keys = (
            [keys[-1], valid_lengths]
            if len(keys) == 1
            else [keys[-1] << _LENGTH_BITS | valid_lengths]
        )
        return [*keys[:-1], *last_keys, valid_lengths > 0]

    return _RecursionLevel(get_symbols, get_triples, size, 9, sum(_TRIPLE_KEY_BYTES))


def _names(column: str, size: float, bits: int) -> _RecursionLevel:
    """Build a recursion level from the lexicographic names stored in `column`."""

    def get_symbols(block: Block) -> np.ndarray:
        return unpack(block[column])[0]

    def get_triples(block: Block, sample: _Sample) -> Fields:
        symbols = get_symbols(block)
        padded = np.pad(symbols, (0, sample.span(len(symbols)) - len(symbols)))
        return [
            sample.draw(field) for field in _build_tuples(padded, sample.width, bits)
        ]

    return _RecursionLevel(get_symbols, get_triples, size, bits, _MAX_NAMES)


def _build_tuples(symbols: np.ndarray, width: int, bits: int) -> Fields:
    """Return sort keys for the `width` symbols at each position, plus a count of 1 (0 for an empty suffix)."""
    padded = np.pad(symbols, (0, width))
    return [
        *_pack_sort_keys(
            [(padded[offset:][: len(symbols)], bits) for offset in range(width)]
        ),
        symbols > 0,
    ]


def _plan_merge(
    level: _RecursionLevel, depth: int, get_ranks: PositionMapper | None, rank_bits: int
) -> MergePlan:
    """Plan a merge keyed on the symbols before the shift, the sample rank at the shift, and the remaining symbols."""

    def build_key(
        symbols: np.ndarray, ranks: np.ndarray | None, starts: np.ndarray, shift: int
    ) -> Fields:
        offsets = (
            range(depth)
            if get_ranks is None
            else [*range(shift), *range(shift + depth - 2, depth)]
        )
        fields = [(symbols[offset:].take(starts), level.bits) for offset in offsets]
        if get_ranks is not None:
            fields.insert(shift, (ranks[shift:].take(starts), rank_bits))
        return _pack_sort_keys(fields)

    def build_block_keys(block: Block, starts: list[np.ndarray]) -> Fields:
        key_at = partial(
            build_key,
            np.pad(level.symbols_of(block), (0, depth)),
            get_ranks and get_ranks(block),
        )
        keys_by_residue = [
            [*key_at(positions, shift_a), *key_at(positions, shift_b)]
            for positions, (shift_a, shift_b) in zip(starts, _SHIFTS, strict=True)
        ]
        for residue, fields in enumerate(keys_by_residue):
            fields[0] |= residue << _KEY_BITS
        return [np.concatenate(parts) for parts in zip(*keys_by_residue, strict=True)]

    empty = np.zeros(0, np.int64)
    return MergePlan(build_block_keys, len(build_key(empty, empty, empty, 0)))


def _pack_sort_keys(fields: list[tuple[np.ndarray, int]]) -> Fields:
    """Bit-pack (values, bit width) fields into fewer keys with the same sort order."""
    widths = [bits for _, bits in fields]
    fields_per_word = (
        len(fields) if sum(widths) <= _KEY_BITS else _KEY_BITS // max(widths)
    )
    words = []
    for i, (values, bits) in enumerate(fields):
        if i % fields_per_word:
            words[-1] <<= bits
            words[-1] |= values
        else:
            words.append(values.astype(np.int64))
    return words
