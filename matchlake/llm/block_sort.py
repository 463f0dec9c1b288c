"""Distributed sample sort over blocks of records, with per-record results joined back to their source blocks.

A block is one row with a unique `block` id and binary columns. Its records are sorted locally, pre-aggregated by key
to avoid skew from hot keys, and range-partitioned into buckets. Each bucket returns results in the order the block
sent its records, so positions are never shuffled. Only one splitter and one summary per bucket are collected.
"""

from collections.abc import Callable
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import sizes_to_offsets, search_rows, sort_rows
from matchlake.llm.batches import ColumnBatch, map_chunks, map_cogroups, map_groups
from matchlake.llm.parcels import pack_buckets, pack, pack_slices, unpack_all
from matchlake.llm.scratch import ScratchStorage

Block = dict[str, object]
Fields = list[np.ndarray]
BucketReducer = Callable[[np.ndarray], tuple[np.ndarray, list[int]]]

_PAYLOAD_SCHEMA = "block long, part long, bucket long, parcel binary"
_RESULT_SCHEMA = f"{_PAYLOAD_SCHEMA}, summary array<long>"

# Splitters are sampled from this fraction of the blocks, or from enough blocks to fill this many buckets if larger.
_SAMPLED_SHARE, _SAMPLED_BUCKETS = 0.1, 32
_SAMPLES_PER_BUCKET = 48

# Large sorts write their output in multiple passes, so only a subset of the blocks is duplicated on disk at a time.
_BUCKETS_PER_WAVE, _MAX_WAVES = 32, 4


def even_splitters(sample: np.ndarray, buckets: int) -> np.ndarray:
    """Return a single list of bucket lower bounds that divide a sorted sample evenly."""
    bounds = (
        sample[:, np.arange(1, buckets) * sample.shape[1] // buckets]
        if sample.size
        else sample
    )
    return np.pad(bounds, ((0, 0), (1, 0)), constant_values=np.iinfo(np.int64).min)[
        :, None
    ]


class SortSpec(NamedTuple):
    """Specification of the records to sort and the results to compute from them.

    Attributes:
        records_of: Extracts a block's non-empty field arrays: the sort keys, any fields determined by those keys,
            and one value field.
        combine: Aggregates the values of records with equal keys.
        answer: Takes a bucket's sorted, distinct records and returns a result for each, plus summary statistics
            for the bucket.
        keys: Number of leading fields to sort by. Defaults to all but the value field.
        splitters: Computes bucket lower bounds from a sorted sample, with shape (keys, lists, buckets). Each bucket
            receives one key range from each list.
        shorten: Takes the results and the values sent by the blocks, and returns what to send back in place of
            the results.
    """

    records_of: Callable[[Block], Fields]
    combine: np.ufunc
    answer: BucketReducer
    keys: int = -1
    splitters: Callable[[np.ndarray, int], np.ndarray] = even_splitters
    shorten: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda results, _: results


class SortResult(NamedTuple):
    """The bucket id, bucket result and lazily aggregated value for each distinct record in a block."""

    buckets: np.ndarray
    answers: np.ndarray
    values: Callable[[], np.ndarray]


def split_into_passes(
    blocks: DataFrame, buckets: float, scratch: ScratchStorage
) -> list[DataFrame]:
    """Split blocks persisted in `scratch` into one DataFrame per pass, based on the sort's bucket count."""
    num_passes = min(ceil(buckets / _BUCKETS_PER_WAVE), _MAX_WAVES)
    if num_passes == 1:
        return [blocks]
    passes = [
        scratch.keep(blocks.filter(_pass_id(num_passes) == pass_index))
        for pass_index in range(num_passes)
    ]
    scratch.drop(blocks)
    return passes


class BlockSort:
    """A distributed sort of about `size` records. `buckets` and `summaries` have one entry per non-empty bucket."""

    def __init__(
        self,
        passes: list[DataFrame],
        question: SortSpec,
        size: float,
        bucket: int,
        scratch: ScratchStorage,
    ):
        blocks = reduce(DataFrame.union, passes)
        splitters = _splitters(blocks, question, size, bucket)
        payloads = map_chunks(
            blocks,
            lambda row: _partition_block(row, question, splitters),
            _PAYLOAD_SCHEMA,
            limit=1,
        )
        self._replies = scratch.keep(
            map_groups(
                payloads.groupBy("bucket"),
                partial(_reduce_bucket, question),
                _RESULT_SCHEMA,
            )
        )
        self._waves = passes
        self._question = question
        self._scratch = scratch
        summary_rows = sorted(
            self._replies.filter(F.col("summary").isNotNull())
            .select("bucket", "summary")
            .collect()
        )
        self.buckets, self.summaries = (
            np.array(column) for column in zip(*summary_rows, strict=True)
        )

    def deliver(
        self,
        apply_summaries: Callable[[SortResult], np.ndarray],
        build_output: Callable[[Block, Fields, np.ndarray], ColumnBatch],
        schema: str,
    ) -> list[DataFrame]:
        """Join results back to their blocks, where `apply_summaries` adjusts them using other buckets' summaries.

        Each pass is replaced by the rows `build_output` produces from each block, its records and their final results.
        """
        spec = self._question

        def finalize_block(block_rows: pa.Table, result_rows: pa.Table) -> ColumnBatch:
            (block,), result_rows = block_rows.to_pylist(), result_rows.sort_by("part")
            records = spec.records_of(block)
            order, heads = sort_rows(records[: spec.keys])
            (results,), sizes = unpack_all(result_rows["parcel"].to_pylist())
            get_values = partial(
                _combine_values, records[-1], order, heads, spec.combine
            )
            sort_result = SortResult(
                np.repeat(result_rows["bucket"].to_numpy(), sizes), results, get_values
            )
            return build_output(
                block,
                records,
                apply_summaries(sort_result).take(_dense_key_ranks(order, heads)),
            )

        outputs = []
        for pass_index, blocks in enumerate(self._waves):
            pass_results = self._replies.filter(
                _pass_id(len(self._waves)) == pass_index
            )
            cogrouped = blocks.groupBy("block").cogroup(pass_results.groupBy("block"))
            outputs.append(
                self._scratch.keep(map_cogroups(cogrouped, finalize_block, schema))
            )
            self._scratch.drop(blocks)
        self._scratch.drop(self._replies)
        return outputs


def _pass_id(num_passes: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(num_passes))


def _splitters(
    blocks: DataFrame, question: SortSpec, size: float, records_per_bucket: int
) -> np.ndarray | None:
    """Return the bucket lower bounds, or None for a single bucket. Sampling only affects bucket balance."""

    def sample_block(row: pa.RecordBatch) -> ColumnBatch:
        (block,) = row.to_pylist()
        fields = question.records_of(block)[:-1]
        rng = np.random.default_rng(block["block"])
        count = rng.binomial(
            len(fields[0]), min(_SAMPLES_PER_BUCKET / records_per_bucket / fraction, 1)
        )
        sample_indices = rng.integers(len(fields[0]), size=count)
        return {
            "parcel": (
                [pack(np.array([field.take(sample_indices) for field in fields]))]
                if count
                else []
            )
        }

    num_buckets = ceil(size / records_per_bucket)
    fraction = min(max(_SAMPLED_SHARE, _SAMPLED_BUCKETS / num_buckets), 1.0)
    samples = map_chunks(
        blocks.sample(fraction, seed=0), sample_block, "parcel binary", limit=1
    )
    if num_buckets == 1 or not (payloads := samples.toArrow()["parcel"].to_pylist()):
        return None
    records, _ = unpack_all(payloads)
    return question.splitters(records[:, sort_rows(records)[0]], num_buckets)


def _partition_block(
    row: pa.RecordBatch, question: SortSpec, splitters: np.ndarray | None
) -> ColumnBatch:
    (block,) = row.to_pylist()
    records = question.records_of(block)
    records = _reduce_by_key(
        records, *sort_rows(records[: question.keys]), question.combine
    )
    starts, buckets = [0], 1
    if splitters is not None:
        starts = search_rows(
            records[: question.keys], splitters.reshape(len(splitters), -1)
        )
        buckets = splitters.shape[2]
    parts, payloads = pack_buckets(
        records, np.diff(starts, append=records.shape[1])
    ).values()
    return {
        "block": np.full(len(parts), block["block"]),
        "part": parts,
        "bucket": parts % buckets,
        "parcel": payloads,
    }


def _reduce_bucket(question: SortSpec, bucket: pa.Table) -> ColumnBatch:
    records, sizes = unpack_all(bucket["parcel"].to_pylist())
    order, heads = sort_rows(records[: question.keys])
    results, summary = question.answer(
        _reduce_by_key(records, order, heads, question.combine)
    )
    results = question.shorten(
        results.take(_dense_key_ranks(order, heads)), records[-1]
    )
    return {name: bucket[name] for name in ("block", "part", "bucket")} | {
        "parcel": pack_slices(results, sizes_to_offsets(sizes).tolist()),
        "summary": [summary] + [None] * (len(bucket) - 1),
    }


def _reduce_by_key(
    records: Fields | np.ndarray,
    order: np.ndarray,
    heads: np.ndarray,
    combine: np.ufunc,
) -> np.ndarray:
    """Return one record per distinct key in sorted order, with values aggregated by `combine`."""
    first_indices = order.compress(heads)
    reduced = np.empty((len(records), len(first_indices)), np.int64)
    for field, target in zip(records[:-1], reduced[:-1], strict=True):
        field.take(first_indices, out=target, mode="clip")
    reduced[-1] = _combine_values(records[-1], order, heads, combine)
    return reduced


def _combine_values(
    values: np.ndarray, order: np.ndarray, heads: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    return combine.reduceat(values.take(order), np.flatnonzero(heads), dtype=np.int64)


def _dense_key_ranks(order: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each record's key, in the original record order."""
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(heads, dtype=np.int32) - 1
    return ranks
