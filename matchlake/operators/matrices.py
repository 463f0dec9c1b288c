"""Pairwise and bootstrap aggregations computed by matrix multiplication within each task.

Each task converts an Arrow batch of lists to a count matrix, multiplies it, and emits only partial sums.
Spark then aggregates those, so pairs and resampled rows are never materialised or shuffled.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.placement import sum_columns

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches are split in half recursively if their matrices would exceed this many cells.
MAX_CELLS = 8_000_000

POISSON_ONE_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def sum_pair_weights(
    df: DataFrame, left: str, right: str, weights: Sequence[str]
) -> DataFrame:
    """Sum integer weights over every (`left` element, `right` element) pair within a row.

    Returns `left`, `right` and the weights, with one row per co-occurring pair of strings. The arrays must not
    contain nulls, duplicate elements count once per occurrence, and the first weight must be positive.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _split_batch(input_batch, ("left", "right"))
        ):
            left_names, left_counts = _build_count_matrix(batch["left"])
            right_names, right_counts = _build_count_matrix(batch["right"])
            sums = [
                (left_counts.T * batch[weight].to_numpy()) @ right_counts
                for weight in weights
            ]
            i, j = np.nonzero(sums[0])
            columns = [
                left_names.take(i),
                right_names.take(j),
                *(total[i, j].astype(np.int64) for total in sums),
            ]
            yield pa.record_batch(columns, names=["left", "right", *weights])

    input_df = df.select(
        F.col(left).alias("left"), F.col(right).alias("right"), *weights
    )
    schema = ", ".join(
        ["left string", "right string", *(f"{weight} bigint" for weight in weights)]
    )
    return (
        input_df.mapInArrow(aggregate_batches, schema)
        .groupBy("left", "right")
        .agg(*sum_columns(weights))
    )


def count_precedence_pairs(df: DataFrame, ranking_col: str) -> DataFrame:
    """Count the `times` that `left` appears in an earlier list than `right`, in a column of non-empty lists of lists.

    Each list's counts are multiplied by the cumulative counts of the preceding lists. Every string also gets
    a self-pair with a count of 0, so strings that never pair with another still appear in the output.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _split_batch(input_batch, ("ranking", "ranking"))
        ):
            names, counts = _build_count_matrix(batch["ranking"].flatten())
            sizes = batch["ranking"].value_lengths().to_numpy()
            prefix_sums = counts.cumsum(axis=0) - counts
            pair_counts = (
                prefix_sums
                - np.repeat(prefix_sums[sizes.cumsum() - sizes], sizes, axis=0)
            ).T @ counts
            i, j = np.nonzero(pair_counts + np.eye(len(names)))
            columns = [
                names.take(i),
                names.take(j),
                pair_counts[i, j].astype(np.int64) * (i != j),
            ]
            yield pa.record_batch(columns, names=["left", "right", "times"])

    rankings = df.select(F.col(ranking_col).alias("ranking"))
    partial_counts = rankings.mapInArrow(
        aggregate_batches, "left string, right string, times bigint"
    )
    return partial_counts.groupBy("left", "right").agg(*sum_columns(["times"]))


def compute_bootstrap_means(
    df: DataFrame,
    sampling_key: str,
    names: str,
    value: str,
    resamples: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the Poisson bootstrap `mean` of a value per `resample` and per `name` in an array column.

    Rows with the same `sampling_key` share a sample weight derived from the key's hash, so resamples are
    deterministic across task retries. Those rows need not be co-located, though that reduces the number of
    draws. A name has no row for a resample in which it was not sampled.
    """

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _split_batch(input_batch, ("names",), resamples)
        ):
            distinct_names, counts = _build_count_matrix(batch["names"])
            hashes, hash_indices = np.unique(
                batch["unit"].to_numpy(), return_inverse=True
            )
            sample_weights = _sample_poisson_counts(hashes, resamples)[hash_indices]
            sample_sizes = counts.T @ sample_weights
            totals = (counts.T * batch["value"].to_numpy()) @ sample_weights
            i, j = np.nonzero(sample_sizes)
            columns = [distinct_names.take(i), j, sample_sizes[i, j], totals[i, j]]
            yield pa.record_batch(columns, names=["name", "resample", "drawn", "total"])

    hashed = df.select(
        F.xxhash64(sampling_key, F.lit(seed)).alias("unit"),
        F.col(names).alias("names"),
        F.col(value).alias("value"),
    )
    partial_sums = hashed.mapInArrow(
        resample_batches, "name string, resample bigint, drawn double, total double"
    )
    return partial_sums.groupBy("name", "resample").agg(
        (F.sum("total") / F.sum("drawn")).alias("mean")
    )


def recommend_top_k(
    members_col: str,
    names: Sequence[str],
    base_scores: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Column:
    """Return the top `k` names not already in each list, by descending score with ties broken by order in `names`.

    Scores are `base_scores` plus one row of `weights` per element; the last row is for elements not in `names`.
    """
    vocabulary = pa.array(names, pa.string())

    @F.arrow_udf("array<string>")
    def select_top_k(lists: pa.Array) -> pa.Array:
        counts = np.zeros((len(lists), len(vocabulary) + 1))
        col_indices = pc.index_in(lists.flatten(), vocabulary).fill_null(
            len(vocabulary)
        )
        np.add.at(
            counts,
            (pc.list_parent_indices(lists).to_numpy(), col_indices.to_numpy()),
            1,
        )
        scores = np.where(counts[:, :-1], -np.inf, base_scores + counts @ weights)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        is_absent = np.take_along_axis(counts, top_indices, axis=1) == 0
        offsets = np.append(0, is_absent.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, vocabulary.take(top_indices[is_absent])
        )

    return select_top_k(members_col)


def _split_batch(
    batch: pa.RecordBatch, list_cols: Sequence[str], *extra_dims: int
) -> Iterator[pa.RecordBatch]:
    """Halve a batch recursively until its largest matrix fits in `MAX_CELLS` or only one row remains."""
    columns = [batch[name] for name in list_cols]
    columns = [
        column.flatten() if pa.types.is_list(column.type.value_type) else column
        for column in columns
    ]
    dims = sorted(
        [
            len(columns[0]),
            *extra_dims,
            *(len(column.flatten().unique()) for column in columns),
        ]
    )
    if batch.num_rows <= 1 or dims[-1] * dims[-2] <= MAX_CELLS:
        yield batch
    else:
        yield from _split_batch(
            batch.slice(0, batch.num_rows // 2), list_cols, *extra_dims
        )
        yield from _split_batch(
            batch.slice(batch.num_rows // 2), list_cols, *extra_dims
        )


def _build_count_matrix(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct elements and a count matrix with one row per list and one column per element."""
    encoded = lists.flatten().dictionary_encode()
    num_rows = len(lists)
    num_cols = len(encoded.dictionary)
    row_indices = np.repeat(
        np.arange(num_rows), lists.value_lengths().fill_null(0).to_numpy()
    )
    counts = np.bincount(
        row_indices * num_cols + encoded.indices.to_numpy(),
        minlength=num_rows * num_cols,
    )
    return encoded.dictionary, counts.reshape(num_rows, num_cols).astype(np.float64)


def _sample_poisson_counts(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Sample one row of Poisson(1) counts per hash, using the hash as a SplitMix64 seed."""
    bits = (
        hashes.view(np.uint64)[:, None]
        + np.arange(1, resamples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    uniform = ((bits ^ (bits >> 31)) >> 11) / 2.0**53
    return np.searchsorted(POISSON_ONE_CDF, uniform, side="right").astype(np.float64)
