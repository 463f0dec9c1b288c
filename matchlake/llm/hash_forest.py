"""Approximate maximum inner product search using an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of the vectors' hash codes, with one random hyperplane per bit. A query finds its longest
matching prefix in each tree, then the prefix is shortened in all trees together, one bit at a time, until there are
enough candidates. The candidates are scored exactly. Indexed vectors are augmented with one component that equalises
their norms, so that a small angle implies a large inner product (Neyshabur and Srebro, 2015).

Rows are hash-partitioned by id into bounded-size shards, which also spreads duplicate vectors across shards. Every
query block is searched against every shard's forest, and the per-shard results are merged.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import concat_ranges
from matchlake.llm.batches import ColumnBatch, map_groups

HASH_BITS = 32

# Target maximum number of vectors, and of total vector components, per shard or query block.
SHARD_ROWS = 1 << 15
SHARD_COMPONENTS = 1 << 22

CandidateGenerator = Callable[[np.ndarray], np.ndarray]


class HashForest:
    """LSH forest for one shard. All trees share one sorted array, with the tree index stored above the hash bits."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        ).astype(np.float32)
        self.size = len(vectors)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, HASH_BITS, augmented.shape[1]), np.float32
        )
        self._roots = np.arange(trees) << HASH_BITS
        hashes = np.empty((trees, self.size), np.int64)
        row_indices = np.empty((trees, self.size), np.int32)
        for tree, planes in enumerate(self._planes):
            tree_hashes = _hash_strings(augmented @ planes.T)
            row_indices[tree] = np.argsort(tree_hashes)
            hashes[tree] = self._roots[tree] + tree_hashes[row_indices[tree]]
        self._strings = hashes.ravel()
        self._members = row_indices.ravel()

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return at least `min_candidates` distinct rows (or all) that share the longest hash prefixes with `query`."""
        hashes = self._roots + _hash_strings(
            self._planes[:, :, :-1] @ (query / np.abs(query).max()).astype("f")
        )
        starts = stops = np.searchsorted(self._strings, hashes)
        adjacent_hashes = self._strings.take([starts - 1, starts], mode="clip")
        is_candidate = np.zeros(self.size, bool)
        for dropped_bits in range(
            min(int((adjacent_hashes ^ hashes).min()).bit_length(), HASH_BITS),
            HASH_BITS + 1,
        ):
            prefixes = hashes >> dropped_bits << dropped_bits
            lower, upper = np.searchsorted(
                self._strings, [prefixes, prefixes + (1 << dropped_bits)]
            )
            if (upper - lower).sum() < min(min_candidates, self.size):
                continue
            is_candidate[
                self._members[
                    concat_ranges(
                        np.append(lower, stops),
                        np.append(starts - lower, upper - stops),
                    )
                ]
            ] = True
            starts, stops = lower, upper
            if np.count_nonzero(is_candidate) >= min(min_candidates, self.size):
                break
        return np.flatnonzero(is_candidate)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    trees: int = 192,
    target_recall: float = 0.95,
    tuning_queries: int = 64,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score` (the exact inner product).

    Both inputs need `vec_id` and `embedding`. Every row is indexed. The candidate count is tuned per shard: it grows
    until a sample of up to `tuning_queries` queries from the block reaches `target_recall` against brute force.

    A query never matches its own id, and ties are broken by the lowest id. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or have a null or non-finite component. Only vectors of the same dimension
    are compared. Results are deduplicated by id, keeping the best score. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """

    def build_tuned_forest(
        shard: _VectorBatch, block: _VectorBatch
    ) -> CandidateGenerator:
        forest = HashForest(shard.vectors, trees, seed)
        sample_indices = np.random.default_rng(seed).permutation(len(block.ids))[
            :tuning_queries
        ]
        sample_queries = list(
            zip(block.ids[sample_indices], block.vectors[sample_indices], strict=True)
        )
        ground_truth = [
            shard.best(np.arange(forest.size), query_id, query, k)[0]
            for query_id, query in sample_queries
        ]
        min_candidates = 4 * (k + 1)
        while min_candidates < forest.size:
            candidates = (
                forest.candidates(query, min_candidates) for _, query in sample_queries
            )
            if sum(
                map(np.count_nonzero, map(np.isin, ground_truth, candidates))
            ) >= target_recall * sum(map(len, ground_truth)):
                break
            min_candidates = ceil(1.5 * min_candidates)
        return lambda query: forest.candidates(query, min_candidates)

    return _search(vectors, queries, k, shard_rows, build_tuned_forest)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's exact top `k` by brute force, as ground truth for the recall of `nearest_neighbours`."""
    return _search(
        vectors,
        queries,
        k,
        shard_rows,
        lambda shard, block: lambda query: np.arange(len(shard.ids)),
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approx_df`, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined_df.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


class _VectorBatch:
    """The vectors of a shard or query block, sorted by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def best(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` of `rows` and their scores. Unlike BLAS, einsum gives identical rows identical scores."""
        rows = rows[self.ids[rows] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[rows], query)
        limit = k + np.count_nonzero(np.diff(self.ids[rows]) == 0)
        if len(rows) > limit:
            top_mask = scores >= np.partition(scores, -limit)[-limit]
            rows, scores = rows[top_mask], scores[top_mask]
        order = np.argsort(-scores, kind="stable")[:limit]
        return rows[order], scores[order]


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    build_index: Callable[[_VectorBatch, _VectorBatch], CandidateGenerator],
) -> DataFrame:
    def search_group(group: pa.Table) -> ColumnBatch:
        is_query = group["asking"].to_numpy()
        if is_query.all() or not is_query.any():
            return {"query_id": [], "vec_id": [], "score": []}
        shard = _VectorBatch(group.filter(~is_query))
        block = _VectorBatch(group.filter(is_query))
        get_candidates = build_index(shard, block)
        top_k = [
            shard.best(get_candidates(query), query_id, query, k)
            for query_id, query in zip(block.ids, block.vectors)
        ]
        return {
            "query_id": np.repeat(block.ids, [len(rows) for rows, _ in top_k]),
            "vec_id": shard.ids[np.concatenate([rows for rows, _ in top_k])],
            "score": np.concatenate([scores for _, scores in top_k]),
        }

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = _compute_num_shards(vectors, shard_rows)
    # With few shards, small query blocks increase parallelism; with many, large blocks reduce shard replication.
    num_blocks = _compute_num_shards(
        queries, ceil(shard_rows * min(num_shards / 32, 1))
    )
    index_df = _shard_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).withColumn("asking", F.lit(False))
    query_df = _shard_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("asking", F.lit(True))
    group_cols = "dimension", "shard", "block"
    grouped = (
        index_df.unionByName(query_df)
        .withColumn("dimension", F.size("embedding"))
        .groupBy(*group_cols)
    )
    results_df = map_groups(
        grouped, search_group, "query_id long, vec_id long, score double"
    )
    results_df = results_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _compute_num_shards(df: DataFrame, max_rows: int) -> int:
    num_rows, num_components = df.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    return max(
        ceil(num_rows / max_rows), ceil((num_components or 0) / SHARD_COMPONENTS), 1
    )


def _shard_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate rows, hash-partition them by id, and replicate each one for every partition of the other side."""
    partitioned_df = df.distinct().withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    )
    return partitioned_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _hash_strings(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=-1).view(">u4")[..., 0].astype(np.int64)
