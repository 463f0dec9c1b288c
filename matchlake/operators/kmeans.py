"""Weighted k-means over champion sets, initialized with the most played compositions.

MLlib's k-means does not accept both initial centroids and weights, so this module implements Lloyd's algorithm.
The model has k values per champion. For a small roster it is broadcast to the tasks, as in MLlib, and each
iteration is a single pass that shuffles no compositions. For a larger roster it is stored as a table and joined.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.sources.workspace import IterationState, checkpoint, stage_with_metrics

# Maximum number of distinct champions for which the centroids are broadcast.
ROSTER_LIMIT = 20_000

# Another centroid must be closer by more than this for a composition to count as reassigned (`unsettled`).
TOLERANCE = 1e-9

# Centroids: the champion names and, per champion, the fraction of each cluster's plays that include it.
Means = tuple[pa.Array, np.ndarray]


def fit_k_means(
    compositions: DataFrame,
    k: int,
    unsettled_share: float = 0.01,
    roster_limit: int = ROSTER_LIMIT,
) -> DataFrame:
    """Cluster distinct compositions, adding `cluster_id` and the squared `distance` to the centroid.

    Iterates until at most `unsettled_share` of the plays are closer to another cluster's centroid. The total
    distance never increases, so the result is at least as good as the initial centroids.
    """
    compositions = checkpoint(compositions)
    seeds = compositions.orderBy(F.desc("plays"), "composition").limit(k)
    seed_index = F.row_number().over(Window.orderBy(F.desc("plays"), "composition")) - 1
    seeds = seeds.select(seed_index.alias("cluster_id"), "champions")
    roster_size = compositions.select(F.explode("champions")).distinct().count()
    return (
        _kmeans_with_broadcast if roster_size <= roster_limit else _kmeans_with_joins
    )(compositions, seeds, k, unsettled_share)


def _kmeans_with_broadcast(
    compositions: DataFrame, seeds: DataFrame, k: int, unsettled_share: float
) -> DataFrame:
    prev_centroids = centroids = _compute_centroids(
        ((i, name, 1) for i, names in seeds.collect() for name in (*names, None)), k
    )
    while True:
        assigned = compositions.withColumn(
            "fit", _assign_cluster("champions", prev_centroids, centroids)
        )
        exploded = assigned.select(
            "fit.*",
            "plays",
            F.explode(F.array_append("champions", F.lit(None))).alias("champion"),
        )
        totals = exploded.groupBy("nearest", "champion").agg(
            F.sum("plays").alias("plays"),
            F.sum(F.col("plays") * F.col("unsettled").cast("int")).alias("unsettled"),
        )
        totals = totals.collect()
        excess_reassigned = sum(
            row.unsettled - unsettled_share * row.plays
            for row in totals
            if row.champion is None
        )
        if prev_centroids is not centroids and excess_reassigned <= 0:
            return checkpoint(
                assigned.select(*compositions.columns, "fit.cluster_id", "fit.distance")
            )
        prev_centroids = centroids
        centroids = _compute_centroids((row[:3] for row in totals), k)


def _compute_centroids(totals: Iterable[tuple[int, str | None, int]], k: int) -> Means:
    """Compute centroids from (cluster, champion, plays) rows, where a null champion holds the cluster total.

    The null champion becomes an all-zero last row, used for champions that appear in no cluster.
    An empty cluster's column is NaN.
    """
    totals = list(totals)
    names = sorted({name for _, name, _ in totals if name is not None})
    row_by_name = {name: row for row, name in enumerate([*names, None])}
    plays = np.zeros((len(row_by_name), k))
    for cluster_id, name, count in totals:
        plays[row_by_name[name], cluster_id] = count
    cluster_sizes = np.where(plays[-1] > 0, plays[-1], np.nan)
    plays[-1] = 0
    return pa.array(names, pa.string()), plays / cluster_sizes


def _assign_cluster(
    champions_col: str, prev_centroids: Means, centroids: Means
) -> Column:
    """Return each set's previous cluster, its squared distance to that updated centroid, and its new nearest cluster."""

    def squared_distances(
        sets: pa.ListArray, names: pa.Array, shares: np.ndarray
    ) -> np.ndarray:
        row_indices = (
            pc.index_in(sets.flatten(), names).fill_null(len(names)).to_numpy()
        )
        sizes = sets.value_lengths().to_numpy()
        dot_products = np.add.reduceat(shares[row_indices], np.cumsum(sizes) - sizes)
        return np.nan_to_num(
            np.abs(sizes[:, None] - 2 * dot_products + (shares**2).sum(axis=0)),
            nan=np.inf,
        )

    @F.arrow_udf("cluster_id int, distance double, nearest int, unsettled boolean")
    def assign(sets: pa.Array) -> pa.Array:
        cluster_ids = squared_distances(sets, *prev_centroids).argmin(axis=1)
        distances = squared_distances(sets, *centroids)
        assigned_dist = distances[np.arange(len(sets)), cluster_ids]
        nearest = distances.argmin(axis=1)
        columns = [
            cluster_ids.astype("int32"),
            assigned_dist,
            nearest.astype("int32"),
            assigned_dist > distances.min(axis=1) + TOLERANCE,
        ]
        return pa.StructArray.from_arrays(
            columns, ["cluster_id", "distance", "nearest", "unsettled"]
        )

    return assign(champions_col)


def _kmeans_with_joins(
    compositions: DataFrame, seeds: DataFrame, k: int, unsettled_share: float
) -> DataFrame:
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    assigned_dist = F.get("distances", "cluster_id")
    excess_reassigned = F.col("plays") * (
        (assigned_dist > F.array_min("distances") + TOLERANCE).cast("int")
        - unsettled_share
    )
    state = IterationState("distances")
    scored = _with_distances(compositions, seeds.withColumn("plays", F.lit(1)), k)
    while True:
        assigned = scored.withColumn("cluster_id", nearest).drop("distances")
        scored, metrics = state.save_measuring(
            _with_distances(assigned, assigned, k), excess=F.sum(excess_reassigned)
        )
        if metrics["excess"] <= 0:
            return scored.withColumn("distance", assigned_dist).drop("distances")


def _with_distances(
    compositions: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Add the squared `distances` to the k centroids computed from `assignments`, null for an empty cluster."""
    cluster_sizes = dict(assignments.groupBy("cluster_id").sum("plays").collect())
    cluster_cols = [f"cluster_{i}" for i in range(k)]

    def play_share(i: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("cluster_id") == i, F.col("plays")))
        ) / F.lit(cluster_sizes.get(i))

    by_champion = assignments.withColumn("champion", F.explode("champions")).groupBy(
        "champion"
    )
    centroids = by_champion.agg(
        *(play_share(i).alias(name) for i, name in enumerate(cluster_cols))
    )
    centroids, squared_norms = stage_with_metrics(
        centroids, "means", **{name: F.sum(F.col(name) ** 2) for name in cluster_cols}
    )
    joined = compositions.select(
        "composition", F.explode("champions").alias("champion")
    ).join(centroids, "champion", "left")
    distances = (
        F.abs(F.count("*") - 2 * F.zeroifnull(F.sum(name)) + F.lit(squared_norms[name]))
        for name in cluster_cols
    )
    return compositions.join(
        joined.groupBy("composition").agg(F.array(*distances).alias("distances")),
        "composition",
    )
