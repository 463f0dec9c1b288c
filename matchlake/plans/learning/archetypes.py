"""Cluster compositions into archetypes (density-based) and a fixed number of families (k-means)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.compositions import compositions, read_lineups
from matchlake.operators.density import cluster_by_density
from matchlake.operators.kmeans import fit_k_means
from matchlake.operators.placement import placement_metric_exprs, sum_columns
from matchlake.sources.tables import overwrite_table

NUM_CLUSTERS = 12


def compute_cluster_stats(clustered: DataFrame, *cluster_cols: str) -> DataFrame:
    """Return the composition count, board count and placement metrics for each cluster."""
    members = clustered.dropna(subset=list(cluster_cols))
    totals = members.groupBy(*cluster_cols).agg(
        F.count("*").alias("compositions"), *sum_columns()
    )
    return totals.select(
        *cluster_cols,
        "compositions",
        F.col("plays").alias("boards"),
        *placement_metric_exprs().values()
    )


def build_cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's stats and `mean_vector`, the fraction of its boards containing each champion."""
    exploded = clustered.select(
        "cluster_id", "plays", F.explode("champions").alias("champion")
    )
    plays_by_cluster = (
        exploded.groupBy("cluster_id", "champion")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("cluster_id")
    )
    entries = F.sort_array(F.collect_list(F.struct("champion", "plays")))
    vectors = plays_by_cluster.agg(F.map_from_entries(entries).alias("plays"))
    profiles = compute_cluster_stats(clustered, "cluster_id").join(
        vectors, "cluster_id"
    )
    shares = F.transform_values("plays", lambda _, plays: plays / F.col("boards"))
    return profiles.withColumn("mean_vector", shares).drop("plays")


def composition_density_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster compositions by density with no preset cluster count, write archetype stats and return assignments."""
    clustered = cluster_by_density(compositions(read_lineups(spark, data_dir)))
    stats = overwrite_table(
        compute_cluster_stats(clustered, "archetype"), "archetype_stats", out_dir
    )
    return clustered.join(stats.drop("boards"), "archetype", "left").select(
        "composition",
        F.col("plays").alias("boards"),
        "point_type",
        "archetype",
        "avg_placement",
        "top_4_pct",
    )


def composition_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each composition to one of `NUM_CLUSTERS` k-means clusters and write the cluster profiles."""
    clustered = fit_k_means(compositions(read_lineups(spark, data_dir)), NUM_CLUSTERS)
    overwrite_table(build_cluster_profiles(clustered), "composition_families", out_dir)
    return clustered.select(
        "composition", F.col("plays").alias("boards"), "cluster_id", "distance"
    )
