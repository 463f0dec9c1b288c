"""Approximate analytics using sketches, sampling and bootstrapping, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.versions import extract_patch
from matchlake.operators import flatten
from matchlake.operators.compositions import composition_name, lobbies, read_lineups
from matchlake.operators.dedup import latest_files
from matchlake.operators.matrices import compute_bootstrap_means
from matchlake.plans.marts.staging import stage_augments
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.tables import Table, get_output_table, overwrite_table
from matchlake.sources.workspace import checkpoint, stage

# 2^14 registers: 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

LENGTH_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# With this many counters, the count error is below 0.04% of all boards. A 0.45% threshold on the estimate
# therefore includes every composition above 0.5% and none below 0.4%, giving at most 250 results.
MAX_TRACKED_COMPOSITIONS = 10_000
MIN_FREQUENT_SHARE = 0.0045
MAX_FREQUENT_COMPOSITIONS = 250
SKETCH_MERGE_GROUPS = 256

SAMPLE_ONE_IN = 10
NUM_RESAMPLES = 400


def merge_player_sketches(sketch_table: Table, files: DataFrame) -> None:
    """Merge the players in `files` into one stored HyperLogLog sketch per champion and patch.

    The merge is idempotent because sketches ignore duplicates.
    """
    boards = flatten.boards(
        files.select(
            F.coalesce(extract_patch(), F.lit("unknown")).alias("patch"), "participants"
        )
    )
    picks = boards.select(
        "patch", "puuid", F.explode("units.character_id").alias("character_id")
    ).dropna()
    sketch = F.hll_sketch_agg(F.xxhash64("puuid"), HLL_LG_CONFIG_K)
    new_sketches = picks.groupBy("character_id", "patch").agg(sketch.alias("sketch"))
    grouped = (
        sketch_table.read().unionByName(new_sketches)
        if sketch_table.exists()
        else new_sketches
    ).groupBy("character_id", "patch")
    sketch_table.overwrite(grouped.agg(F.hll_union_agg("sketch").alias("sketch")))


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per champion and patch, with a rollup across patches labelled 'all'."""
    grouped = sketches.withColumn(
        "patch", F.explode(F.array("patch", F.lit("all")))
    ).groupBy("character_id", "patch")
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")
    )


def estimate_game_length_quantiles(files: DataFrame) -> DataFrame:
    """Estimate game length percentiles per patch and queue. Values are observed lengths, not interpolated."""
    matches = latest_files(
        files, extract_patch().alias("patch"), "queue_id", "game_length"
    ).dropna(subset=["game_length"])
    percentiles = F.percentile_approx(
        "game_length", [pct / 100 for pct in LENGTH_PERCENTILES], PERCENTILE_ACCURACY
    )
    stats = matches.groupBy("patch", "queue_id").agg(
        F.count("*").alias("games"), percentiles.alias("lengths")
    )
    by_pct = F.explode(
        F.map_from_arrays(F.lit(list(LENGTH_PERCENTILES)), "lengths")
    ).alias("pct", "game_length")
    return stats.select("*", by_pct).select(
        "patch", "queue_id", "pct", "games", "game_length"
    )


def estimate_frequent_compositions(lineups: DataFrame) -> DataFrame:
    """Find compositions on roughly 0.5% or more of all boards using a frequent-items sketch.

    Each task emits one fixed-size sketch, so the long tail of rare compositions is never shuffled. The
    sketches are merged in two stages, so no single task has to read all of them.
    """
    max_items_tracked = F.lit(MAX_TRACKED_COMPOSITIONS)
    partial_sketches = lineups.groupBy(
        F.spark_partition_id() % SKETCH_MERGE_GROUPS
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", composition_name(), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("boards"),
    )
    # Group by a constant: without a grouping key, Spark fails trying to combine zero sketches in an empty task.
    global_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("boards").alias("total_boards"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_FREQUENT_COMPOSITIONS)
    )
    counts = global_sketch.select(
        F.inline(top_k).alias("composition", "boards"), "total_boards"
    )
    return counts.filter(F.col("boards") >= F.col("total_boards") * MIN_FREQUENT_SHARE)


def sample_matches(
    df: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample matches by hashing `match_id`, keeping all their rows. The sample is independent of row order."""
    normalized_hash = F.xxhash64("match_id", F.lit(seed)) / 2.0**64 + 0.5
    return df.filter(normalized_hash * one_in < 1)


def estimate_placement_intervals(
    lineups: DataFrame, num_resamples: int = NUM_RESAMPLES
) -> DataFrame:
    """Compute each champion's average placement with a 95% confidence interval, bootstrapped by match."""
    matches = stage(lobbies(lineups), "lobbies")
    boards = matches.select("match_id", F.inline("boards"))
    by_champion = boards.withColumn("unit_name", F.explode("champions")).groupBy(
        "unit_name"
    )
    point_estimates = by_champion.agg(
        F.count("*").alias("boards"), F.avg("placement").alias("avg_placement")
    )
    match_champions = matches.select(
        F.explode(F.array_distinct(F.flatten("boards.champions"))).alias("unit_name")
    )
    match_counts = match_champions.groupBy("unit_name").agg(
        F.count("*").alias("match_count")
    )
    means = compute_bootstrap_means(
        boards, "match_id", "champions", "placement", num_resamples
    )
    intervals = means.groupBy(F.col("name").alias("unit_name")).agg(
        F.percentile("mean", 0.025).alias("ci_low"),
        F.percentile("mean", 0.975).alias("ci_high"),
    )
    joined = point_estimates.join(match_counts, "unit_name").join(
        intervals, "unit_name", "left"
    )
    return joined.select(
        "unit_name", "boards", "match_count", "avg_placement", "ci_low", "ci_high"
    )


def approx_players_per_champ(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored sketches from the lake's match files and estimate distinct players per champion."""
    sketch_table = get_output_table(spark, "player_sketches", out_dir)
    merge_player_sketches(
        sketch_table, read_match_files(spark, data_dir, "puuid", "units.character_id")
    )
    return estimate_distinct_players(sketch_table.read())


def approx_game_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate game length percentiles per patch and queue."""
    return estimate_game_length_quantiles(read_match_files(spark, data_dir))


def approx_frequent_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent compositions (heavy hitters) with approximate counts."""
    return estimate_frequent_compositions(read_lineups(spark, data_dir))


def sampled_augment_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the augment mart from a 10% sample of matches and write the sampled match IDs."""
    sample = checkpoint(
        sample_matches(read_input(spark, data_dir, "augments_played_all"))
    )
    overwrite_table(sample.select("match_id").distinct(), "sampled_matches", out_dir)
    by_augment = stage_augments(sample).dropna().groupBy("augment")
    estimated_count = F.count("*") * SAMPLE_ONE_IN
    return by_augment.agg(
        estimated_count.alias("est_times_played"),
        F.avg("placement").alias("avg_placement"),
    )


def bootstrap_placement_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average placement confidence intervals, resampling lobbies because their placements are correlated."""
    return estimate_placement_intervals(read_lineups(spark, data_dir))
