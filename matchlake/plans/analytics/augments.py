"""Augment reports: pick order, confidence intervals, and synergy with other augments, traits and champions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import distinct_values
from matchlake.operators.affinity import compute_pair_stats
from matchlake.operators.placement import (
    placement_metric_exprs,
    percent,
    compute_placement_stats,
    placement_total_exprs,
)
from matchlake.operators.ranking import get_top_k_per_group
from matchlake.plans.marts.intermediate import zip_trait_styles
from matchlake.plans.marts.staging import stage_augments
from matchlake.sources.inputs import read_input

Z_95 = 1.96


def compute_pick_order_stats(augments: DataFrame) -> DataFrame:
    """Compute placement stats per augment and pick position, with the augment's share of picks at that position."""
    picks = augments.select(
        "placement", F.posexplode("augments").alias("position", "augment")
    ).dropna()
    stats = compute_placement_stats(
        picks.withColumn("pick", F.col("position") + 1),
        ["augment", "pick"],
        "times_played",
    )
    pick_share = percent(
        "times_played", F.sum("times_played").over(Window.partitionBy("pick"))
    )
    return stats.select(
        "augment",
        "pick",
        "times_played",
        pick_share.alias("pick_share_pct"),
        *placement_metric_exprs()
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval. The lower bound is exactly 0 when there are no successes."""
    rate = successes / trials
    adjustment = z * z / trials
    centre = rate + adjustment / 2
    margin = z * F.sqrt((rate * (1 - rate) + adjustment / 4) / trials)
    return F.when(successes == 0, 0.0).otherwise(
        (centre - margin) / (1 + adjustment)
    ), (centre + margin) / (1 + adjustment)


def compute_top_4_intervals(augments: DataFrame) -> DataFrame:
    """Compute each augment's top-4 rate and 95% confidence interval, and whether the interval is above or below 50%."""
    totals = (
        stage_augments(augments)
        .drop("match_id")
        .dropna()
        .groupBy("augment")
        .agg(*placement_total_exprs())
    )
    lower, upper = wilson_interval(F.col("top_4"), F.col("plays"))
    intervals = totals.select(
        "augment",
        F.col("plays").alias("times_played"),
        placement_metric_exprs()["top_4_pct"],
        (lower * 100).alias("low_pct"),
        (upper * 100).alias("high_pct"),
    )
    verdict = (
        F.when(F.col("low_pct") > 50, "strong")
        .when(F.col("high_pct") < 50, "weak")
        .otherwise("unclear")
    )
    return intervals.withColumn("verdict", verdict)


def compute_augment_pair_stats(augments: DataFrame) -> DataFrame:
    """Compute placement stats and lift per augment pair over boards with any augment, excluding small samples."""
    boards = augments.dropna(subset=["placement"]).withColumn(
        "picks", F.sort_array(distinct_values("augments"))
    )
    pairs = compute_pair_stats(
        boards.filter(F.size("picks") > 0), "picks", "augment_a", "augment_b", "boards"
    )
    return pairs.filter(F.col("boards") > game.SMALL_SAMPLE_THRESHOLD)


def compute_feature_augment_totals(
    features: DataFrame, feature_col: str, augments: DataFrame
) -> DataFrame:
    """Aggregate board totals by `feature_col` and `augment`; a null augment marks the feature's overall total.

    Only boards present in both tables are counted. Each side is aggregated to one row per board first, so
    duplicates are removed map-side and the join is one-to-one and co-partitioned.
    """

    def collect_per_board(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("match_id", "placement").agg(
            F.collect_set(column).alias(column)
        )

    picks = augments.withColumn("augment", F.explode_outer("augments"))
    boards = collect_per_board(features, feature_col).join(
        collect_per_board(picks, "augment"), ["match_id", "placement"]
    )
    exploded = boards.withColumn(
        "augment", F.explode(F.array_append("augment", F.lit(None)))
    )
    return (
        exploded.withColumn(feature_col, F.explode(feature_col))
        .groupBy(feature_col, "augment")
        .agg(*placement_total_exprs())
    )


def compute_trait_synergy(augments: DataFrame, traits: DataFrame) -> DataFrame:
    """Compute placement stats per augment and active trait, with the trait's overall average as a baseline."""
    totals = compute_feature_augment_totals(
        zip_trait_styles(traits).filter(F.col("style_code") >= 1), "trait", augments
    )
    stats = totals.select(
        "augment",
        "trait",
        F.col("plays").alias("boards"),
        *placement_metric_exprs().values()
    ).drop("top_1_pct")
    baseline = F.max(F.when(F.col("augment").isNull(), F.col("avg_placement"))).over(
        Window.partitionBy("trait")
    )
    with_baseline = stats.withColumn("trait_avg_placement", baseline)
    return with_baseline.filter(
        F.col("augment").isNotNull() & (F.col("boards") > game.SMALL_SAMPLE_THRESHOLD)
    )


def get_top_augments(units: DataFrame, augments: DataFrame, k: int = 3) -> DataFrame:
    """Return each champion's top `k` augments by average placement, breaking ties by higher play count."""
    totals = compute_feature_augment_totals(units, "unit_name", augments)
    eligible = totals.filter(
        F.col("augment").isNotNull() & (F.col("plays") > game.SMALL_SAMPLE_THRESHOLD)
    )
    stats = eligible.select(
        "unit_name",
        "augment",
        F.col("plays").alias("boards"),
        placement_metric_exprs()["avg_placement"],
    )
    top_augments = get_top_k_per_group(
        stats, ["unit_name"], ["avg_placement", F.desc("boards"), "augment"], k
    )
    return top_augments.select(
        "unit_name",
        F.col("rank").alias("augment_rank"),
        "augment",
        "boards",
        "avg_placement",
    )


def augment_pick_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each augment performs as the first, second or third pick of a game."""
    return compute_pick_order_stats(read_input(spark, data_dir, "augments_played_all"))


def augment_rate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify augments as strong, weak or unclear using the confidence interval of their top-4 rate."""
    return compute_top_4_intervals(read_input(spark, data_dir, "augments_played_all"))


def augment_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence lift and placement stats for each augment pair."""
    return compute_augment_pair_stats(
        read_input(spark, data_dir, "augments_played_all")
    )


def augment_trait_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each augment performs with each active trait."""
    augments = read_input(spark, data_dir, "augments_played_all")
    return compute_trait_synergy(
        augments, read_input(spark, data_dir, "traits_played_all")
    )


def champ_best_augments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's top three augments by average placement."""
    units = read_input(spark, data_dir, "units_played_all")
    return get_top_augments(units, read_input(spark, data_dir, "augments_played_all"))
