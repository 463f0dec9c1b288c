"""Team composition analytics: exact compositions, similar variants and frequent champion sets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import leave_one_out_subsets
from matchlake.operators.compositions import (
    composition_name,
    compositions,
    read_lineups,
)
from matchlake.operators.itemsets import frequent_sets
from matchlake.operators.placement import placement_metric_exprs, percent
from matchlake.operators.similarity import find_similar_pairs
from matchlake.sources.workspace import checkpoint, checkpoint_with_metrics

MIN_VARIANT_SIMILARITY = Fraction(3, 4)
MIN_CORE_SUPPORT = Fraction(3, 100)


def compute_composition_stats(lineups: DataFrame) -> DataFrame:
    """Compute placement stats and share of all boards for each composition above the small-sample threshold."""
    totals = compositions(lineups)
    return totals.filter(F.col("plays") > game.SMALL_SAMPLE_THRESHOLD).select(
        "composition",
        F.size("champions").alias("champ_count"),
        F.col("plays").alias("boards"),
        percent("plays", totals.select(F.sum("plays")).scalar()).alias("pick_pct"),
        *placement_metric_exprs().values(),
    )


def find_similar_compositions(
    lineups: DataFrame, min_similarity: Fraction = MIN_VARIANT_SIMILARITY
) -> DataFrame:
    """Find composition pairs meeting `min_similarity`, with both average placements. Small samples are excluded."""
    candidates = compositions(lineups).filter(
        F.col("plays") > game.SMALL_SAMPLE_THRESHOLD
    )
    candidates = checkpoint(
        candidates.select(
            "composition", "champions", placement_metric_exprs()["avg_placement"]
        )
    )
    return find_similar_pairs(
        candidates, "composition", "champions", min_similarity
    ).select(
        F.col("a.composition").alias("composition_a"),
        F.col("b.composition").alias("composition_b"),
        "similarity",
        F.col("a.avg_placement").alias("avg_placement_a"),
        F.col("b.avg_placement").alias("avg_placement_b"),
    )


def find_frequent_champion_sets(
    lineups: DataFrame, min_support: Fraction = MIN_CORE_SUPPORT
) -> DataFrame:
    """Find itemsets of two or more champions on at least `min_support` of the boards and flag the maximal ones."""
    totals = compositions(lineups).select("champions", "plays", "placement_sum")
    totals, metrics = checkpoint_with_metrics(totals, boards=F.sum("plays"))
    min_boards = max(
        math.ceil(min_support * (metrics["boards"] or 0)),
        game.SMALL_SAMPLE_THRESHOLD + 1,
    )
    itemsets = frequent_sets(
        totals, "champions", ["plays", "placement_sum"], min_boards
    ).filter(F.size("champions") > 1)
    subsets = itemsets.select(
        F.explode(leave_one_out_subsets("champions")).alias("champions"),
        F.lit(True).alias("contained"),
    )
    return itemsets.join(subsets.distinct(), "champions", "left").select(
        composition_name().alias("champ_set"),
        F.size("champions").alias("champ_count"),
        F.col("plays").alias("boards"),
        (F.col("placement_sum") / F.col("plays")).alias("avg_placement"),
        F.col("contained").isNull().alias("is_maximal"),
    )


def composition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pick rates and win rates of exact team compositions."""
    return compute_composition_stats(read_lineups(spark, data_dir))


def similar_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of similar compositions above the small-sample threshold, with their average placements."""
    return find_similar_compositions(read_lineups(spark, data_dir))


def frequent_champ_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of champions that are frequently played together, with their average placements."""
    return find_frequent_champion_sets(read_lineups(spark, data_dir))
