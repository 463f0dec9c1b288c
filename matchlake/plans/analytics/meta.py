"""Metagame analytics: champion tier lists, trait breakpoints and composition diversity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values
from matchlake.functions.dates import utc_date
from matchlake.functions.versions import extract_patch
from matchlake.operators.compositions import compositions
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.placement import (
    placement_metric_exprs,
    percent,
    compute_placement_stats,
)
from matchlake.operators.popularity import compute_champion_totals
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import overwrite_table
from matchlake.sources.workspace import checkpoint

# Bayesian prior weight: each champion is rated as if it had this many extra boards at the patch average placement.
PRIOR_BOARDS = 100

# Maps each grade to the cumulative percentage of a patch's champions with that grade or better.
GRADE_CUTOFFS = {"S": 10, "A": 30, "B": 70, "C": 90, "D": 100}


def build_tier_list(files: DataFrame) -> DataFrame:
    """Rank and grade each patch's champions by Bayesian average placement, which reduces small-sample noise."""
    boards = extract_placed_boards(files, extract_patch().alias("patch")).filter(
        F.col("patch").isNotNull()
    )
    totals = compute_champion_totals(boards, "patch").filter(
        F.col("character_id").isNotNull()
    )
    patch_window = Window.partitionBy("patch")
    prior_mean = F.sum("placement_sum").over(patch_window) / F.sum("plays").over(
        patch_window
    )
    rated = totals.select(
        *(
            "patch",
            "character_id",
            F.col("plays").alias("boards"),
            placement_metric_exprs()["avg_placement"],
        ),
        (
            (F.col("placement_sum") + prior_mean * PRIOR_BOARDS)
            / (F.col("plays") + PRIOR_BOARDS)
        ).alias("rated_placement"),
    )
    ranked = rated.withColumn(
        "rank", F.rank().over(patch_window.orderBy("rated_placement"))
    )
    rank_pct = percent(F.col("rank") - 1, F.count("*").over(patch_window))
    return ranked.withColumn(
        "grade",
        F.coalesce(
            *(
                F.when(rank_pct < cutoff, grade)
                for grade, cutoff in GRADE_CUTOFFS.items()
            )
        ),
    )


def compute_trait_size_stats(files: DataFrame) -> DataFrame:
    """Compute placement stats per trait and unit count, with the change from the next lower observed count."""
    trait_sizes = F.array_distinct(F.arrays_zip("traits.name", "traits.num_units"))
    plays = (
        extract_placed_boards(files)
        .select("placement", F.inline(trait_sizes).alias("trait_id", "num_units"))
        .dropna()
    )
    previous_avg = F.lag("avg_placement").over(
        Window.partitionBy("trait_id").orderBy("num_units")
    )
    stats = compute_placement_stats(plays, ["trait_id", "num_units"], "boards")
    return stats.withColumn("placement_change", F.col("avg_placement") - previous_avg)


def compute_daily_diversity(files: DataFrame) -> DataFrame:
    """Compute composition diversity and the day-over-day shift in champion picks per game date.

    `effective_compositions` is the exponential of the entropy: the number of equally popular compositions with the
    same diversity. `pick_shift_pct` is the percentage of picks that would have to change to match the previous day.
    """
    boards = extract_placed_boards(files, utc_date("game_datetime").alias("game_date"))
    boards = boards.withColumn(
        "champions", F.sort_array(distinct_values("units.character_id"))
    )
    valid_boards = boards.filter(
        F.col("game_date").isNotNull() & (F.size("champions") > 0)
    )
    daily_compositions = checkpoint(
        compositions(valid_boards, "game_date").select(
            "game_date", "champions", "plays"
        )
    )
    plays, total = F.col("plays"), F.sum("plays")
    diversity = daily_compositions.groupBy("game_date").agg(
        total.alias("boards"),
        F.count("*").alias("compositions"),
        (total / F.exp(F.sum(plays * F.log(plays)) / total)).alias(
            "effective_compositions"
        ),
        percent(F.max(plays), total).alias("top_composition_pct"),
    )
    return diversity.join(_compute_pick_shifts(daily_compositions), "game_date", "left")


def _compute_pick_shifts(daily_compositions: DataFrame) -> DataFrame:
    picks = daily_compositions.withColumn("champion", F.explode("champions")).groupBy(
        "game_date", "champion"
    )
    picks = picks.agg(F.sum("plays").alias("plays"))
    shares = picks.withColumn(
        "share", percent("plays", F.sum("plays").over(Window.partitionBy("game_date")))
    )
    stacked_shares = F.stack(
        F.lit(2),
        "game_date",
        "share",
        F.lit(None),
        F.date_add("game_date", 1),
        F.lit(None),
        "share",
    )
    comparison = shares.select(
        "champion", stacked_shares.alias("game_date", "now", "before")
    ).groupBy("game_date", "champion")
    comparison = comparison.agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    total_variation = F.sum(F.abs(F.zeroifnull("now") - F.zeroifnull("before"))) / 2
    return comparison.groupBy("game_date").agg(
        F.when(F.count("before") > 0, total_variation).alias("pick_shift_pct")
    )


def champ_tier_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write each patch's tier list, graded from S (top 10% of champions) to D."""
    files = read_match_files(spark, data_dir, "placement", "units.character_id")
    return overwrite_table(build_tier_list(files), "champ_tier_list", out_dir)


def trait_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marginal placement change as a trait's unit count grows, to identify diminishing returns."""
    return compute_trait_size_stats(
        read_match_files(
            spark, data_dir, "placement", "traits.name", "traits.num_units"
        )
    )


def meta_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily composition diversity and pick shifts, which can indicate a stale patch or a hotfix."""
    return compute_daily_diversity(
        read_match_files(spark, data_dir, "placement", "units.character_id")
    )
