"""Board-level analytics: board value, archetype performance and trait matchups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.arrays import length
from matchlake.functions.labels import board_value
from matchlake.functions.versions import extract_patch
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.matchups import compute_head_to_head, compute_win_rates
from matchlake.operators.percentiles import compute_exact_percentiles
from matchlake.operators.placement import compute_placement_stats
from matchlake.sources.inputs import read_match_files

# Participant fields required for archetype stats, including those read by `main_trait` and `carry`.
ARCHETYPE_FIELDS = (
    "placement",
    "traits",
    "units.character_id",
    "units.item_names",
    "units.tier",
)


def compute_board_value_stats(files: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of board value per patch and placement."""
    boards = extract_placed_boards(files, extract_patch().alias("patch"))
    stats = compute_exact_percentiles(
        boards,
        ["patch", "placement"],
        board_value("units"),
        median_value=50,
        p90_value=90,
    )
    return stats.withColumnsRenamed({"count": "boards", "mean": "avg_value"})


def main_trait() -> Column:
    """Return a board's active trait with the highest style, breaking ties by highest unit count."""
    active_traits = F.filter(
        "traits", lambda trait: trait["name"].isNotNull() & trait["style"].between(1, 4)
    )
    return _argmax_name(
        active_traits, "name", lambda trait: (trait["style"], trait["num_units"])
    )


def carry() -> Column:
    """Return a board's champion with the most items, breaking ties by highest tier."""
    valid_units = F.filter("units", lambda unit: unit["character_id"].isNotNull())
    return _argmax_name(
        valid_units,
        "character_id",
        lambda unit: (length(F.array_compact(unit["item_names"])), unit["tier"]),
    )


def _argmax_name(
    candidates: Column,
    name_field: str,
    score_fn: Callable[[Column], tuple[Column, ...]],
) -> Column:
    """Return the name of the top candidate, ordered by scores descending (nulls last), then name ascending."""

    def sort_key(candidate: Column) -> Column:
        negated_scores = (
            F.coalesce(-score.cast("double"), F.lit(float("inf")))
            for score in score_fn(candidate)
        )
        return F.struct(
            F.array(*negated_scores).alias("demerits"),
            candidate[name_field].alias("name"),
        )

    return F.array_min(F.transform(candidates, sort_key))["name"]


def compute_archetype_stats(files: DataFrame) -> DataFrame:
    """Compute placement stats per patch, main trait and carry."""
    boards = extract_placed_boards(files, extract_patch().alias("patch")).withColumns(
        {"main_trait": main_trait(), "carry": carry()}
    )
    return compute_placement_stats(boards, ["patch", "main_trait", "carry"], "boards")


def compute_trait_matchups(files: DataFrame) -> DataFrame:
    """Compute head-to-head win rates between main traits. Boards with the same placement are not compared."""
    traits_by_placement = (
        extract_placed_boards(files)
        .groupBy("match_id", "placement")
        .agg(F.collect_list(main_trait()).alias("traits"))
    )
    return compute_win_rates(
        compute_head_to_head(traits_by_placement, "traits"), "main_trait"
    )


def board_value_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold value stats for final boards per patch and placement."""
    return compute_board_value_stats(
        read_match_files(spark, data_dir, "placement", "units.rarity", "units.tier")
    )


def trait_archetype_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates per patch and archetype, defined by a board's main trait and carry."""
    return compute_archetype_stats(read_match_files(spark, data_dir, *ARCHETYPE_FIELDS))


def trait_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matchup table showing which main traits counter each other."""
    return compute_trait_matchups(
        read_match_files(spark, data_dir, "placement", "traits")
    )
