"""Intermediate models: champions per board, most equipped items, and traits paired with their styles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import zip_shortest
from matchlake.functions.labels import (
    champion_name,
    is_equipment,
    style_label,
    trait_with_style,
)
from matchlake.operators.partitions import repartition_by_keys
from matchlake.operators.placement import placement_metric_exprs, placement_total_exprs
from matchlake.operators.ranking import get_top_k_by_count
from matchlake.plans.marts.staging import champs_played
from matchlake.sources.inputs import read_input
from matchlake.sources.workspace import stage

BOARD_CHAMPION_KEY = ("match_id", "placement", "champ_name", "champ_tier")


def clean_units(units: DataFrame) -> DataFrame:
    """Add corrected champion names and drop units whose only items are `EMPTY_BAG` placeholders.

    The filter uses array functions to avoid exploding and re-aggregating the item arrays.
    """
    non_bag_items = F.array_remove("unit_items", game.EMPTY_BAG)
    has_only_empty_bags = F.get("unit_items", 0).eqNullSafe(game.EMPTY_BAG) & (
        F.size(non_bag_items) == 0
    )
    return units.filter(~has_only_empty_bags).withColumns(
        {"champ_name": champion_name(), "champ_tier": F.col("unit_tier")}
    )


def nest_champions(units: DataFrame) -> DataFrame:
    """Return one record per champion and tier on a board, with the sorted items of all its copies.

    Partitioning by board and champion limits skew from matches loaded many times, and each group collects
    only the item arrays needed for its output record.
    """
    all_items = F.flatten(
        F.collect_list(F.when(F.size("unit_items") > 0, F.col("unit_items")))
    )
    items = F.sort_array(
        F.array_compact(F.array_remove(all_items, game.EMPTY_BAG))
    ).alias("items")
    cleaned_units = clean_units(units).select(*BOARD_CHAMPION_KEY, "unit_items")
    aggregated = (
        repartition_by_keys(cleaned_units, *BOARD_CHAMPION_KEY)
        .groupBy(*BOARD_CHAMPION_KEY)
        .agg(items)
    )
    champion = F.struct(
        F.col("champ_name").alias("name"), F.col("champ_tier").alias("tier"), "items"
    )
    return aggregated.select("match_id", "placement", champion.alias("champion"))


def compute_equip_totals(staged_units: DataFrame) -> DataFrame:
    """Compute placement totals per champion and equipment item. Also supports streaming DataFrames."""
    equips = staged_units.filter(is_equipment(F.col("champ_items")))
    return equips.groupBy(
        F.col("champ_name").alias("champion"), F.col("champ_items").alias("item")
    ).agg(*placement_total_exprs())


def get_top_items(equip_totals: DataFrame, digits: int | None = 2) -> DataFrame:
    """Return the items with the three highest equip counts for each champion."""
    return get_top_k_by_count(equip_totals, ["champion"], "plays").select(
        "champion",
        "item",
        F.col("plays").alias("equip_count"),
        placement_metric_exprs(digits)["avg_placement"],
    )


def zip_trait_styles(traits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per array `position` that has both a `trait` and a `style_code`.

    Zipping the arrays within each row avoids a shuffle and prevents a board that was loaded twice from
    pairing with its duplicate.
    """
    pairs = F.posexplode(zip_shortest("trait_names", "trait_styles")).alias(
        "position", "pair"
    )
    return traits.select("match_id", "placement", *extra_cols, pairs).select(
        "match_id",
        "placement",
        "position",
        F.col("pair.trait_names").alias("trait"),
        F.col("pair.trait_styles").alias("style_code"),
        *extra_cols,
    )


def label_traits(traits: DataFrame) -> DataFrame:
    """Return one row per trait on a board, with its style label and style-suffixed name."""
    style = F.col("style_code")
    return zip_trait_styles(traits).select(
        "match_id",
        "placement",
        "trait",
        style_label(style).alias("style"),
        trait_with_style(F.col("trait"), style).alias("trait_with_style"),
    )


def count_joined_traits(traits: DataFrame) -> DataFrame:
    """Count, per trait and style code, the pairs a join on board and position would produce and the actual pairs.

    A board stored once matches only itself, so only duplicated boards need the join. A board stored
    k times would fan out to k * k rows; both sides are pre-aggregated and their counts multiplied, so those
    rows are never materialized.
    """
    placed_boards = traits.filter(F.col("placement").isNotNull())
    board_key = ["match_id", "placement"]
    duplicate_boards = stage(
        placed_boards.groupBy(*board_key).count().filter(F.col("count") > 1),
        "repeated_boards",
    )
    duplicate_rows = placed_boards.join(duplicate_boards, board_key, "semi")

    def count_elements(array_col: str, element_col: str, count_col: str) -> DataFrame:
        elements = duplicate_rows.select(
            *board_key, F.posexplode(array_col).alias("position", element_col)
        )
        return elements.groupBy(*board_key, "position", element_col).agg(
            F.count("*").alias(count_col)
        )

    names = count_elements("trait_names", "trait", "names")
    styles = count_elements("trait_styles", "style_code", "styles")
    joined_pairs = names.join(styles, [*board_key, "position"]).select(
        "trait",
        "style_code",
        (F.col("names") * F.col("styles")).alias("joined"),
        F.lit(0).alias("own"),
    )
    zipped_pairs = zip_trait_styles(
        placed_boards.join(duplicate_boards, board_key, "left"), "count"
    ).select(
        "trait",
        "style_code",
        F.col("count").isNull().cast("bigint").alias("joined"),
        F.lit(1).alias("own"),
    )
    grouped = joined_pairs.unionByName(zipped_pairs).groupBy("trait", "style_code")
    return grouped.agg(
        F.sum("joined").alias("joined_pairs"), F.sum("own").alias("own_pairs")
    )


def board_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per board, champion and tier, with the combined items of its copies."""
    return nest_champions(read_input(spark, data_dir, "units_played_all"))


def champ_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's most equipped items and its average placement with each."""
    return get_top_items(compute_equip_totals(champs_played(spark, data_dir)))


def trait_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trait on each board with its array position and raw style code."""
    return zip_trait_styles(read_input(spark, data_dir, "traits_played_all"))


def trait_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trait on each board with its style labels."""
    return label_traits(read_input(spark, data_dir, "traits_played_all"))


def trait_zip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out per trait that duplicate loads would cause if names and styles were joined by board key."""
    return count_joined_traits(read_input(spark, data_dir, "traits_played_all"))
