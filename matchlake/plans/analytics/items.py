"""Item analytics: item types, full builds, placement effects and pair synergy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.labels import is_equipment, item_type
from matchlake.operators.affinity import compute_pair_stats
from matchlake.operators.dedup import latest_files
from matchlake.operators.naming import explode_asset_ids
from matchlake.operators.placement import (
    placement_metric_exprs,
    compute_placement_stats,
    sum_columns,
    placement_total_exprs,
)
from matchlake.operators.ranking import get_top_k_by_count
from matchlake.sources.catalogs import read_display_names
from matchlake.sources.inputs import read_input, read_match_files


def distinct_equipped_items() -> Column:
    """Return a unit's distinct items, excluding nulls and pseudo-items."""
    return F.array_except(
        F.coalesce("unit_items", F.array()), F.lit([None, *game.PSEUDO_ITEMS])
    )


def compute_item_type_stats(files: DataFrame, display_names: DataFrame) -> DataFrame:
    """Compute equip counts and placement stats per item type. Items are aggregated by ID before classification."""
    equips = explode_asset_ids(latest_files(files, "participants"), "placement")
    equips = equips.filter(
        (F.col("endpoint") == "items") & F.col("placement").isNotNull()
    )
    item_totals = (
        equips.groupBy("endpoint", "id")
        .agg(*placement_total_exprs())
        .join(display_names, ["endpoint", "id"], "left")
    )
    equipment = item_totals.filter(F.col("name").isNull() | is_equipment(F.col("name")))
    type_totals = equipment.groupBy(
        item_type(F.col("id"), F.col("name")).alias("item_type")
    ).agg(*sum_columns())
    return type_totals.select(
        "item_type",
        F.col("plays").alias("equip_count"),
        *placement_metric_exprs().values(),
    ).drop("top_1_pct")


def get_top_builds(units: DataFrame) -> DataFrame:
    """Return each champion's full builds with the three highest counts, ignoring item order."""
    candidates = units.dropna(subset=["unit_name", "placement"]).filter(
        F.size("unit_items") >= game.ITEM_SLOTS
    )
    fully_equipped = candidates.withColumn(
        "items", F.filter("unit_items", is_equipment)
    ).filter(F.size("items") == game.ITEM_SLOTS)
    builds = fully_equipped.withColumn(
        "build", F.array_join(F.sort_array("items"), "|")
    )
    ranked = get_top_k_by_count(
        compute_placement_stats(builds, ["unit_name", "build"], "times_built"),
        ["unit_name"],
        "times_built",
    )
    return ranked.select(
        "unit_name",
        "build",
        F.col("rank").alias("build_rank"),
        "times_built",
        *placement_metric_exprs(),
    )


def compute_item_effects(units: DataFrame) -> DataFrame:
    """Compare average placement with and without each item, per champion and tier.

    Every unit is also counted under a null item, which produces the group total in the same pass. Totals
    for units without an item are the group total minus the totals for units with it.
    """
    valid_units = units.dropna(subset=["unit_name", "unit_tier", "placement"])
    item_totals = valid_units.withColumn(
        "item", F.explode(F.array_append(distinct_equipped_items(), F.lit(None)))
    )
    item_totals = item_totals.groupBy("unit_name", "unit_tier", "item").agg(
        *placement_total_exprs()
    )

    def total_without_item(total_col: str) -> Column:
        group_total = F.max(F.when(F.col("item").isNull(), F.col(total_col))).over(
            Window.partitionBy("unit_name", "unit_tier")
        )
        return group_total - F.col(total_col)

    comparison = item_totals.select(
        *("unit_name", "unit_tier", "item"),
        F.col("plays").alias("units_with"),
        total_without_item("plays").alias("units_without"),
        (F.col("placement_sum") / F.col("plays")).alias("avg_with"),
        F.try_divide(
            total_without_item("placement_sum"), total_without_item("plays")
        ).alias("avg_without"),
    )
    eligible_items = comparison.filter(
        F.col("item").isNotNull() & (F.col("units_with") > game.SMALL_SAMPLE_THRESHOLD)
    )
    return eligible_items.withColumn(
        "placement_delta", F.col("avg_with") - F.col("avg_without")
    )


def compute_item_pair_stats(units: DataFrame) -> DataFrame:
    """Compute placement stats and lift among equipped units for same-unit item pairs, excluding small samples."""
    valid_units = units.filter(F.col("placement").isNotNull()).withColumn(
        "items", F.sort_array(distinct_equipped_items())
    )
    pairs = compute_pair_stats(
        valid_units.filter(F.size("items") > 0), "items", "item_a", "item_b", "units"
    )
    return pairs.filter(F.col("units") > game.SMALL_SAMPLE_THRESHOLD)


def item_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and placement stats per item type."""
    files = read_match_files(spark, data_dir, "placement", "units.item_names")
    return compute_item_type_stats(files, read_display_names(spark, data_dir))


def champ_item_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's most common three-item builds with their placement stats."""
    return get_top_builds(read_input(spark, data_dir, "units_played_all"))


def champ_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in average placement with and without each item, per champion and tier."""
    return compute_item_effects(read_input(spark, data_dir, "units_played_all"))


def item_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence lift and placement stats for item pairs equipped on the same unit."""
    return compute_item_pair_stats(read_input(spark, data_dir, "units_played_all"))
