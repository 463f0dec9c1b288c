"""Staging models: flattened warehouse tables with corrected names and shop costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.labels import champion_cost, champion_name
from matchlake.sources.inputs import read_input


def stage_units(units: DataFrame) -> DataFrame:
    """Explode to one row per unit and item; a unit with no items keeps one row with a null item."""
    return units.select(
        "match_id",
        "placement",
        champion_name().alias("champ_name"),
        F.col("unit_tier").alias("champ_tier"),
        F.explode_outer("unit_items").alias("champ_items"),
    )


def stage_augments(augments: DataFrame) -> DataFrame:
    """Explode to one row per augment picked on a board."""
    return augments.select(
        "match_id", "placement", F.explode("augments").alias("augment")
    )


def stage_traits(traits: DataFrame) -> DataFrame:
    """Select the trait columns, dropping those used only by the loader."""
    return traits.select("match_id", "placement", "trait_names", "trait_styles")


def stage_costs(rarity: DataFrame) -> DataFrame:
    """Map each row of the rarity table to a champion name and shop cost."""
    return rarity.select(
        champion_name().alias("champ_name"),
        champion_cost(F.col("unit_rarity")).alias("champ_cost"),
    )


def champs_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit and item in the warehouse, with corrected champion names."""
    return stage_units(read_input(spark, data_dir, "units_played_all"))


def augments_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every augment pick in the warehouse."""
    return stage_augments(read_input(spark, data_dir, "augments_played_all"))


def champ_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's shop cost."""
    return stage_costs(read_input(spark, data_dir, "unit_rarity"))


def champion_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored unit name with its corrected champion name and row count."""
    name_counts = (
        read_input(spark, data_dir, "units_played_all")
        .groupBy("unit_name")
        .agg(F.count("*").alias("unit_rows"))
    )
    return name_counts.select(
        "unit_name", champion_name().alias("champion"), "unit_rows"
    )
