"""Dashboard marts: placement metrics per champion, augment, trait and item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.labels import is_equipment
from matchlake.operators.partitions import repartition_by_keys
from matchlake.operators.placement import placement_metric_exprs, placement_total_exprs
from matchlake.plans.marts.intermediate import (
    BOARD_CHAMPION_KEY,
    clean_units,
    trait_styles,
)
from matchlake.plans.marts.staging import augments_played, champ_costs, champs_played
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import overwrite_table

ROUND_DIGITS = 2


def build_champion_mart(units: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute placement metrics per champion and cost, counting same-tier copies on a board once.

    Costs are joined after aggregation, when both sides are small; champions without a cost are dropped.
    A duplicate cost row counts every play twice, which changes `times_played` but not the averages.
    """
    plays = repartition_by_keys(
        clean_units(units).select(*BOARD_CHAMPION_KEY), *BOARD_CHAMPION_KEY
    ).distinct()
    totals = plays.groupBy("champ_name").agg(
        *placement_total_exprs(), F.avg("champ_tier").alias("tier")
    )
    cost_counts = costs.groupBy("champ_name", "champ_cost").agg(
        F.count("*").alias("listings")
    )
    return totals.join(cost_counts, "champ_name").select(
        F.col("champ_name").alias("champion"),
        F.col("champ_cost").alias("cost"),
        F.round("tier").cast("bigint").alias("avg_tier"),
        *placement_metric_exprs(ROUND_DIGITS).values(),
        (F.col("plays") * F.col("listings")).alias("times_played"),
    )


def build_augment_mart(staged_augments: DataFrame) -> DataFrame:
    """Compute placement metrics per augment."""
    return _build_mart(staged_augments, "augment")


def build_trait_mart(labelled_traits: DataFrame) -> DataFrame:
    """Compute placement metrics per trait and style, excluding inactive traits."""
    return _build_mart(
        labelled_traits.filter(F.col("style") != game.STYLE_LABELS[0]), "trait", "style"
    )


def build_item_mart(staged_units: DataFrame) -> DataFrame:
    """Compute placement metrics per equipment item, counting every copy."""
    equips = staged_units.withColumnRenamed("champ_items", "item")
    return _build_mart(equips.filter(is_equipment(F.col("item"))), "item")


def _build_mart(plays: DataFrame, name_col: str, *extra_keys: str) -> DataFrame:
    """Compute placement metrics per group. A null name keeps its row and average placement but has zero plays."""
    totals = plays.groupBy(name_col, *extra_keys).agg(*placement_total_exprs())
    adjusted = totals.withColumn(
        "plays", F.when(F.col(name_col).isNull(), 0).otherwise(F.col("plays"))
    )
    return adjusted.select(
        name_col,
        *extra_keys,
        *placement_metric_exprs(ROUND_DIGITS).values(),
        F.col("plays").alias("times_played"),
    )


def sort_for_dashboard(df: DataFrame, mart: str) -> DataFrame:
    """Sort a mart in dashboard order, since stored tables are unordered. Other results are returned unchanged."""
    sort_orders = {
        "champ_stats": [F.asc("avg_placement"), F.asc("champion"), F.asc("cost")],
        "augment_stats": [F.desc("times_played"), F.asc("augment")],
        "trait_stats": [
            F.asc("trait"),
            F.array_position(F.lit(list(game.STYLE_LABELS.values())), F.col("style")),
        ],
        "item_stats": [F.desc("times_played"), F.asc("item")],
    }
    return df.orderBy(*sort_orders[mart]) if mart in sort_orders else df


def champ_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the champion mart: cost, average tier, placement, top-4 rate, win rate and play count."""
    units = read_input(spark, data_dir, "units_played_all")
    return overwrite_table(
        build_champion_mart(units, champ_costs(spark, data_dir)), "champ_stats", out_dir
    )


def augment_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the augment mart: placement, top-4 rate, win rate and play count per augment."""
    return overwrite_table(
        build_augment_mart(augments_played(spark, data_dir)), "augment_stats", out_dir
    )


def trait_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the trait mart: placement, top-4 rate, win rate and play count per active trait and style."""
    return overwrite_table(
        build_trait_mart(trait_styles(spark, data_dir)), "trait_stats", out_dir
    )


def item_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the item mart: placement, top-4 rate, win rate and play count per equipment item."""
    return overwrite_table(
        build_item_mart(champs_played(spark, data_dir)), "item_stats", out_dir
    )
