"""Champion pick rates as a share of all boards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values
from matchlake.operators.placement import (
    placement_metric_exprs,
    percent,
    placement_total_exprs,
)


def compute_champion_totals(boards: DataFrame, group_col: str) -> DataFrame:
    """Aggregate board totals by `group_col` and `character_id`; a null champion marks the group's overall total.

    Appending a null champion to each board yields the denominator without a second pass.
    """
    champion_ids = F.array_append(distinct_values("units.character_id"), F.lit(None))
    return (
        boards.withColumn("character_id", F.explode(champion_ids))
        .groupBy(group_col, "character_id")
        .agg(*placement_total_exprs())
    )


def compute_pick_rates(totals: DataFrame, group_col: str) -> DataFrame:
    """Compute each champion's `boards`, `pick_pct` and `avg_placement` per group from champion totals."""
    pick_pct = percent("plays", F.max("plays").over(Window.partitionBy(group_col)))
    rates = totals.select(
        group_col,
        "character_id",
        F.col("plays").alias("boards"),
        pick_pct.alias("pick_pct"),
        placement_metric_exprs()["avg_placement"],
    )
    return rates.filter(F.col("character_id").isNotNull())
