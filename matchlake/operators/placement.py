"""Placement metrics shared by most reports.

Reports first aggregate plays into additive totals, which can be combined map-side, across batches and across
subtotals. Averages and rates are derived last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("plays", "placed", "placement_sum", "top_4", "top_1")


def is_top_4(placement: Column) -> Column:
    """Return whether a placement is in the top four, which gains rank points."""
    return placement < 5


def placement_total_exprs() -> list[Column]:
    """Return aggregate expressions that compute `TOTAL_COLUMNS` from the `placement` column."""
    placement = F.col("placement")
    return [
        F.count("*").alias("plays"),
        F.count(placement).alias("placed"),
        F.sum(placement).alias("placement_sum"),
        F.count_if(is_top_4(placement)).alias("top_4"),
        F.count_if(placement < 2).alias("top_1"),
    ]


def sum_columns(columns: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if `denominator` is 0. Divides last to keep rounding ties exact."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100)), denominator)


def placement_metric_exprs(decimals: int | None = None) -> dict[str, Column]:
    """Return average placement, top-4 rate and win rate expressions over totals, optionally rounded half up."""
    metrics = {
        "avg_placement": F.try_divide("placement_sum", "placed"),
        "top_4_pct": percent("top_4", "plays"),
        "top_1_pct": percent("top_1", "plays"),
    }
    return {
        name: (expr if decimals is None else F.round(expr, decimals)).alias(name)
        for name, expr in metrics.items()
    }


def compute_placement_stats(
    plays: DataFrame, keys: Sequence[str], count_alias: str
) -> DataFrame:
    """Compute the play count and unrounded placement metrics per key."""
    totals = plays.groupBy(*keys).agg(*placement_total_exprs())
    return totals.select(
        *keys, F.col("plays").alias(count_alias), *placement_metric_exprs().values()
    )


def merge_totals(keys: Sequence[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two sets of totals by key. Negative totals retract plays, and keys left with zero plays are dropped."""
    return (
        left.unionByName(right)
        .groupBy(*keys)
        .agg(*sum_columns())
        .filter(F.col("plays") != 0)
    )
