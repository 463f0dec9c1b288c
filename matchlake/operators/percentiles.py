"""Exact percentiles of integer values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, **percentiles: int
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles of the non-null values in each group.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentile. It is read
    from a histogram with one row per distinct value, regardless of group size, so input rows are never sorted.
    """
    histogram = (
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count()
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "covered": F.sum("count").over(window.orderBy("value")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("covered") * 100 >= F.col("total") * pct, F.col("value"))
        )

    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        *(percentile(pct).alias(name) for name, pct in percentiles.items()),
    )
