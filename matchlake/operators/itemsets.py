"""Weighted frequent itemset mining for itemsets of any size.

MLlib's FP-growth does not support weights, returns only counts, and builds all of an item's patterns in one
task. This module uses level-wise pattern growth instead: each row of the projected table holds a frequent
`prefix` and the remaining items (`rest`) that could extend it. Infrequent extensions are pruned and identical
rows are aggregated, so the table becomes much smaller than the input after the first few levels.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.placement import sum_columns
from matchlake.sources.workspace import checkpoint, stage_with_metrics


def frequent_sets(
    df: DataFrame, items_col: str, weight_cols: Sequence[str], min_weight: int
) -> DataFrame:
    """Return every non-empty subset of the sorted `items_col` whose first weight sums to at least `min_weight`."""
    empty_prefix = F.slice(items_col, 1, 0)
    projected = df.select(
        empty_prefix.alias("prefix"), F.col(items_col).alias("rest"), *weight_cols
    )
    extended_prefix = F.array_append("prefix", F.col("member"))
    levels = []
    while True:
        candidates = projected.select(
            "prefix", F.explode("rest").alias("member"), *weight_cols
        )
        frequent = (
            candidates.groupBy("prefix", "member")
            .agg(*sum_columns(weight_cols))
            .filter(F.col(weight_cols[0]) >= min_weight)
        )
        by_prefix = frequent.groupBy("prefix").agg(
            F.collect_list(F.struct("member", *weight_cols)).alias("found")
        )
        by_prefix, metrics = stage_with_metrics(
            by_prefix, "frequent_sets", sets=F.zeroifnull(F.sum(F.size("found")))
        )
        levels.append(
            by_prefix.select("prefix", F.inline("found")).select(
                extended_prefix.alias(items_col), *weight_cols
            )
        )
        if metrics["sets"] <= len(levels):
            return reduce(DataFrame.unionByName, levels)

        extensions = by_prefix.select(
            "prefix", F.col("found.member").alias("extensions")
        )
        pruned = projected.join(extensions, "prefix").withColumn(
            "rest", F.array_intersect("rest", "extensions")
        )
        next_level = pruned.select(
            "*", F.posexplode("rest").alias("position", "member")
        ).select(
            extended_prefix.alias("prefix"),
            F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
            *weight_cols
        )
        projected = checkpoint(
            next_level.filter(F.size("rest") > 0)
            .groupBy("prefix", "rest")
            .agg(*sum_columns(weight_cols))
        )
