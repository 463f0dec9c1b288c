"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a DataFrame aggregated by the join keys, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and is not shuffled again, so one task would get all of that
    key's rows. The rebalance hint restores the shuffle and exposes the aggregate's actual size: Spark broadcasts
    it if it is small, and splits the hot key otherwise.
    """
    return df.join(
        aggregated_df.hint("rebalance"),
        [keys] if isinstance(keys, str) else list(keys),
        how,
    )
