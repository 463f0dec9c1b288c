"""Date helpers for jobs that process tables by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_days(df: DataFrame, day_col: Column | str) -> list:
    """Collect the distinct non-null days in ascending order. The result scales with date range, not row count."""
    return sorted(
        value
        for (value,) in df.select(day_col).distinct().collect()
        if value is not None
    )


def lookup_by_keys(df: DataFrame, keys: DataFrame, day_col: str) -> DataFrame:
    """Return the rows of a table partitioned by `day_col` that match a row of `keys` on all its columns.

    A key-only scan first finds the matching days, so the full read can prune all other partitions.
    """
    days = [
        value
        for (value,) in df.join(keys, keys.columns, "semi")
        .select(day_col)
        .distinct()
        .collect()
    ]
    partition_filter = F.col(day_col).isin([value for value in days if value]) | (
        F.col(day_col).isNull() & F.lit(None in days)
    )
    return df.filter(partition_filter).join(keys, keys.columns, "semi")
