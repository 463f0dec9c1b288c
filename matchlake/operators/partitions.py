"""Size-based repartitioning to limit the data per task in high-cardinality aggregations."""

from pyspark.sql import DataFrame

from matchlake.sources.sizes import estimate_size_bytes

# Flat rows are roughly 20 times larger in memory than in Parquet.
STORED_BYTES_PER_TASK = 4 << 20
MAX_TASKS = 100_000

# When Spark has no size statistics, its estimate is far above this threshold.
_UNKNOWN_BYTES = 1 << 50


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the grouping keys before an aggregation, scaling the partition count with the input size.

    Otherwise Spark partially aggregates each input split in memory, which saves nothing when most groups have one row.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes > _UNKNOWN_BYTES:
        return df.repartition(*keys)
    num_partitions = max(
        size_bytes // STORED_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(min(num_partitions, MAX_TASKS), *keys)
