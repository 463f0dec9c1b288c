"""Stateful streaming transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    `dropDuplicates` would send every duplicate of a key to one task; this uses partial aggregation before the
    shuffle instead. New keys are detected by the batch timestamp, which Spark checkpoints and reuses on restart.
    """
    value_cols = [name for name in stream_df.columns if name not in keys]
    value_aggs = [F.min(F.struct(*value_cols)).alias("_example")] if value_cols else []
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(*keys)
    state_df = grouped.agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last"), *value_aggs
    )
    return state_df.filter(F.col("_first") == F.col("_last")).select(
        *keys, *(f"_example.{name}" for name in value_cols)
    )
