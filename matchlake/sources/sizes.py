"""Size-aware planning helpers that use optimizer statistics without triggering a Spark job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For file sources, it is based on the file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side unless it is broadcastable, to avoid sorting the wide side."""
    return keys_df if is_broadcastable(keys_df) else keys_df.hint("shuffle_hash")
