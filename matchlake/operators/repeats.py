"""Expand rows with counts into repeated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = 1_000


def repeat_rows(
    df: DataFrame, repeat_count: Column, run_length: int = CHUNK_SIZE
) -> DataFrame:
    """Repeat each row `repeat_count` times. The count must be at least 1.

    Large counts are split into chunks of `run_length` and rebalanced before being exploded, so no single task
    builds a huge array or writes every copy of a row.
    """
    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("_times") - 1, F.lit(run_length).cast("bigint")
    )
    chunks = (
        df.withColumn("_times", repeat_count.cast("bigint"))
        .withColumn("_start", F.explode(offsets))
        .hint("rebalance")
    )
    num_copies = F.least(F.col("_times") - F.col("_start"), F.lit(run_length)).cast(
        "int"
    )
    return chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), num_copies))
    ).select(*df.columns)
