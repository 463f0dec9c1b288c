"""Top-k rows per group.

Both functions filter on `rank <= k`, which Spark plans as a window group limit before and after the shuffle.
Each task therefore shuffles only its local top rows, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake import game


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def get_top_k_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, k: int = 3
) -> DataFrame:
    """Return the rows with each group's `k` highest distinct counts, including ties and excluding small samples.

    Small samples rank last, so filtering them out before the window does not affect `rank`.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(count_col))
    ranked = df.filter(F.col(count_col) > game.SMALL_SAMPLE_THRESHOLD).withColumn(
        "rank", F.dense_rank().over(window)
    )
    return ranked.filter(F.col("rank") <= k)
