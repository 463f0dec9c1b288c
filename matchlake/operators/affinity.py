"""Co-occurrence and lift statistics for pairs that are played together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.matrices import sum_pair_weights
from matchlake.operators.placement import (
    TOTAL_COLUMNS,
    placement_metric_exprs,
    placement_total_exprs,
)
from matchlake.sources.workspace import checkpoint, checkpoint_with_metrics


def compute_pair_stats(
    plays: DataFrame,
    members_col: str,
    left_alias: str,
    right_alias: str,
    count_alias: str,
) -> DataFrame:
    """Compute placement metrics and `lift` for every pair of members that co-occur in a play.

    Each play must have a non-null placement and a sorted array of distinct members. Identical arrays are aggregated
    before pairs are counted. The diagonal of the co-occurrence matrix gives each member's total play count.
    """
    set_totals, metrics = checkpoint_with_metrics(
        plays.groupBy(members_col).agg(*placement_total_exprs()),
        plays=F.zeroifnull(F.sum("plays")),
    )
    cooccurrences = checkpoint(
        sum_pair_weights(set_totals, members_col, members_col, TOTAL_COLUMNS)
    )
    marginals = cooccurrences.filter(F.col("left") == F.col("right")).select(
        "left", "plays"
    )
    pairs = cooccurrences.filter(F.col("left") < F.col("right"))
    pairs = pairs.join(marginals.toDF("left", "left_plays"), "left").join(
        marginals.toDF("right", "right_plays"), "right"
    )
    return pairs.select(
        F.col("left").alias(left_alias),
        F.col("right").alias(right_alias),
        F.col("plays").alias(count_alias),
        (
            F.col("plays")
            / F.col("left_plays")
            * metrics["plays"]
            / F.col("right_plays")
        ).alias("lift"),
        *placement_metric_exprs().values(),
    )
