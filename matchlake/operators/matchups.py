"""Head-to-head results based on placements within a lobby."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.compositions import lobbies
from matchlake.operators.matrices import count_precedence_pairs
from matchlake.operators.placement import percent, sum_columns


def compute_head_to_head(
    lineups: DataFrame, members_col: str = "champions"
) -> DataFrame:
    """Return (`name`, `opponent`, `wins`, `losses`) in both directions for each pair of opponents in a lobby.

    `lineups` has one member list per match and placement, and each list beats all those that placed worse.
    Matchups are counted by matrix multiplication rather than enumerated. Every member also gets a row
    against itself with zero wins and losses.
    """
    win_counts = count_precedence_pairs(
        lobbies(lineups, members_col), f"boards.{members_col}"
    )
    zero = F.lit(0).cast("bigint")
    both_directions = F.stack(
        F.lit(2), "left", "right", "times", zero, "right", "left", zero, "times"
    )
    results = win_counts.select(
        both_directions.alias("name", "opponent", "wins", "losses")
    )
    return results.groupBy("name", "opponent").agg(*sum_columns(["wins", "losses"]))


def compute_win_rates(head_to_head: DataFrame, name_alias: str) -> DataFrame:
    """Return the matchup count, wins and win rate of each pair with at least one matchup."""
    matchups = head_to_head.withColumn(
        "meetings", F.col("wins") + F.col("losses")
    ).filter(F.col("meetings") > 0)
    win_pct = percent("wins", "meetings").alias("win_pct")
    return matchups.select(
        F.col("name").alias(name_alias), "opponent", "meetings", "wins", win_pct
    )
