"""Select which players' match histories to poll under API rate limits."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.cover import greedy_cover, drop_redundant_sets
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import overwrite_table


def find_player_set_cover(listings: DataFrame) -> DataFrame:
    """Find a greedy set cover of all matches by player histories, with redundant players removed."""
    pairs = listings.select("puuid", "match_id").distinct().toDF("set", "element")
    cover_pairs = pairs.join(greedy_cover(pairs), "set", "semi")
    return drop_redundant_sets(cover_pairs).toDF(
        "puuid", "matches_listed", "sole_matches"
    )


def polling_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a small roster covering every known match, with each player's uniquely covered matches."""
    return overwrite_table(
        find_player_set_cover(read_input(spark, data_dir, "match_listings")),
        "polling_roster",
        out_dir,
    )
