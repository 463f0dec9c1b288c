"""Champion analytics: pair synergy, head-to-head matchups and contested picks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.affinity import compute_pair_stats
from matchlake.operators.compositions import read_lineups
from matchlake.operators.matchups import compute_head_to_head, compute_win_rates
from matchlake.operators.placement import compute_placement_stats


def compute_contested_stats(lineups: DataFrame) -> DataFrame:
    """Compute placement stats per champion and number of other boards in the lobby that also play it.

    Boards are repartitioned by match before the explode, so the window needs no additional shuffle.
    """
    picks = lineups.repartition("match_id").select(
        "match_id", "placement", F.explode("champions").alias("unit_name")
    )
    rival_count = F.count("*").over(Window.partitionBy("match_id", "unit_name")) - 1
    return compute_placement_stats(
        picks.withColumn("rivals", rival_count.cast("int")),
        ["unit_name", "rivals"],
        "boards",
    )


def champ_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence lift and placement stats for each champion pair."""
    return compute_pair_stats(
        read_lineups(spark, data_dir), "champions", "champ_a", "champ_b", "boards"
    )


def champ_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head win rates between champions on different boards in the same lobby."""
    return compute_win_rates(
        compute_head_to_head(read_lineups(spark, data_dir)), "unit_name"
    )


def contested_champ_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's placement stats by the number of opponents contesting it in the shared pool."""
    return compute_contested_stats(read_lineups(spark, data_dir))
