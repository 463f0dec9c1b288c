"""Boards and team compositions reconstructed from the unit table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.placement import placement_total_exprs
from matchlake.sources.inputs import read_input


def build_lineups(units: DataFrame) -> DataFrame:
    """Return one row per (match_id, placement) with a sorted array of distinct `champions`.

    The set is partially aggregated on the map side and is bounded by the champion roster size, regardless of
    duplicate input rows.
    """
    valid_units = units.filter(
        F.col("placement").isNotNull() & F.col("unit_name").isNotNull()
    )
    return valid_units.groupBy("match_id", "placement").agg(
        F.sort_array(F.collect_set("unit_name")).alias("champions")
    )


def read_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unit table from `data_dir` and build its lineups."""
    return build_lineups(read_input(spark, data_dir, "units_played_all"))


def lobbies(lineups: DataFrame, members_col: str = "champions") -> DataFrame:
    """Return one row per match with its `boards`, best first. Duplicate loads still give one board per placement."""
    boards = F.sort_array(F.collect_list(F.struct("placement", members_col)))
    return lineups.groupBy("match_id").agg(boards.alias("boards"))


def composition_name(champions: Column | str = "champions") -> Column:
    """Join a sorted array of champions into a pipe-delimited string."""
    return F.array_join(champions, "|")


def compositions(lineups: DataFrame, *keys: str) -> DataFrame:
    """Aggregate placement totals by `keys` and `champions`, and add the `composition` name.

    Popular compositions are reduced to one row per group, so downstream steps operate on weighted distinct sets.
    """
    return (
        lineups.groupBy(*keys, "champions")
        .agg(*placement_total_exprs())
        .withColumn("composition", composition_name())
    )
