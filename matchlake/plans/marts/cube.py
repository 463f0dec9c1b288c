"""Champion placement metrics for every combination of dashboard filters."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.identifiers import extract_region
from matchlake.functions.versions import extract_patch
from matchlake.operators import flatten
from matchlake.operators.placement import (
    placement_metric_exprs,
    sum_columns,
    placement_total_exprs,
)
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import overwrite_table

CUBE_DIMENSIONS = ("patch", "region_code", "tier")


def build_champion_cube(files: DataFrame) -> DataFrame:
    """Compute champion metrics for each grouping set of patch, region and tier; a null dimension means all values.

    Plays are pre-aggregated at the finest grain, so only those totals are expanded into grouping sets.
    """
    unknown = F.lit("unknown")
    boards = flatten.extract_placed_boards(
        files, F.coalesce(extract_patch(), unknown).alias("patch")
    )
    distinct_units = F.array_distinct(F.arrays_zip("units.character_id", "units.tier"))
    plays = boards.select(
        "patch",
        extract_region().alias("region_code"),
        "placement",
        F.inline(distinct_units),
    )
    totals = (
        plays.filter(F.col("character_id").isNotNull())
        .groupBy("character_id", *CUBE_DIMENSIONS)
        .agg(*placement_total_exprs())
    )
    totals = totals.withColumn(
        "tier", F.coalesce(F.col("tier").cast("string"), unknown)
    )

    grouping_sets = [
        ["character_id", *dims]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    cube = totals.groupingSets(grouping_sets, "character_id", *CUBE_DIMENSIONS).agg(
        *sum_columns()
    )
    return cube.select(
        "character_id",
        *CUBE_DIMENSIONS,
        F.col("plays").alias("times_played"),
        *placement_metric_exprs().values()
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write champion metrics for every filter combination of patch, region and tier."""
    files = read_match_files(
        spark, data_dir, "placement", "units.character_id", "units.tier"
    )
    return overwrite_table(build_champion_cube(files), "dashboard_cube", out_dir)
