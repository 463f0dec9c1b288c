"""Filter match files by run date, queue and patch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import length
from matchlake.functions.dates import format_date_code, utc_date
from matchlake.functions.versions import max_version, extract_patch
from matchlake.plans.collection.fetches import get_current_patches
from matchlake.plans.lake.layout import get_lake_table, read_lake
from matchlake.sources.inputs import read_input, read_match_files


def filter_ranked_files(files: DataFrame) -> DataFrame:
    """Return ranked match files with a parsable game version, adding a `patch` column."""
    ranked_files = files.filter(F.col("queue_id") == game.RANKED_QUEUE).withColumn(
        "patch", extract_patch()
    )
    return ranked_files.filter(F.col("patch").isNotNull())


def filter_latest_patch(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `patch`, comparing versions numerically."""
    return df.filter(
        F.col("patch")
        == df.select("patch").distinct().select(max_version("patch")).scalar()
    )


def filter_current_release(
    ranked_files: DataFrame, version_lists: DataFrame
) -> DataFrame:
    """Return ranked files whose major.minor version matches the current patch on their upload date.

    A match's patch always ends in '.1', so comparing full version strings would reject every file on a hotfix day.
    """
    joined = ranked_files.withColumn("run_date", utc_date("uploaded_at")).join(
        get_current_patches(version_lists), "run_date"
    )
    return joined.filter(
        F.substring_index("patch", ".", 2) == F.substring_index("current_patch", ".", 2)
    )


def daily_slice(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the match files for `run_date`, selected by the date code in the file name."""
    return read_lake(
        spark, data_dir, "placement", days=[format_date_code(run_date)]
    ).select(
        "file_name",
        F.lit(run_date).alias("ingest_date"),
        "match_id",
        "patch",
        "game_length",
        length("participants").alias("participant_count"),
    )


def patch_of_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match file with the patch extracted from its client version."""
    return read_match_files(spark, data_dir).select(
        "file_name", "match_id", "game_version", extract_patch().alias("patch")
    )


def ranked_patch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked files that were on the current patch when uploaded, including on hotfix days."""
    ranked_files = filter_ranked_files(read_match_files(spark, data_dir))
    current_files = filter_current_release(
        ranked_files, read_input(spark, data_dir, "version_lists")
    )
    return current_files.select(
        "file_name", "match_id", "run_date", "patch", "current_patch"
    )


def latest_patch_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked files for the latest patch in the lake, without deleting older patches.

    If the lake table exists, patches are checked newest first, so older partitions are not scanned.
    """
    lake = get_lake_table(spark, data_dir)
    ranked_files = read_lake(spark, data_dir).filter(
        F.col("queue_id") == game.RANKED_QUEUE
    )
    if lake.exists():
        patches = sorted(
            lake.patches(),
            key=lambda patch: ([*map(int, patch.split("."))], patch),
            reverse=True,
        )
        candidates = (ranked_files.filter(F.col("patch") == patch) for patch in patches)
        latest_patch_files = next(
            (files for files in candidates if not files.isEmpty()),
            ranked_files.limit(0),
        )
    else:
        latest_patch_files = filter_latest_patch(
            ranked_files.filter(F.col("patch").isNotNull())
        )
    return latest_patch_files.select("file_name", "match_id", "patch", "game_datetime")
