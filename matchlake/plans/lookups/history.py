"""SCD Type 2 history of asset display names across catalog versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.versions import is_release, version_sort_key
from matchlake.sources.catalogs import CATALOG_KEY, parse_valid_catalogs
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, staged

SERIES_KEY = ["locale", "endpoint"]


def build_name_history(versions: DataFrame) -> DataFrame:
    """Return one row per id and range of consecutive versions in which its name is unchanged.

    `valid_to` is exclusive: it is the first version after the range, or null for a current row.
    """
    version_window = Window.partitionBy(*SERIES_KEY).orderBy(
        version_sort_key("catalog_version")
    )
    numbered = versions.withColumns(
        {
            "ordinal": F.row_number().over(version_window),
            "next_version": F.lead("catalog_version").over(version_window),
        }
    )
    version_cols = [*CATALOG_KEY, "ordinal", "next_version"]
    entries = numbered.select(*version_cols, F.inline("entries")).filter(
        F.col("id").isNotNull()
    )
    names = entries.groupBy(*version_cols, "id").agg(F.min("name").alias("name"))

    island_id = F.col("ordinal") - F.row_number().over(
        Window.partitionBy(*SERIES_KEY, "id", "name").orderBy("ordinal")
    )
    version_ranges = names.withColumn("run", island_id).groupBy(
        *SERIES_KEY, "id", "name", "run"
    )
    return version_ranges.agg(
        F.min_by("catalog_version", "ordinal").alias("valid_from"),
        F.max_by("next_version", "ordinal").alias("valid_to"),
    ).select(*SERIES_KEY, "id", "valid_from", "valid_to", "name")


def merge_versions(catalogs: DataFrame, out_dir: str) -> Table:
    """Merge catalog versions into the history table and return it.

    The entries of all merged versions are stored alongside the history, which is rebuilt only for the affected
    locales and endpoints. A newer version closes changed rows and opens new ones, a late-arriving older version
    is inserted in version order, and merging the same version again is idempotent.
    """
    spark = catalogs.sparkSession
    merged = Table(spark, f"{out_dir}/merged_catalogs")
    history = Table(spark, f"{out_dir}/lookup_history")
    with staged(
        parse_valid_catalogs(catalogs.filter(is_release("catalog_version"))),
        "incoming_catalogs",
    ) as incoming:
        merged.merge(incoming, CATALOG_KEY)
        history.merge(
            build_name_history(merged.read().join(incoming, SERIES_KEY, "semi")),
            SERIES_KEY,
            replacing=incoming,
        )
    return history


def lookup_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all published catalogs into the stored name history and return it."""
    catalogs = read_input(spark, data_dir, "asset_catalogs")
    return merge_versions(
        catalogs, out_dir or new_job_dir(spark, "lookup_history")
    ).read()
