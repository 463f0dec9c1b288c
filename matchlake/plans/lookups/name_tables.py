"""Load the four id-to-name lookup tables from a single catalog version and locale."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.labels import item_type
from matchlake.operators.naming import ID_FIELDS
from matchlake.plans.lookups.enrichment import count_asset_uses
from matchlake.sources.catalogs import (
    CATALOG_KEY,
    explode_catalog_entries,
    filter_edition,
)
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, run_concurrently

# Target table for each catalog endpoint.
LOOKUP_TABLES = {
    "items": "item_id_to_name",
    "champs": "champ_id_to_name",
    "augments": "augment_id_to_name",
    "traits": "trait_id_to_name",
}


def build_lookup_rows(catalogs: DataFrame, endpoint: str) -> DataFrame:
    """Return the catalog entries for an endpoint, adding `item_type` for items."""
    entries = explode_catalog_entries(catalogs.filter(F.col("endpoint") == endpoint))
    return (
        entries.withColumn("item_type", item_type(F.col("id"), F.col("name")))
        if endpoint == "items"
        else entries
    )


def build_lookup_tables(
    catalogs: DataFrame, version: str, locale: str = game.CATALOG_LOCALE
) -> dict[str, DataFrame]:
    """Build the four lookup DataFrames for one version and locale, keyed by table name."""
    edition = filter_edition(catalogs, version, locale)
    return {
        table: build_lookup_rows(edition, endpoint).drop(*CATALOG_KEY)
        for endpoint, table in LOOKUP_TABLES.items()
    }


def load_lookups(
    catalogs: DataFrame,
    out_dir: str,
    version: str = game.CATALOG_VERSION,
    locale: str = game.CATALOG_LOCALE,
) -> DataFrame:
    """Overwrite the four lookup tables from one version and locale, and return their union tagged by `endpoint`."""
    spark = catalogs.sparkSession
    lookups = build_lookup_tables(catalogs, version, locale)
    tables = {
        endpoint: Table(spark, f"{out_dir}/{name}")
        for endpoint, name in LOOKUP_TABLES.items()
    }
    run_concurrently(
        spark,
        *(
            partial(tables[endpoint].overwrite, lookups[name])
            for endpoint, name in LOOKUP_TABLES.items()
        ),
    )
    stored_dfs = (
        table.read().select(F.lit(endpoint).alias("endpoint"), "*")
        for endpoint, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stored_dfs)


def lookup_tables_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = game.CATALOG_VERSION,
    locale: str = game.CATALOG_LOCALE,
) -> DataFrame:
    """Load the item, champion, augment and trait names for one catalog version and locale."""
    catalogs = read_input(spark, data_dir, "asset_catalogs")
    return load_lookups(
        catalogs, out_dir or new_job_dir(spark, "lookups"), version, locale
    )


def with_usage_counts(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add a `uses` column counting each catalog entry's occurrences across all files, or 0 if it is never played."""
    usage_counts = count_asset_uses(files).withColumnRenamed("asset_id", "id")
    return entries.join(usage_counts, ["endpoint", "id"], "left").select(
        *entries.columns, F.zeroifnull("uses").alias("uses")
    )


def lookup_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid catalogs of all versions and locales to one row per entry, with usage counts."""
    entries = explode_catalog_entries(read_input(spark, data_dir, "asset_catalogs"))
    return with_usage_counts(entries, read_match_files(spark, data_dir, *ID_FIELDS))


def item_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's type and usage count per catalog version, in the locale of the support item list."""
    catalogs = read_input(spark, data_dir, "asset_catalogs").filter(
        F.col("locale") == game.CATALOG_LOCALE
    )
    items = with_usage_counts(
        build_lookup_rows(catalogs, "items"),
        read_match_files(spark, data_dir, "units.item_names"),
    )
    return items.select("catalog_version", "id", "name", "item_type", "uses")
