"""Published catalogs that map champion, item, trait and augment ids to display names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from matchlake import game
from matchlake.sources.inputs import read_input
from matchlake.sources.json_objects import with_json_object
from matchlake.sources.schemas import STRING, nullable_struct

CATALOG_KEY = ["catalog_version", "locale", "endpoint"]

# Read entries as strings first so that a non-object entry doesn't break parsing of the others.
CATALOG_DOCUMENT_SCHEMA = nullable_struct(data=MapType(STRING, STRING))
CATALOG_ENTRY_SCHEMA = nullable_struct(id=STRING, name=STRING)


def parse_valid_catalogs(catalogs_df: DataFrame) -> DataFrame:
    """Return the well-formed catalogs that have a `data` object, with `entries` parsed as (id, name) structs."""
    parsed_df = with_json_object(
        catalogs_df, "body", CATALOG_DOCUMENT_SCHEMA, "document"
    )
    entries = F.transform(
        F.map_values("document.data"),
        lambda entry: F.from_json(entry, CATALOG_ENTRY_SCHEMA),
    )
    return parsed_df.filter(F.col("document.data").isNotNull()).select(
        *CATALOG_KEY, entries.alias("entries")
    )


def explode_catalog_entries(catalogs_df: DataFrame) -> DataFrame:
    """Return one row per entry of each valid catalog, including duplicates and entries with a null id or name."""
    entries_df = parse_valid_catalogs(catalogs_df).select(
        *CATALOG_KEY, F.explode("entries").alias("entry")
    )
    return entries_df.select(*CATALOG_KEY, "entry.id", "entry.name")


def get_catalog_names(catalogs_df: DataFrame) -> DataFrame:
    """Return the lexicographically smallest name per catalog and id, or null if the id has no name."""
    entries_df = explode_catalog_entries(catalogs_df).filter(F.col("id").isNotNull())
    return entries_df.groupBy(*CATALOG_KEY, "id").agg(F.min("name").alias("name"))


def filter_edition(
    catalogs_df: DataFrame,
    version: str = game.CATALOG_VERSION,
    locale: str = game.CATALOG_LOCALE,
) -> DataFrame:
    """Filter the catalogs to one version and locale."""
    return catalogs_df.filter(
        (F.col("catalog_version") == version) & (F.col("locale") == locale)
    )


def get_display_names(entries_df: DataFrame) -> DataFrame:
    """Return the lexicographically smallest non-null name per (endpoint, id) from one edition's entries."""
    return (
        entries_df.dropna(subset=["id", "name"])
        .groupBy("endpoint", "id")
        .agg(F.min("name").alias("name"))
    )


def read_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the display names for the default catalog version and locale."""
    return get_display_names(
        explode_catalog_entries(
            filter_edition(read_input(spark, data_dir, "asset_catalogs"))
        )
    )
