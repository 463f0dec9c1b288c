"""Enrich asset ids with display names, either from a catalog or derived from the ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.identifiers import readable_id, split_words, strip_asset_prefix
from matchlake.functions.versions import (
    is_release,
    extract_patch,
    parse_version,
    version_sort_key,
)
from matchlake.operators import flatten
from matchlake.operators.dedup import latest_files
from matchlake.operators.naming import ID_FIELDS, explode_asset_ids, with_display_names
from matchlake.sources.catalogs import (
    explode_catalog_entries,
    get_catalog_names,
    read_display_names,
    parse_valid_catalogs,
)
from matchlake.sources.inputs import read_input, read_match_files


def build_named_boards(files: DataFrame, names: DataFrame) -> DataFrame:
    """Return the boards from each match's latest file, with asset ids replaced by display names."""
    return flatten.boards(
        with_display_names(latest_files(files, "participants"), names)
    ).select(
        *("match_id", "slot", "placement", "augments"),
        F.col("traits.name").alias("traits"),
        F.col("units.character_id").alias("champions"),
        F.col("units.item_names").alias("items"),
    )


def resolve_item_names_by_patch(files: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Count equips per patch and item, with names from each locale's latest catalog as of that patch.

    Equips are aggregated first, so the catalog version is resolved once per patch, item and locale.
    """
    matches = latest_files(
        files, extract_patch().alias("patch"), "participants"
    ).filter(F.col("patch").isNotNull())
    equips = explode_asset_ids(matches, "patch").filter(F.col("endpoint") == "items")
    equip_counts = equips.groupBy("patch", "id").agg(F.count("*").alias("equip_count"))

    item_catalogs = catalogs.filter(
        (F.col("endpoint") == "items") & is_release("catalog_version")
    )
    releases = (
        parse_valid_catalogs(item_catalogs)
        .groupBy("locale")
        .agg(F.collect_list(version_sort_key("catalog_version")).alias("releases"))
    )
    locale_releases = releases.select(
        F.collect_list(F.struct("locale", "releases"))
    ).scalar()
    localised = equip_counts.withColumn("languages", locale_releases).select(
        *equip_counts.columns, F.inline("languages")
    )

    def is_at_or_before_patch(release: Column) -> Column:
        return F.slice(release["numbers"], 1, 2) <= F.slice(
            parse_version("patch"), 1, 2
        )

    versioned = localised.withColumn(
        "catalog_version",
        F.array_max(F.filter("releases", is_at_or_before_patch))["version"],
    )
    return versioned.join(
        get_catalog_names(item_catalogs), ["catalog_version", "locale", "id"], "left"
    ).select(
        "patch",
        F.col("id").alias("item_id"),
        "locale",
        "catalog_version",
        F.coalesce("name", "id").alias("name"),
        "equip_count",
    )


def find_unmapped_ids(
    files: DataFrame,
    catalogs: DataFrame,
    version: str = game.CATALOG_VERSION,
    locale: str = game.CATALOG_LOCALE,
) -> DataFrame:
    """Return played ids with no name in the given catalog version, flagging those named in another version."""
    entries = explode_catalog_entries(
        catalogs.filter(F.col("locale") == locale)
    ).filter(F.col("name").isNotNull())
    catalog_ids = entries.groupBy("endpoint", "id").agg(
        F.bool_or(F.col("catalog_version") == version).alias("pinned")
    )
    uses = explode_asset_ids(files, "match_id", "uploaded_at").join(
        catalog_ids, ["endpoint", "id"], "left"
    )
    unmapped = uses.filter(~F.col("pinned").eqNullSafe(True)).groupBy(
        "endpoint", F.col("id").alias("asset_id")
    )
    return unmapped.agg(
        F.count("*").alias("uses"),
        F.count_distinct("match_id").alias("match_count"),
        F.min("uploaded_at").alias("first_seen"),
        F.bool_or(F.col("pinned").isNotNull()).alias("named_elsewhere"),
    )


def rewrite_asset_ids(
    files: DataFrame, rewrite: Callable[[Column], Column] = readable_id
) -> DataFrame:
    """Apply `rewrite` to every champion, augment and item id on each board, preserving the array structure."""
    return flatten.boards(files).select(
        "file_name",
        "slot",
        F.transform("units.character_id", rewrite).alias("champions"),
        F.transform("augments", rewrite).alias("augments"),
        F.transform(
            "units.item_names", lambda items: F.transform(items, rewrite)
        ).alias("items"),
    )


def count_asset_uses(files: DataFrame) -> DataFrame:
    """Count the `uses` of each asset id across all boards."""
    return (
        explode_asset_ids(files)
        .groupBy("endpoint", F.col("id").alias("asset_id"))
        .agg(F.count("*").alias("uses"))
    )


def name_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every board with its champion, item, trait and augment ids replaced by display names."""
    return build_named_boards(
        read_match_files(spark, data_dir, "placement", *ID_FIELDS),
        read_display_names(spark, data_dir),
    )


def name_enrich_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item usage in every locale, with names from the catalog in effect for each patch."""
    files = read_match_files(spark, data_dir, "units.item_names")
    return resolve_item_names_by_patch(
        files, read_input(spark, data_dir, "asset_catalogs")
    )


def unmapped_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played ids that have no name in the default catalog."""
    return find_unmapped_ids(
        read_match_files(spark, data_dir, *ID_FIELDS),
        read_input(spark, data_dir, "asset_catalogs"),
    )


def clean_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every board with readable names derived from its raw ids, without a catalog lookup."""
    return rewrite_asset_ids(
        read_match_files(
            spark, data_dir, "augments", "units.character_id", "units.item_names"
        )
    )


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the set prefix from every played id so the same asset can be identified across sets."""
    usage_counts = count_asset_uses(read_match_files(spark, data_dir, *ID_FIELDS))
    return usage_counts.withColumn("short_id", strip_asset_prefix(F.col("asset_id")))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every played id into separate words."""
    usage_counts = count_asset_uses(read_match_files(spark, data_dir, *ID_FIELDS))
    return usage_counts.withColumn("words", split_words(F.col("asset_id")))
