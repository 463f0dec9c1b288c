"""Migrate the warehouse to a newer catalog's display names without reloading matches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.operators.naming import build_display_name_transform
from matchlake.plans.warehouse.store import TableNames, Warehouse
from matchlake.sources.catalogs import (
    explode_catalog_entries,
    get_display_names,
    filter_edition,
)
from matchlake.sources.inputs import read_input
from matchlake.sources.workspace import new_job_dir, run_concurrently


def build_relabel_mapping(
    old_names_df: DataFrame, new_names_df: DataFrame
) -> DataFrame:
    """Map each stored value (returned as `id`) to its new `name`, per `endpoint`.

    A stored value resolves to the ids that had it as their old name, and is otherwise treated as a raw id. It is
    mapped only if those ids have exactly one distinct new name.
    """
    old_lookup_df = old_names_df.select("endpoint", "id", F.col("name").alias("stored"))
    raw_ids_df = new_names_df.withColumn("stored", F.col("id")).join(
        old_lookup_df, ["endpoint", "stored"], "anti"
    )
    grouped_candidates = (
        old_lookup_df.join(new_names_df, ["endpoint", "id"])
        .unionByName(raw_ids_df)
        .groupBy("endpoint", "stored")
    )
    unambiguous_df = grouped_candidates.agg(
        F.min("name").alias("name"), F.max("name").alias("last")
    ).filter("name = last")
    return unambiguous_df.select("endpoint", F.col("stored").alias("id"), "name")


def relabel(
    warehouse: Warehouse,
    catalogs_df: DataFrame,
    old_version: str,
    new_version: str,
    locale: str,
) -> None:
    """Rewrite each table with the new names. The same commit records the catalog, so reruns skip the table."""
    name_dfs = (
        get_display_names(
            explode_catalog_entries(filter_edition(catalogs_df, v, locale))
        )
        for v in (old_version, new_version)
    )
    apply_names = build_display_name_transform(build_relabel_mapping(*name_dfs))
    catalog = [new_version, locale]
    pending_tables = (
        t
        for key, t in warehouse.tables.items()
        if warehouse.storage[key].notes().get("catalog") != catalog
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(table.overwrite, apply_names(table.read()), catalog=catalog)
            for table in pending_tables
        )
    )


def warehouse_relabel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_version: str = game.CATALOG_VERSION,
    new_version: str = game.LATEST_CATALOG_VERSION,
    locale: str = game.CATALOG_LOCALE,
) -> DataFrame:
    """Relabel raw ids and renamed assets in the job's copy of the warehouse and return the union of its tables."""
    warehouse = Warehouse(spark, out_dir or new_job_dir(spark, "relabel"))
    warehouse.adopt({name: read_input(spark, data_dir, name) for name in TableNames()})
    relabel(
        warehouse,
        read_input(spark, data_dir, "asset_catalogs"),
        old_version,
        new_version,
        locale,
    )
    return warehouse.stacked()
