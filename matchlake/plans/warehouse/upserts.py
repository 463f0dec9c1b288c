"""Upsert data from the lake into an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.arrays import nested_length
from matchlake.functions.dates import utc_date
from matchlake.operators import flatten
from matchlake.operators.dedup import FILE_ORDER, latest_rows
from matchlake.operators.naming import build_display_name_transform
from matchlake.plans.warehouse.store import STORED_FIELDS, Warehouse
from matchlake.sources.catalogs import read_display_names
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, staged


def upsert_matches(
    warehouse: Warehouse, files_df: DataFrame, names_df: DataFrame
) -> None:
    """Upsert each match from its latest file, applying display names and replacing all of its existing rows.

    Matches whose latest file has no units are skipped. Each table is updated in one atomic commit, so a match is
    never partially replaced within a table.
    """
    latest_df = latest_rows(
        files_df,
        ["match_id"],
        FILE_ORDER,
        nested_length("participants.units").alias("units"),
    )
    with staged(
        latest_df.filter(F.col("units") == 0), "matches_without_units"
    ) as empty_matches_df:
        warehouse.merge_files(
            files_df.join(empty_matches_df, "match_id", "anti"),
            name=build_display_name_transform(names_df),
            again=True,
        )


def upsert_rarities(
    rarity_table: Table, files_df: DataFrame, names_df: DataFrame
) -> None:
    """Upsert one row per champion, using its most frequent rarity on the latest date it appears.

    Existing rows are kept for champions that are absent from the files or have a later stored `last_seen`.
    """
    dated_df = files_df.select(
        utc_date("uploaded_at").alias("last_seen"), "participants"
    )
    units_df = flatten.units(flatten.boards(dated_df), "last_seen").dropna(
        subset=["character_id", "rarity"]
    )
    by_id = units_df.groupBy(
        F.col("character_id").alias("id"),
        F.col("rarity").alias("unit_rarity"),
        "last_seen",
    )
    named_df = by_id.count().join(
        names_df.filter(F.col("endpoint") == "champs"), "id", "left"
    )
    by_name = named_df.groupBy(
        F.coalesce("name", "id").alias("unit_name"), "unit_rarity", "last_seen"
    )
    counts_df = by_name.agg(F.sum("count").alias("sightings")).withColumn(
        "lowness", -F.col("unit_rarity").cast("bigint")
    )
    updates_df = latest_rows(
        counts_df,
        ["unit_name"],
        ["last_seen", "sightings", "lowness"],
        "unit_rarity",
        "last_seen",
    )

    existing_df = rarity_table.read().select(
        F.col("unit_name").alias("stored_name"), F.col("last_seen").alias("stored_seen")
    )
    is_outdated = (F.col("unit_name") == F.col("stored_name")) & (
        F.col("last_seen") < F.col("stored_seen")
    )
    rarity_table.merge(updates_df.join(existing_df, is_outdated, "anti"), ["unit_name"])


def warehouse_match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the lake's matches into a warehouse seeded from the input units table and return the updated table."""
    warehouse, seed_df = _init_warehouse(spark, data_dir, out_dir, "units_played_all")
    upsert_matches(
        warehouse,
        read_match_files(spark, data_dir, *STORED_FIELDS),
        read_display_names(spark, data_dir),
    )
    return warehouse.units.read(seed_df.schema)


def unit_rarity_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the rarities observed in the lake into the job's copy of the rarity table and return that table."""
    warehouse, _ = _init_warehouse(spark, data_dir, out_dir, "unit_rarity")
    files_df = read_match_files(spark, data_dir, "units.character_id", "units.rarity")
    upsert_rarities(warehouse.rarity, files_df, read_display_names(spark, data_dir))
    return warehouse.rarity.read()


def _init_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, out_dir or new_job_dir(spark, "upsert"))
    seed_df = read_input(spark, data_dir, table)
    warehouse.adopt({table: seed_df})
    return warehouse, seed_df
