"""Flattened, single-scan views of the nested match files. IDs stay raw and matches are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.operators import flatten
from matchlake.sources.inputs import read_match_files

# Maps nested board fields to the parallel array columns that expose them.
BOARD_ARRAY_COLUMNS = {
    "traits.name": "trait_names",
    "traits.style": "trait_styles",
    "units.character_id": "unit_names",
    "units.rarity": "unit_rarities",
    "units.tier": "unit_tiers",
    "units.item_names": "unit_items",
}
RESULT_FIELDS = ("puuid", "placement", "gold_left", "last_round")


def match_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file and participant, with traits and units as parallel arrays."""
    files = read_match_files(
        spark, data_dir, "puuid", "placement", "augments", *BOARD_ARRAY_COLUMNS
    )
    array_cols = (
        F.col(field).alias(name) for field, name in BOARD_ARRAY_COLUMNS.items()
    )
    return flatten.boards(files).select(
        "file_name", "slot", "match_id", "puuid", "placement", "augments", *array_cols
    )


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every participant's result, regardless of lobby size."""
    files = read_match_files(spark, data_dir, *RESULT_FIELDS)
    return flatten.boards(files).select("file_name", "slot", "match_id", *RESULT_FIELDS)


def lobby_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly eight slots per file, matching the warehouse loader. Empty slots have null results."""
    files = read_match_files(spark, data_dir, *RESULT_FIELDS)
    return flatten.seats(files).select("file_name", "slot", "match_id", *RESULT_FIELDS)


def slot_access(
    spark: SparkSession, data_dir: str, slot: int = game.LOBBY_SIZE - 1
) -> DataFrame:
    """Return each match's participant at index `slot` (default: the last slot), or nulls if out of range."""
    files = read_match_files(spark, data_dir, "puuid", "placement")
    return files.withColumn("seat", F.get("participants", slot)).select(
        "file_name", "match_id", "seat.*"
    )


def nested_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file, with players, placements and champions as arrays in slot order."""
    return read_match_files(
        spark, data_dir, "puuid", "placement", "units.character_id"
    ).select(
        "file_name",
        "match_id",
        F.col("participants.puuid").alias("puuids"),
        F.col("participants.placement").alias("placements"),
        F.transform("participants.units", lambda units: units["character_id"]).alias(
            "champions"
        ),
    )


def units_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit in the lake using the schema of the warehouse unit table, plus `rarity`."""
    return flatten.unit_rows(
        flatten.boards(read_match_files(spark, data_dir, "placement", "units")),
        "rarity",
    )


def lake_unit_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (champion, rarity code) pairs in the lake."""
    return flatten.extract_rarities(
        flatten.boards(
            read_match_files(spark, data_dir, "units.character_id", "units.rarity")
        )
    )
