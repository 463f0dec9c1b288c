"""Flatten nested match documents into boards, and boards into warehouse table rows.

Every step is a generator over a single scan; none needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake import game
from matchlake.operators.dedup import latest_files


def boards(matches: DataFrame) -> DataFrame:
    """Return one row per participant with the other match columns, a zero-based `slot` and the participant fields."""
    return _explode_participants(matches, F.col("participants"))


def seats(matches: DataFrame) -> DataFrame:
    """Like `boards`, but padded or truncated to the lobby size. Empty seats have null fields."""
    return _explode_participants(
        matches,
        F.array(*(F.get("participants", slot) for slot in range(game.LOBBY_SIZE))),
    )


def _explode_participants(matches: DataFrame, participants: Column) -> DataFrame:
    passthrough_columns = [name for name in matches.columns if name != "participants"]
    exploded = matches.select(
        *passthrough_columns, F.posexplode(participants).alias("slot", "_board")
    )
    return exploded.select(*passthrough_columns, "slot", "_board.*")


def extract_placed_boards(files: DataFrame, *match_columns: Column | str) -> DataFrame:
    """Return the boards with a non-null placement from each match's latest file, with the given match columns."""
    matches = latest_files(files, *match_columns, "participants")
    return boards(matches).filter(F.col("placement").isNotNull())


def units(boards_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per unit with the passthrough columns, a zero-based `unit_position` and the unit fields."""
    exploded = boards_df.select(
        *passthrough_columns, F.posexplode("units").alias("unit_position", "_unit")
    )
    return exploded.select(*passthrough_columns, "unit_position", "_unit.*")


def unit_rows(boards_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the unit table rows, appending any extra board or unit columns."""
    passthrough_columns = [name for name in extra_columns if name in boards_df.columns]
    return units(boards_df, "match_id", "placement", *passthrough_columns).select(
        "match_id",
        "placement",
        F.col("character_id").alias("unit_name"),
        F.col("tier").alias("unit_tier"),
        F.col("item_names").alias("unit_items"),
        *extra_columns,
    )


def trait_rows(boards_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the trait table rows, with each board's trait names and styles as parallel arrays."""
    return boards_df.select(
        "match_id",
        "placement",
        F.col("traits.name").alias("trait_names"),
        F.col("traits.style").alias("trait_styles"),
        *extra_columns,
    )


def augment_rows(boards_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the augment table rows."""
    return boards_df.select("match_id", "placement", "augments", *extra_columns)


def extract_rarities(boards_df: DataFrame) -> DataFrame:
    """Build the rarity table rows: the distinct pairs of champion and rarity code."""
    pairs = units(boards_df).select(
        F.col("character_id").alias("unit_name"), F.col("rarity").alias("unit_rarity")
    )
    return pairs.distinct()
