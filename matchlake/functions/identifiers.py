"""Expressions for parsing and formatting match ids, file names and asset ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake import game

SET_PREFIX = rf"\A{game.ID_PREFIX}[0-9]*_"
FETCH_PREFIX = "fetch="


def extract_region(match_id: Column | str = "match_id") -> Column:
    """Extract the region code from the start of a match id."""
    return F.substring_index(match_id, "_", 1)


def match_file_name(match_id: Column | str, day: Column | str) -> Column:
    """Build the file name a run uses to store a match: `<match id>-<yymmdd>.parquet`."""
    return F.concat(
        match_id, F.lit("-"), F.date_format(day, "yyMMdd"), F.lit(".parquet")
    )


def extract_date_code(file_name: Column | str = "file_name") -> Column:
    """Extract the `yymmdd` code from a completed match file's name, or return null for any other name."""
    return F.regexp_substr(file_name, F.lit(r"(?<=-)[0-9]{6}(?=\.parquet\z)"))


def add_fetch_prefix(file_name: Column | str, fetch_id: Column | str) -> Column:
    """Build `fetch=<id>/<file name>`, which stays unique even if a match is fetched twice in one day."""
    return F.format_string(f"{FETCH_PREFIX}%019d/%s", fetch_id, file_name)


def named_match_id(file_name: Column | str = "file_name") -> Column:
    """Parse the match id from a file name by stripping any fetch prefix and any suffix starting at the last '-'."""
    return F.regexp_replace(file_name, rf"\A{FETCH_PREFIX}[-0-9]{{19,}}/|-[^-]*\z", "")


def is_raw_id(name: Column | str) -> Column:
    """Check whether a display name is still an unresolved asset id."""
    return F.rlike(name, F.lit(SET_PREFIX))


def strip_asset_prefix(asset_id: Column) -> Column:
    """Strip the set prefix and the optional 'Item_' marker from an asset id."""
    return F.regexp_replace(asset_id, f"{SET_PREFIX}(Item_)?", "")


def split_words(text: Column) -> Column:
    """Put a space where joined words or numbers meet: 'WovenMk2bAnvil' is 'Woven Mk 2b Anvil'."""
    return F.regexp_replace(text, r"(?=[a-z][0-9A-Z]|[0-9][a-z])(.)(.)", "$1 $2")


def readable_id(asset_id: Column) -> Column:
    """Derive a fallback display name from an asset id when no catalog is available."""
    return split_words(strip_asset_prefix(asset_id))
