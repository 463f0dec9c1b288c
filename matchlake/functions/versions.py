"""Expressions for parsing and comparing game versions and patches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_patch(game_version: Column | str = "game_version") -> Column:
    """The patch a client version belongs to: 'Version 14.9.583.1' is '14.9.1'. Null without digits."""
    return F.concat(
        F.regexp_substr(game_version, F.lit(r"[0-9]+\.[0-9]+")), F.lit(".1")
    )


def is_release(version: Column | str) -> Column:
    """Check whether a version consists of exactly three dot-separated numbers."""
    return F.rlike(version, F.lit(r"\A[0-9]+\.[0-9]+\.[0-9]+\z"))


def parse_version(version: Column | str) -> Column:
    """Parse a version into an array of components that sort numerically, with no limit on their length."""

    def to_numeric_sort_key(digits: Column) -> Column:
        significant_digits = F.ltrim(digits, F.lit("0"))
        return F.struct(
            F.length(significant_digits).alias("width"),
            significant_digits.alias("digits"),
        )

    return F.transform(F.split(version, r"\."), to_numeric_sort_key)


def version_sort_key(version: str) -> Column:
    """Build a sort key that orders versions numerically, then as text, so '14.10.1' follows '14.9.1'."""
    return F.struct(
        parse_version(version).alias("numbers"), F.col(version).alias("version")
    )


def max_version(version: str) -> Column:
    """Aggregate to the highest version in numeric order, or null if there is none."""
    return F.max(version_sort_key(version))["version"]
