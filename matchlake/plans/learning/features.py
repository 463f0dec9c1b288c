"""Board feature expressions and the train/test split shared by the models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values, flatten_null_safe
from matchlake.functions.dates import start_of_day

# Default split date: games on or after it are held out for testing.
TEST_START_DATE = date(2024, 4, 5)

# Participant fields required by `asset_ids`.
ASSET_FIELDS = (
    "augments",
    "traits.name",
    "traits.style",
    "units.character_id",
    "units.item_names",
)


def is_test(test_from: date) -> Column:
    """Return whether a match is in the test set. Matches with a null timestamp go to the training set."""
    return F.coalesce(
        F.col("game_datetime") >= start_of_day(test_from), F.lit(False)
    ).alias("is_test")


def active_traits() -> Column:
    """Return a board's active traits, those with `style` of at least 1."""
    return F.filter("traits", lambda trait: trait["style"] >= 1)


def asset_ids() -> dict[str, Column]:
    """Return a board's champion, item, augment and active trait ID arrays by kind, keeping nulls and duplicates."""
    return {
        "champ": F.col("units.character_id"),
        "item": flatten_null_safe("units.item_names"),
        "augment": F.col("augments"),
        "trait": active_traits()["name"],
    }


def asset_tokens() -> Column:
    """Return a board's distinct assets as '<kind>:<id>' tokens."""

    def build_tokens(kind: str, ids: Column) -> Column:
        return F.transform(
            distinct_values(ids), lambda asset_id: F.concat(F.lit(f"{kind}:"), asset_id)
        )

    return F.concat(*(build_tokens(kind, ids) for kind, ids in asset_ids().items()))
