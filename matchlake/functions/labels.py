"""Expressions that map game codes and ids to player-facing labels and values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake import game


def recode(value: Column, mapping: Mapping, default: Column | str | int) -> Column:
    """Look up a value in a small static mapping; nulls and unmapped values get the default."""
    case_expr = F
    for code, mapped_value in mapping.items():
        case_expr = case_expr.when(value == code, mapped_value)
    return case_expr.otherwise(default)


def champion_name(unit_name: str = "unit_name") -> Column:
    """Return a champion's player-facing name."""
    return recode(F.col(unit_name), game.CHAMPION_RENAMES, F.col(unit_name))


def champion_cost(rarity: Column) -> Column:
    """Map a rarity code to its shop cost in gold."""
    return recode(rarity, game.COST_BY_RARITY, rarity)


def board_value(units: Column | str) -> Column:
    """Sum the gold cost of an array of units. Units with an unknown rarity or tier contribute 0."""

    def add_unit_cost(acc: Column, unit: Column) -> Column:
        unit_cost = champion_cost(unit["rarity"]).cast("bigint") * recode(
            unit["tier"], game.COPIES_BY_TIER, 0
        )
        return acc + F.coalesce(unit_cost, F.lit(0))

    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(units, zero, add_unit_cost), zero)


def style_label(style: Column) -> Column:
    """Map a trait style code to its label."""
    return recode(style, game.STYLE_LABELS, game.UNKNOWN_STYLE)


def trait_with_style(trait: Column, style: Column) -> Column:
    """Append the style code to the trait, or return the trait unchanged if the style is unknown."""
    return F.when(
        style.isin(*game.STYLE_LABELS), F.concat(trait, style.cast("string"))
    ).otherwise(trait)


def is_equipment(item: Column) -> Column:
    """Check that an item is neither null nor a pseudo-item."""
    return item.isNotNull() & ~item.isin(*game.PSEUDO_ITEMS)


def item_type(item_id: Column, name: Column) -> Column:
    """Classify an item: support items by name, all others by id prefix."""
    type_by_prefix = recode(
        F.substring_index(item_id, "_", 2), game.ITEM_TYPE_BY_PREFIX, "Other"
    )
    return F.when(name.isin(*game.SUPPORT_ITEMS), "Support Item").otherwise(
        type_by_prefix
    )
