"""Data quality profiling for the warehouse: game rule violations and spelling variants of names."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import has_duplicates, length
from matchlake.functions.identifiers import is_raw_id
from matchlake.operators.placement import percent
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import overwrite_table

# The warehouse (table, column) that holds each kind of name.
NAME_COLUMNS = {
    "champion": ("units_played_all", "unit_name"),
    "item": ("units_played_all", "unit_items"),
    "trait": ("traits_played_all", "trait_names"),
    "augment": ("augments_played_all", "augments"),
}


def get_quality_rules() -> dict[str, dict[str, Column]]:
    """Return each table's quality rules by name, as predicates that are true for invalid rows."""

    def is_invalid(value: Column, allowed_values) -> Column:
        return value.isNull() | ~value.isin(*allowed_values)

    def has_null(array_col: str) -> Column:
        return F.exists(array_col, F.isnull)

    common_rules = {
        "bad_placement": is_invalid(F.col("placement"), range(1, game.LOBBY_SIZE + 1))
    }
    unit_rules = {
        "missing_name": F.col("unit_name").isNull(),
        "raw_id": is_raw_id("unit_name"),
        "bad_tier": is_invalid(F.col("unit_tier"), game.COPIES_BY_TIER),
        "too_many_items": length("unit_items") > game.ITEM_SLOTS,
    }
    trait_rules = {
        "missing_name": has_null("trait_names"),
        "bad_style": F.exists(
            "trait_styles", lambda style: is_invalid(style, game.STYLE_LABELS)
        ),
        "unequal_lists": length("trait_names") != length("trait_styles"),
    }
    augment_rules = {
        "missing_name": has_null("augments"),
        "repeated_augment": has_duplicates("augments"),
        "too_many_augments": length("augments") > game.AUGMENT_PICKS,
    }
    rules_by_table = {
        "units_played_all": unit_rules,
        "traits_played_all": trait_rules,
        "augments_played_all": augment_rules,
    }
    return {table: common_rules | rules for table, rules in rules_by_table.items()}


def count_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return one row per rule with its violation count, percentage and an example match, in a single pass."""
    results = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(is_violation).alias("broken_rows"),
            percent(F.count_if(is_violation), F.count("*")).alias("broken_pct"),
            F.min(F.when(is_violation, F.col("match_id"))).alias("example_match"),
        )
        for name, is_violation in rules.items()
    )
    return df.select(F.array(*results).alias("results")).select(F.inline("results"))


def count_name_uses(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `name` in a string or string array column, with its occurrence count as `uses`."""
    name_col = (
        F.col(column) if dict(df.dtypes)[column] == "string" else F.explode(column)
    )
    return (
        df.select(name_col.alias("name"))
        .dropna()
        .groupBy("name")
        .agg(F.count("*").alias("uses"))
    )


def find_spelling_variants(name_counts_df: DataFrame) -> DataFrame:
    """Return names that differ from a more common one of the same `kind` only in case, padding or Unicode form."""
    name_window = Window.partitionBy(
        "kind", F.collate(F.trim("name"), "UNICODE_CI")
    ).orderBy(F.desc("uses"), "name")
    canonical_cols = {
        f"usual_{column}": F.first(column).over(name_window)
        for column in ("name", "uses")
    }
    return name_counts_df.withColumns(canonical_cols).filter(
        F.col("name") != F.col("usual_name")
    )


def warehouse_rule_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the warehouse's violation counts per game rule, which indicate how reliable the marts are."""
    violation_dfs = (
        count_rule_violations(read_input(spark, data_dir, table), rules).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, rules in get_quality_rules().items()
    )
    return overwrite_table(
        reduce(DataFrame.union, violation_dfs), "rule_report", out_dir
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants that split a champion, item, trait or augment across multiple mart rows."""
    name_count_dfs = (
        count_name_uses(read_input(spark, data_dir, table), column).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, (table, column) in NAME_COLUMNS.items()
    )
    return find_spelling_variants(reduce(DataFrame.union, name_count_dfs))
