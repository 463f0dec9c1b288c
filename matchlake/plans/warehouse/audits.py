"""Detect and repair warehouse inconsistencies caused by interrupted and retried appends."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.dates import utc_date
from matchlake.functions.labels import champion_name
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.repeats import repeat_rows
from matchlake.operators.skew import skew_join
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.tables import overwrite_table
from matchlake.sources.workspace import stage

UNIT_COLUMNS = ("match_id", "placement", "unit_name", "unit_tier", "unit_items")
ROW_COUNT_COLUMNS = ("unit_rows", "trait_rows", "augment_rows")


def _may_have_duplicate_loads(unit_rows: Column) -> Column:
    """Build an aggregate that flags a possibly reloaded board; false guarantees at least one unit row is unique.

    A reloaded board has at least twice as many rows as distinct champions. A 64-bit hash bitmap estimates the
    distinct count and can only undercount, so most valid boards are ruled out without comparing or shuffling rows.
    """
    champion_bit = F.call_function(
        "shiftleft", unit_rows.cast("bigint"), F.hash("unit_name")
    )
    return F.sum(unit_rows) >= 2 * F.bit_count(F.bit_or(champion_bit))


def _count_unit_copies(units: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    return (
        units.join(candidate_ids, "match_id", "semi")
        .groupBy(*UNIT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def _infer_load_counts(unit_copies: DataFrame) -> DataFrame:
    """Infer how many times each match was loaded from the minimum copy count of its rows."""
    return unit_copies.groupBy("match_id").agg(F.min("copies").alias("loads"))


def find_inconsistent_matches(
    units: DataFrame, traits: DataFrame, augments: DataFrame
) -> DataFrame:
    """Return matches that are inconsistent across the three tables, each with the first `problem` that applies.

    The tables are unioned and aggregated per board and then per match, which avoids joining them. Full unit
    rows are compared only for the few matches whose classification depends on it.
    """
    tagged_dfs = (
        table.withColumn(count_col, F.lit(1))
        for table, count_col in zip((units, traits, augments), ROW_COUNT_COLUMNS)
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    count_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ROW_COUNT_COLUMNS]
    may_be_reloaded = _may_have_duplicate_loads(F.col("unit_rows")).alias("suspect")
    boards = unioned.groupBy("match_id", "placement").agg(*count_exprs, may_be_reloaded)

    min_rows = F.least("trait_rows", "augment_rows")
    max_rows = F.greatest("trait_rows", "augment_rows")
    has_unmatched_board = F.bool_or(
        F.col("placement").isNotNull() & (min_rows == 0)
    ).alias("stray")
    matches = boards.groupBy("match_id").agg(
        *count_exprs, has_unmatched_board, F.bool_and("suspect").alias("suspect")
    )

    def classify_problem(is_reloaded: Column) -> Column:
        return (
            F.when(F.least(*ROW_COUNT_COLUMNS) == 0, "missing")
            .when((max_rows > game.LOBBY_SIZE) | is_reloaded, "repeated")
            .when(min_rows < game.LOBBY_SIZE, "incomplete")
            .when(F.col("stray"), "mismatched")
        )

    worst_case = classify_problem(F.col("suspect"))
    best_case = classify_problem(F.lit(False))
    flagged = stage(matches.filter(worst_case.isNotNull()), "flagged_matches")
    ambiguous_ids = stage(
        flagged.filter(~worst_case.eqNullSafe(best_case)).select("match_id"),
        "undecided_matches",
    )
    with_load_counts = flagged.join(
        _infer_load_counts(_count_unit_copies(units, ambiguous_ids)), "match_id", "left"
    )
    problems = with_load_counts.select(
        "match_id",
        classify_problem(F.col("loads") > 1).alias("problem"),
        *ROW_COUNT_COLUMNS
    )
    return problems.filter(F.col("problem").isNotNull())


def find_unloaded_matches(files: DataFrame, units: DataFrame) -> DataFrame:
    """Return lake matches with all ('absent') or some ('partial') of their boards missing from the unit table.

    Both sides are deduplicated by match and placement before the join. Boards without units are excluded
    because they can't appear in the unit table.
    """
    board_key = ["match_id", "placement"]
    lake_boards = extract_placed_boards(
        files, utc_date("uploaded_at").alias("ingest_date")
    ).filter(F.size("units") > 0)
    loaded_boards = (
        units.select(*board_key).distinct().withColumn("loaded", F.lit(True))
    )
    joined = (
        lake_boards.select("ingest_date", *board_key)
        .distinct()
        .join(loaded_boards, board_key, "left")
    )
    matches = joined.groupBy("match_id", "ingest_date").agg(
        F.count("*").alias("lake_boards"), F.count("loaded").alias("loaded_boards")
    )
    state = F.when(F.col("loaded_boards") == 0, "absent").otherwise("partial")
    return matches.filter(F.col("loaded_boards") < F.col("lake_boards")).withColumn(
        "state", state
    )


def deduplicate_loads(units: DataFrame) -> DataFrame:
    """Remove duplicate loads from the unit table and add each match's original load count as `loads`.

    A board can legitimately have identical units, so `distinct` would lose data; instead each row's count is
    divided by its match's load count. Matches that can't have been reloaded pass through unchanged.
    """
    boards = units.groupBy("match_id", "placement").agg(
        _may_have_duplicate_loads(F.lit(1)).alias("suspect")
    )
    matches = boards.groupBy("match_id").agg(F.bool_and("suspect").alias("suspect"))
    candidate_ids = stage(
        matches.filter("suspect").select("match_id"), "suspect_matches"
    )
    unit_copies = stage(_count_unit_copies(units, candidate_ids), "suspect_units")
    with_load_counts = skew_join(
        unit_copies, _infer_load_counts(unit_copies), "match_id"
    )
    deduplicated = repeat_rows(
        with_load_counts, F.ceil(F.col("copies") / F.col("loads"))
    ).drop("copies")
    return (
        units.join(candidate_ids, "match_id", "anti")
        .withColumn("loads", F.lit(1).cast("bigint"))
        .unionByName(deduplicated)
    )


def find_champions_without_cost(units: DataFrame, rarity: DataFrame) -> DataFrame:
    """Return champions missing from the rarity table, with their row, board and match counts."""
    plays = units.select(champion_name().alias("champion"), "match_id", "placement")
    unmatched = plays.join(
        rarity.select(champion_name().alias("champion")), "champion", "anti"
    )
    boards = unmatched.groupBy("champion", "match_id", "placement").count()
    return boards.groupBy("champion").agg(
        F.sum("count").alias("unit_rows"),
        F.count("*").alias("boards"),
        F.count_distinct("match_id").alias("match_count"),
    )


def warehouse_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that are missing from a table, repeated, incomplete or mismatched."""
    tables = ("units_played_all", "traits_played_all", "augments_played_all")
    return find_inconsistent_matches(
        *(read_input(spark, data_dir, table) for table in tables)
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the work list of lake matches that are fully or partially missing from the warehouse."""
    files = read_match_files(spark, data_dir, "placement", "units.tier")
    return overwrite_table(
        find_unloaded_matches(files, read_input(spark, data_dir, "units_played_all")),
        "load_work_list",
        out_dir,
    )


def warehouse_duplicate_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the unit table with duplicate loads removed and legitimately identical units preserved."""
    return overwrite_table(
        deduplicate_loads(read_input(spark, data_dir, "units_played_all")),
        "repaired_units",
        out_dir,
    )


def uncosted_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champions that are dropped from the champion mart because they have no rarity row."""
    units = read_input(spark, data_dir, "units_played_all")
    rarity = read_input(spark, data_dir, "unit_rarity")
    return find_champions_without_cost(units, rarity)
