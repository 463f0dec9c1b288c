"""Data quality checks for duplicates, misnamed files and invalid documents in the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import has_duplicates, length, nested_length
from matchlake.functions.identifiers import named_match_id
from matchlake.functions.versions import extract_patch
from matchlake.operators.dedup import FILE_ORDER
from matchlake.operators.skew import skew_join
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.tables import get_output_table, overwrite_table
from matchlake.sources.workspace import stage


def distinct_matches(files: DataFrame) -> DataFrame:
    """Deduplicate to the latest full record per match, adding its `copies` count and `first_uploaded_at`.

    Files are selected using three narrow columns and retrieved with a hash join, so no task buffers or sorts
    full documents, except when the latest file itself has duplicate rows.
    """
    rows_per_file = files.groupBy("match_id", *FILE_ORDER).count()
    matches = rows_per_file.groupBy("match_id").agg(
        F.max(F.struct(*FILE_ORDER, "count")).alias("latest"),
        F.sum("count").alias("copies"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    )
    file_key = F.struct("match_id", *FILE_ORDER)
    audit_columns = ("copies", "first_uploaded_at")
    latest = matches.select("*", "latest.*").select(
        file_key.alias("_file"), (F.col("count") > 1).alias("_twice"), *audit_columns
    )
    latest = stage(latest, "latest_files")

    def join_documents(keys: DataFrame) -> DataFrame:
        return files.join(keys.hint("shuffle_hash"), file_key == F.col("_file")).select(
            *files.columns, *audit_columns
        )

    unique_files = join_documents(latest.filter(~F.col("_twice")))
    duplicate_keys = latest.filter("_twice")
    return (
        unique_files
        if duplicate_keys.isEmpty()
        else unique_files.union(
            join_documents(duplicate_keys).dropDuplicates(["match_id"])
        )
    )


def find_conflicting_duplicates(files: DataFrame) -> DataFrame:
    """Return matches whose files differ in content, with the latest file and the file with the most units.

    Only files of duplicated matches are hashed, and the hashes are shuffled instead of the documents.
    """
    duplicates = stage(
        files.groupBy("match_id").count().filter(F.col("count") > 1), "repeated_matches"
    )
    content = F.struct(
        F.unix_micros("game_datetime"),
        "game_length",
        "game_version",
        "queue_id",
        "participants",
    )
    hashed_files = files.join(duplicates, "match_id", "semi").withColumns(
        {
            "digest": F.sha2(F.to_json(content), 256),
            "units": nested_length("participants.units"),
        }
    )
    matches = hashed_files.groupBy("match_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("digest").alias("contents"),
        F.max(F.struct(*FILE_ORDER, "units")).alias("latest"),
        F.max(F.struct("units", *FILE_ORDER)).alias("fullest"),
    )
    return matches.filter(F.col("contents") > 1).select(
        *("match_id", "copies", "contents"),
        *(
            F.col("latest.file_name").alias("latest_file"),
            F.col("latest.units").alias("latest_units"),
        ),
        *(
            F.col("fullest.file_name").alias("fullest_file"),
            F.col("fullest.units").alias("fullest_units"),
        ),
    )


def find_misnamed_files(files: DataFrame) -> DataFrame:
    """Return files whose `match_id` differs from the id in their name, flagging those whose named match is missing."""
    misnamed = files.select(
        "file_name", named_match_id().alias("named_match_id"), "match_id"
    )
    misnamed = misnamed.filter(F.col("named_match_id") != F.col("match_id"))
    files_per_match = files.groupBy("match_id").count()
    joined = skew_join(
        misnamed, files_per_match.toDF("match_id", "copies"), "match_id", "left"
    )
    joined = skew_join(
        joined,
        files_per_match.toDF("named_match_id", "named_copies"),
        "named_match_id",
        "left",
    )
    return joined.select(
        *misnamed.columns,
        (F.col("copies") - 1).alias("other_copies"),
        F.col("named_copies").isNull().alias("needs_refetch"),
    )


def broken_rules() -> Column:
    """Return an array column naming the ranked-match validation rules that a file violates."""

    def is_null_or_out_of_range(value: Column, low: int, high: int) -> Column:
        return value.isNull() | ~value.between(low, high)

    def is_invalid_unit(unit: Column) -> Column:
        tier_bounds = min(game.COPIES_BY_TIER), max(game.COPIES_BY_TIER)
        return (
            unit["character_id"].isNull()
            | unit["rarity"].isNull()
            | is_null_or_out_of_range(unit["tier"], *tier_bounds)
        )

    game_length = F.col("game_length")
    rules = {
        "not_ranked": ~F.col("queue_id").eqNullSafe(game.RANKED_QUEUE),
        "no_patch": extract_patch().isNull(),
        "bad_length": game_length.isNull() | F.isnan(game_length) | (game_length <= 0),
        "lobby_size": length("participants") != game.LOBBY_SIZE,
        "bad_placement": F.exists(
            "participants.placement",
            lambda placement: is_null_or_out_of_range(placement, 1, game.LOBBY_SIZE),
        ),
        "tied_placement": has_duplicates("participants.placement"),
        "repeated_player": has_duplicates("participants.puuid"),
        "empty_board": F.exists("participants.units", lambda units: length(units) == 0),
        "bad_unit": F.exists(
            "participants.units", lambda units: F.exists(units, is_invalid_unit)
        ),
    }
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


def with_validation_result(files: DataFrame) -> DataFrame:
    """Add each file's `broken_rules` and its `verdict`, 'valid' or 'quarantined'."""
    validated = files.withColumn("broken_rules", broken_rules())
    return validated.withColumn(
        "verdict", F.when(F.size("broken_rules") == 0, "valid").otherwise("quarantined")
    )


def dedup_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one full document per match and the dropped file names, and return a summary of the retained files."""
    files = read_input(spark, data_dir, "match_files")
    matches = get_output_table(spark, "distinct_matches", out_dir)
    matches.overwrite(distinct_matches(files))
    key_columns = ("match_id", "file_name", "uploaded_at")
    audit_columns = ("copies", "first_uploaded_at")
    deduplicated = matches.read_fields(
        *key_columns, *audit_columns, "participants.placement"
    )
    overwrite_table(
        files.join(deduplicated, "file_name", "anti").select("file_name", "match_id"),
        "dropped_files",
        out_dir,
    )
    return deduplicated.select(
        *key_columns, length("participants").alias("participant_count"), *audit_columns
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches with conflicting duplicates, to show where keeping the latest file loses units."""
    return find_conflicting_duplicates(read_input(spark, data_dir, "match_files"))


def misfiled_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the misnamed files report, and write the missing matches to a refetch work list."""
    report = overwrite_table(
        find_misnamed_files(read_match_files(spark, data_dir)),
        "misfiled_files",
        out_dir,
    )
    missing = (
        report.filter("needs_refetch")
        .select(F.col("named_match_id").alias("match_id"))
        .distinct()
    )
    overwrite_table(missing, "refetch_work_list", out_dir)
    return report


def match_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every file in full as valid or quarantined, and return one row per file and violated rule.

    The two outputs are partitions of a single write, so each file lands in exactly one of them.
    """
    output_table = get_output_table(spark, "checked_files", out_dir, ["verdict"])
    output_table.overwrite(
        with_validation_result(read_input(spark, data_dir, "match_files"))
    )
    quarantined = output_table.read().filter(F.col("verdict") == "quarantined")
    return quarantined.select(
        "file_name", F.explode("broken_rules").alias("rule_name"), "match_id"
    )
