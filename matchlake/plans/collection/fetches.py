"""Reports on match fetch outcomes and the contents of raw API responses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from matchlake import game
from matchlake.functions.arrays import length
from matchlake.functions.versions import extract_patch
from matchlake.operators import flatten
from matchlake.operators.placement import percent
from matchlake.sources.answers import (
    HTTP_FORBIDDEN,
    HTTP_OK,
    RETRYABLE_STATUSES,
    parse_responses,
)
from matchlake.sources.inputs import read_input
from matchlake.sources.json_objects import (
    infer_json_type,
    mark_ambiguous_strings,
    with_json_object,
)
from matchlake.sources.schemas import STRING, nullable_struct
from matchlake.sources.tables import overwrite_table


def get_current_patches(version_lists: DataFrame) -> DataFrame:
    """Return (run_date, current_patch) using each run's first listed version, excluding runs without one."""
    patches = version_lists.select(
        "run_date", F.get("versions", 0).alias("current_patch")
    )
    return patches.filter(F.col("current_patch").isNotNull())


def with_outcome(responses: DataFrame, version_lists: DataFrame) -> DataFrame:
    """Add `outcome` to parsed responses: 'kept' for a ranked game on that day's patch, else the rejection reason."""
    patches = get_current_patches(version_lists).withColumnRenamed(
        "run_date", "ingest_date"
    )
    outcome = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(~F.col("queue_id").eqNullSafe(game.RANKED_QUEUE), "not_ranked")
        .when(F.col("patch").isNull(), "no_patch")
        .when(F.col("patch") == F.col("current_patch"), "kept")
        .otherwise("other_patch")
    )
    return responses.join(patches, "ingest_date", "left").withColumn("outcome", outcome)


def build_outcome_report(fetches: DataFrame, version_lists: DataFrame) -> DataFrame:
    """Return the fetch count, distinct match count and percentage of the run's fetches per run date and outcome."""
    outcomes = with_outcome(parse_responses(fetches, boards=False), version_lists)
    counts = outcomes.groupBy(F.col("ingest_date").alias("run_date"), "outcome").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("requested_id").alias("match_count"),
    )
    return counts.withColumn(
        "share_pct",
        percent("fetches", F.sum("fetches").over(Window.partitionBy("run_date"))),
    )


def build_retry_backlog(fetches: DataFrame) -> DataFrame:
    """Return requested matches that have no valid response, with a `next_action` based on the last HTTP status."""
    attempts = parse_responses(fetches, boards=False).groupBy(
        F.col("requested_id").alias("match_id")
    )
    requests = attempts.agg(
        F.count("*").alias("attempts"),
        F.min("fetched_at").alias("first_attempt_at"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias(
            "last_status"
        ),
        F.bool_or(F.col("failure").isNull()).alias("arrived"),
    )
    status = F.col("last_status")
    action = (
        F.when(status.isin(*RETRYABLE_STATUSES), "retry")
        .when(status == HTTP_FORBIDDEN, "skip")
        .otherwise("fail")
    )
    return (
        requests.filter(~F.col("arrived"))
        .drop("arrived")
        .withColumn("next_action", action)
    )


def detect_schema_drift(fetches: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of the `info` object per patch, flagging fields whose type varies.

    Each document also emits one row with a null field name, so the same pass counts the documents per patch.
    """
    bodies = fetches.filter(F.col("http_status") == HTTP_OK).select(
        mark_ambiguous_strings("body").alias("text")
    )
    documents = with_json_object(
        bodies, "text", nullable_struct(info=MapType(STRING, STRING)), "document"
    )
    documents = documents.filter(F.col("document.info").isNotNull()).select(
        F.map_keys("document.info").alias("keys"),
        F.map_values("document.info").alias("values"),
    )

    def get_last_value(key: Column) -> Column:
        return F.get(
            F.reverse("values"),
            F.array_position(F.reverse("keys"), key).cast("int") - 1,
        )

    def describe_field(key: Column) -> Column:
        return F.struct(
            key.alias("field_name"),
            infer_json_type(get_last_value(key)).alias("json_type"),
        )

    fields = F.array_append(
        F.transform(F.array_distinct("keys"), describe_field), F.lit(None)
    )
    patch_fields = documents.select(
        extract_patch(get_last_value(F.lit("game_version"))).alias("patch"),
        fields.alias("members"),
    )
    counts = patch_fields.select("patch", F.inline("members")).groupBy(
        "patch", "field_name", "json_type"
    )
    counts = counts.agg(F.count("*").alias("documents"))

    json_type = F.nullif("json_type", F.lit("null"))
    field_window = Window.partitionBy("field_name")
    has_drift = F.coalesce(
        F.min(json_type).over(field_window) != F.max(json_type).over(field_window),
        F.lit(False),
    )
    share = percent("documents", F.max("documents").over(Window.partitionBy("patch")))
    return (
        counts.withColumn("share_pct", share)
        .filter(F.col("field_name").isNotNull())
        .withColumn("drifts", has_drift)
    )


def parse_valid_documents(fetches: DataFrame) -> DataFrame:
    """Return the parsed responses that contain a match, regardless of queue or patch."""
    return parse_responses(fetches.filter(F.col("http_status") == HTTP_OK)).filter(
        F.col("failure").isNull()
    )


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every run's fetches by outcome: kept, or the rejection reason."""
    return build_outcome_report(
        read_input(spark, data_dir, "match_fetches"),
        read_input(spark, data_dir, "version_lists"),
    )


def fetch_retry_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the matches with no successful fetch, and write the retryable ones to a work list."""
    backlog = overwrite_table(
        build_retry_backlog(read_input(spark, data_dir, "match_fetches")),
        "fetch_backlog",
        out_dir,
    )
    overwrite_table(
        backlog.filter(F.col("next_action") == "retry").select("match_id"),
        "retry_work_list",
        out_dir,
    )
    return backlog


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields present in each patch and flag those with type drift."""
    return detect_schema_drift(read_input(spark, data_dir, "match_fetches"))


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into one typed row of the document's match-level fields."""
    return parse_valid_documents(read_input(spark, data_dir, "match_fetches")).select(
        *(
            "fetch_id",
            "match_id",
            "game_datetime",
            "game_length",
            "game_version",
            "queue_id",
        ),
        length("participants").alias("participant_count"),
    )


def raw_json_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw responses into one row per unit, across all queues and patches."""
    match_columns = ("fetch_id", "match_id", "queue_id", "patch")
    matches = parse_valid_documents(
        read_input(spark, data_dir, "match_fetches")
    ).select(*match_columns, "participants")
    return flatten.units(
        flatten.boards(matches), *match_columns, "slot", "placement"
    ).select(
        *(
            "fetch_id",
            "slot",
            "unit_position",
            "match_id",
            "queue_id",
            "patch",
            "placement",
        ),
        *("character_id", "rarity", "tier", "item_names"),
    )
