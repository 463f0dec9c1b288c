"""Ingest raw API responses into the lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.arrays import length, nested_length
from matchlake.functions.dates import is_on_dates, utc_date
from matchlake.functions.identifiers import FETCH_PREFIX, match_file_name
from matchlake.operators.days import collect_distinct_days
from matchlake.plans.collection.fetches import with_outcome
from matchlake.plans.lake.layout import repartition_for_write, get_lake_table
from matchlake.sources.answers import parse_responses
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, run_concurrently, staged


def get_quarantine_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of failed and unparseable responses for the lake in `base_dir`."""
    return Table(spark, f"{base_dir}/quarantine")


def to_match_files(responses: DataFrame, id_column: str = "requested_id") -> DataFrame:
    """Convert valid responses to match file rows, retaining `fetch_id`."""
    return responses.select(
        match_file_name(id_column, "ingest_date").alias("file_name"),
        F.col("fetched_at").alias("uploaded_at"),
        *(
            "match_id",
            "game_datetime",
            "game_length",
            "game_version",
            "queue_id",
            "participants",
            "fetch_id",
        ),
    )


def to_quarantine_rows(responses: DataFrame) -> DataFrame:
    """Return the responses with no parseable match, including the raw body and failure reason."""
    return responses.filter(F.col("failure").isNotNull()).select(
        "fetch_id",
        F.col("requested_id").alias("match_id"),
        *("fetched_at", "ingest_date", "http_status", "body"),
        F.col("failure").alias("reason"),
    )


def ingest_matches(
    fetches: DataFrame,
    version_lists: DataFrame,
    run_dates: Sequence[date],
    base_dir: str,
    id_column: str = "requested_id",
) -> Table:
    """Ingest ranked games on each run date's current patch, quarantine failed responses, and return the lake.

    Rows for these dates are replaced in both tables, so reruns and restarts are idempotent. Responses are
    deduplicated by file name, keeping the latest. Files are named after the requested match, or after the
    match they contain if `id_column` is "match_id". Migrated and streamed files are preserved.
    """
    spark = fetches.sparkSession
    lake = get_lake_table(spark, base_dir)
    quarantine = get_quarantine_table(spark, base_dir)
    is_failed = F.col("failure").isNotNull()
    is_accepted = F.col("outcome") == "kept"

    outcomes = with_outcome(
        parse_responses(fetches.filter(is_on_dates("fetched_at", run_dates))),
        version_lists,
    )
    in_run_dates = F.col("ingest_date").isin(*run_dates)
    previously_ingested = (
        in_run_dates
        & F.col("fetch_id").isNotNull()
        & ~F.col("file_name").startswith(FETCH_PREFIX)
    )
    with staged(
        outcomes.filter(is_failed | is_accepted).withColumn(
            "body", F.when(is_failed, F.col("body"))
        ),
        "answers",
    ) as responses:
        files = to_match_files(responses.filter(is_accepted), id_column)
        latest = files.groupBy("file_name").agg(
            F.max(F.struct("uploaded_at", "fetch_id")).alias("latest")
        )
        with staged(latest.select("latest.fetch_id"), "latest_fetches") as latest:
            run_concurrently(
                spark,
                lambda: lake.replace_where(
                    previously_ingested,
                    repartition_for_write(files.join(latest, "fetch_id", "semi")),
                ),
                lambda: quarantine.replace_where(
                    in_run_dates, to_quarantine_rows(responses).hint("rebalance")
                ),
            )
    return lake


def match_ingest_to_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest the responses for `run_dates` (all by default) and return a summary row for every file in the lake."""
    fetches = read_input(spark, data_dir, "match_fetches")
    version_lists = read_input(spark, data_dir, "version_lists")
    run_dates = (
        collect_distinct_days(fetches, utc_date("fetched_at"))
        if run_dates is None
        else run_dates
    )
    lake = ingest_matches(
        fetches, version_lists, run_dates, out_dir or new_job_dir(spark, "ingest")
    )
    summary_columns = (
        "file_name",
        "match_id",
        "patch",
        "ingest_date",
        "game_datetime",
        "game_length",
    )
    return lake.read_fields(*summary_columns, "participants.units.tier").select(
        *summary_columns,
        length("participants").alias("participant_count"),
        nested_length("participants.units").alias("unit_count"),
    )
