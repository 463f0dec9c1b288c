"""Streaming loads into the lake and warehouse, as an alternative to the nightly batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.functions.arrays import length
from matchlake.functions.identifiers import add_fetch_prefix
from matchlake.plans.lake.ingest import (
    to_match_files,
    to_quarantine_rows,
    get_quarantine_table,
)
from matchlake.plans.lake.layout import (
    LAKE_SCHEMA,
    PARTITION_COLUMNS,
    repartition_for_write,
    get_lake_table,
)
from matchlake.plans.warehouse.store import STORED_FIELDS, Warehouse
from matchlake.sources.answers import parse_responses
from matchlake.sources.inputs import get_match_file_schema
from matchlake.sources.streams import run_available_now, stream_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, run_concurrently, staged


def ingest_responses(fetches_df: DataFrame, job_dir: str) -> tuple[Table, Table]:
    """Append ranked matches from any patch to the lake, quarantine malformed responses, and return both tables.

    Responses are not deduplicated, so each file name includes the fetch ID as well as the match ID.
    """
    spark = fetches_df.sparkSession
    lake = get_lake_table(spark, job_dir)
    quarantine = get_quarantine_table(spark, job_dir)
    is_malformed = F.col("failure").isNotNull()
    filtered_df = parse_responses(fetches_df).filter(
        is_malformed | (F.col("queue_id") == game.RANKED_QUEUE)
    )
    lake.create(LAKE_SCHEMA)
    quarantine.create(to_quarantine_rows(filtered_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "answers") as responses_df:
            files_df = to_match_files(responses_df.filter(~is_malformed)).withColumn(
                "file_name", add_fetch_prefix("file_name", "fetch_id")
            )
            run_concurrently(
                spark,
                lambda: lake.append_batch(repartition_for_write(files_df), batch_id),
                lambda: quarantine.append_batch(
                    to_quarantine_rows(responses_df), batch_id
                ),
            )

    run_available_now(
        filtered_df.withColumn("body", F.when(is_malformed, F.col("body"))),
        job_dir,
        "ingest",
        write_batch,
    )
    return lake, quarantine


def load_warehouse(files_df: DataFrame, job_dir: str) -> Warehouse:
    """Upsert each micro-batch of match files into the warehouse, keeping the latest version of each match."""
    warehouse = Warehouse(files_df.sparkSession, job_dir)
    warehouse.create()
    run_available_now(
        files_df,
        job_dir,
        "warehouse",
        lambda batch_df, _: warehouse.merge_files(batch_df),
    )
    return warehouse


def stream_match_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest API responses and return each stored response with its destination."""
    job_dir = out_dir or new_job_dir(spark, "stream_ingest")
    lake, quarantine = ingest_responses(
        stream_input(spark, data_dir, "match_fetches", job_dir), job_dir
    )
    ingested_df = lake.read_fields(
        "fetch_id", "match_id", *PARTITION_COLUMNS, "participants.placement"
    ).select(
        *(
            "fetch_id",
            F.lit("lake").alias("destination"),
            "match_id",
            "ingest_date",
            "patch",
        ),
        length("participants").alias("participant_count"),
    )
    quarantined_df = quarantine.read().select(
        "fetch_id", F.lit("quarantine").alias("destination"), "match_id", "ingest_date"
    )
    return ingested_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load match files into the warehouse and return the units table."""
    job_dir = out_dir or new_job_dir(spark, "stream_warehouse")
    files_df = stream_input(
        spark, data_dir, "match_files", job_dir, get_match_file_schema(*STORED_FIELDS)
    )
    units_df = load_warehouse(files_df, job_dir).units.read()
    return units_df.select(
        "match_id",
        "slot",
        "unit_position",
        "placement",
        "unit_name",
        "unit_tier",
        "unit_items",
    )
