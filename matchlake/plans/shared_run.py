"""End-to-end run against one warehouse: a backfill, daily loads, a batch of corrections and then streaming."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import start_of_day
from matchlake.plans.marts.build import build_models
from matchlake.plans.warehouse.backfill import backfill
from matchlake.plans.warehouse.load import load_files
from matchlake.plans.warehouse.store import STORED_FIELDS, Warehouse
from matchlake.sources.inputs import get_match_file_schema, read_input
from matchlake.sources.streams import stream_input
from matchlake.sources.workspace import new_job_dir
from matchlake.streaming.loading import load_warehouse


def shared_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    daily_from: date = date(2024, 4, 1),
    stream_from: date = date(2024, 4, 18),
) -> DataFrame:
    """Run each loader against one warehouse, build its marts, and return the union of its three fact tables.

    Files are backfilled up to `daily_from` and loaded daily from then on. Late-arriving files are merged as one
    batch up to `stream_from` and streamed after that. Each step is idempotent, so an interrupted run can be retried.
    """
    warehouse_dir = out_dir or new_job_dir(spark, "shared_warehouse")
    schema = get_match_file_schema(*STORED_FIELDS)
    warehouse = Warehouse(spark, warehouse_dir)
    uploaded_at = F.col("uploaded_at")
    files, late_files = (
        read_input(spark, data_dir, table, schema)
        for table in ("match_files", "match_files_later")
    )

    backfill(files, warehouse, date.min, daily_from - timedelta(days=1))
    load_files(files.filter(uploaded_at >= start_of_day(daily_from)), warehouse)
    warehouse.merge_files(late_files.filter(uploaded_at < start_of_day(stream_from)))
    file_stream = stream_input(
        spark, data_dir, "match_files_later", warehouse_dir, schema
    )
    load_warehouse(
        file_stream.filter(uploaded_at >= start_of_day(stream_from)), warehouse_dir
    )

    build_models(spark, warehouse_dir, f"{warehouse_dir}/marts")
    return (
        warehouse.stacked()
        .filter(F.col("target") != warehouse.names.rarity)
        .drop("unit_rarity")
    )
