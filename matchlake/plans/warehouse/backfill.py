"""Resumable, batched backfill of the warehouse, deduplicated by match."""

from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import start_of_day, is_on_dates, utc_date
from matchlake.operators.days import collect_distinct_days
from matchlake.operators.dedup import FILE_ORDER, chosen_files
from matchlake.plans.lake.layout import read_lake
from matchlake.plans.warehouse.store import STORED_FIELDS, Warehouse, build_rarity_rows
from matchlake.sources import schemas
from matchlake.sources.workspace import new_job_dir, run_concurrently, staged

DATES_PER_BATCH = 31
COUNT_COLUMNS = (
    "files_seen",
    "matches_loaded",
    "unit_rows",
    "trait_rows",
    "augment_rows",
)
LOAD_LOG_SCHEMA = schemas.nullable_struct(
    ingest_date=schemas.DATE, **dict.fromkeys(COUNT_COLUMNS, schemas.LONG)
)


def backfill(
    files_df: DataFrame,
    warehouse: Warehouse,
    first: date,
    last: date,
    dates_per_step: int = DATES_PER_BATCH,
) -> None:
    """Load the upload dates from `first` to `last`, inclusive, that are not yet in the load log.

    Each match is loaded from its earliest file. Deduplication also considers files uploaded before `first`, so the
    result doesn't depend on how the date range is split. Matches already loaded from a different file are left
    unchanged. A date is logged only after it has been written to all three fact tables.
    """
    warehouse.create()
    warehouse.load_log.create(LOAD_LOG_SCHEMA)
    if "ingest_date" not in files_df.columns:
        files_df = files_df.withColumn("ingest_date", utc_date("uploaded_at"))
    logged_dates = set(collect_distinct_days(warehouse.load_log.read(), "ingest_date"))
    pending_dates = [
        day
        for day in collect_distinct_days(files_df, "ingest_date")
        if first <= day <= last and day not in logged_dates
    ]
    if not pending_dates:
        return
    history_df = files_df.filter(
        F.col("uploaded_at") < start_of_day(pending_dates[-1] + timedelta(days=1))
    )
    earliest_df = history_df.groupBy("match_id").agg(
        F.min(F.struct(*FILE_ORDER)).alias("file")
    )
    loaded_df = warehouse.ledger.read().select(
        F.col("match_id").alias("loaded_id"), F.struct(*FILE_ORDER).alias("loaded")
    )
    loaded_from_other_file = (F.col("match_id") == F.col("loaded_id")) & (
        F.col("file") != F.col("loaded")
    )
    earliest_df = earliest_df.join(loaded_df, loaded_from_other_file, "anti").select(
        "match_id", "file.*"
    )
    with staged(earliest_df, "earliest_files") as earliest_df:
        for dates in batched(pending_dates, dates_per_step):
            in_batch = is_on_dates("uploaded_at", dates)
            batch_df = files_df.filter(in_batch & F.col("ingest_date").isin(*dates))
            _load_batch(batch_df, earliest_df.filter(in_batch), warehouse, dates)


def _load_batch(
    batch_df: DataFrame,
    earliest_df: DataFrame,
    warehouse: Warehouse,
    dates: tuple[date, ...],
) -> None:
    with chosen_files(batch_df, earliest_df) as selected_df:
        add_rarities = partial(warehouse.add_rarities, build_rarity_rows(selected_df))
        run_concurrently(
            warehouse.spark, partial(warehouse.append_files, selected_df), add_rarities
        )

    loaded_df = earliest_df.select(utc_date("uploaded_at").alias("ingest_date"))
    fact_dfs = (
        table.read().filter(F.col("ingest_date").isin(*dates))
        for table in warehouse.facts
    )
    count_sources = zip(COUNT_COLUMNS, (batch_df, loaded_df, *fact_dfs))
    tagged_df = reduce(
        DataFrame.union,
        (
            df.select("ingest_date", F.lit(name).alias("tag"))
            for name, df in count_sources
        ),
    )
    log_df = tagged_df.groupBy("ingest_date").agg(
        *(F.count_if(F.col("tag") == name).alias(name) for name in COUNT_COLUMNS)
    )
    warehouse.load_log.append(log_df)


def backfill_with_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Backfill a range of upload dates (all by default) and return the load log."""
    warehouse = Warehouse(spark, out_dir or new_job_dir(spark, "backfill"))
    backfill(read_lake(spark, data_dir, *STORED_FIELDS), warehouse, first, last)
    return warehouse.load_log.read()
