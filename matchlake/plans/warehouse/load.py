"""Daily batch load that flattens nested match files into the four warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.identifiers import extract_date_code
from matchlake.operators import flatten
from matchlake.plans.lake.layout import read_lake
from matchlake.plans.warehouse.store import (
    STORED_FIELDS,
    TableNames,
    Warehouse,
    build_rarity_rows,
)
from matchlake.sources.workspace import new_job_dir, run_concurrently


def load_files(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Load the match files whose names contain a `yymmdd` date code, treating each as a full lobby.

    The load is idempotent: a file's rows replace any from an earlier attempt, and a rerun completes an interrupted
    load. Loading a day later than any previously loaded overwrites the rarity table.
    """
    files_df = files_df.filter(extract_date_code().isNotNull())

    def load_rarities() -> None:
        metadata = warehouse.rarity.notes()
        latest_day = files_df.select(F.max(extract_date_code())).first()[0] or ""
        rarity_df = build_rarity_rows(
            files_df.filter(extract_date_code() == latest_day), flatten.seats
        )
        stored_day = metadata.get("day", "")
        if latest_day > stored_day or (
            latest_day == stored_day and metadata.get("of_one_day")
        ):
            warehouse.rarity.overwrite(rarity_df, day=latest_day, of_one_day=True)
        elif latest_day == stored_day:
            warehouse.add_rarities(rarity_df)

    warehouse.create()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_files(files_df, flatten.seats),
        load_rarities,
    )


def load_days(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[str] | None,
    warehouse_dir: str,
    names: TableNames = TableNames(),
) -> Warehouse:
    """Load the files for the given days, or all if `days` is None. Reads from a stored lake use partition pruning."""
    warehouse = Warehouse(spark, warehouse_dir, names)
    load_files(read_lake(spark, source_dir, *STORED_FIELDS, days=days), warehouse)
    return warehouse


def daily_match_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[str] | None = None,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Load the given days (all by default) and return the union of the four warehouse tables."""
    return load_days(
        spark, data_dir, days, out_dir or new_job_dir(spark, "warehouse"), names
    ).stacked()
