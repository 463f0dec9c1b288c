"""Purge the lake and warehouse when the game moves to a new patch.

The stored data's patch is recorded in the lake's commit metadata, atomically with the purge. The warehouse
is cleared and the purged files are logged before that commit, so a rollover interrupted at any point is
retried by the next run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.plans.collection.fetches import get_current_patches
from matchlake.plans.lake.layout import (
    LAKE_SCHEMA,
    repartition_for_write,
    get_lake_table,
)
from matchlake.plans.warehouse.store import Warehouse, build_rarity_rows
from matchlake.sources import schemas
from matchlake.sources.inputs import read_input
from matchlake.sources.reclaim import vacuum_tables
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir

# Default patch for a lake before its first run.
INITIAL_PATCH = "14.3.1"

PURGE_LOG_SCHEMA = schemas.nullable_struct(
    file_name=schemas.STRING,
    match_id=schemas.STRING,
    ingest_date=schemas.DATE,
    purged_on=schemas.DATE,
)


def get_purge_log(lake: Table) -> Table:
    """Return the audit table of files purged by rollovers, stored alongside the lake."""
    return Table(
        lake.spark, f"{lake.path.rpartition('/')[0]}/purged_files", ["purged_on"]
    )


def get_patch_state(lake: Table) -> tuple[str, date]:
    """Return the lake's current patch and the run date on which it took effect."""
    metadata = lake.notes()
    return metadata.get("patch", INITIAL_PATCH), date.fromisoformat(
        metadata.get("patch_since", "1970-01-01")
    )


def roll_over(lake: Table, warehouse: Warehouse, run_date: date, patch: str) -> bool:
    """If the patch has changed, clear the warehouse and purge all lake files uploaded before `run_date`.

    Return whether a rollover occurred. Rerunning a date before the last rollover is a no-op.
    """
    stored_patch, patch_since = get_patch_state(lake)
    if patch == stored_patch or run_date < patch_since:
        return False
    warehouse.clear()
    lake.create(LAKE_SCHEMA)
    should_purge = F.col("ingest_date") < run_date
    if lake.parts():
        log_entries = (
            lake.read()
            .filter(should_purge)
            .withColumn("purged_on", F.lit(run_date))
            .select(*PURGE_LOG_SCHEMA.names)
        )
        get_purge_log(lake).replace_where(
            F.col("purged_on") == run_date, log_entries.hint("rebalance")
        )
    lake.delete_where(should_purge, patch=patch, patch_since=run_date.isoformat())
    return True


def check_patches(
    version_lists: DataFrame,
    lake: Table,
    warehouse: Warehouse,
    run_dates: Sequence[date] | None = None,
) -> None:
    """Check each run's patch in date order and roll over on changes. Defaults to all runs with a version list."""
    runs = get_current_patches(version_lists)
    if run_dates is not None:
        runs = runs.filter(F.col("run_date").isin(*run_dates))
    for run_date, patch in sorted(runs.collect()):
        roll_over(lake, warehouse, run_date, patch)


def detect_patch_changes(version_lists: DataFrame) -> DataFrame:
    """Return each run with its patch, the previous run's patch and a `rolled_over` flag."""
    previous_patch = F.lag("current_patch", 1, INITIAL_PATCH).over(
        Window.orderBy("run_date")
    )
    runs = get_current_patches(version_lists).withColumn(
        "previous_patch", previous_patch
    )
    return runs.withColumn(
        "rolled_over", F.col("current_patch") != F.col("previous_patch")
    )


def build_rollover_report(
    version_lists: DataFrame, retained_files: DataFrame, purged_files: DataFrame
) -> DataFrame:
    """Report each run's patch change and its purged and retained counts, from the lake's rows and purge log.

    The unpartitioned windows only process one row per day.
    """
    runs = detect_patch_changes(version_lists)
    all_files = retained_files.select("ingest_date").union(
        purged_files.select("ingest_date")
    )
    uploads = all_files.groupBy(F.col("ingest_date").alias("run_date")).count()
    purges = purged_files.groupBy(F.col("purged_on").alias("run_date")).agg(
        F.count("*").alias("files_purged"),
        F.count_distinct("match_id").alias("matches_purged"),
    )
    daily_counts = (
        runs.join(uploads, "run_date", "full")
        .join(purges, "run_date", "full")
        .fillna(0)
    )
    retained_count = F.sum(F.col("count") - F.col("files_purged")).over(
        Window.orderBy("run_date")
    )
    report = daily_counts.select(
        *runs.columns,
        "files_purged",
        "matches_purged",
        retained_count.alias("files_held"),
    )
    return report.filter(F.col("current_patch").isNotNull())


def patch_rollover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, free: bool = False
) -> DataFrame:
    """Replay every run's patch check on the job's own lake and warehouse, and report what each run purged.

    Both use the daily pipeline's layout under `out_dir`. If the lake doesn't exist, both are first loaded with all
    match files; the input is never modified. `free` vacuums the unreferenced data files written by this run.
    """
    base_dir = out_dir or new_job_dir(spark, "rollover")
    version_lists = read_input(spark, data_dir, "version_lists")
    lake = get_lake_table(spark, base_dir)
    warehouse = Warehouse(spark, base_dir)
    if not lake.exists():
        files = read_input(spark, data_dir, "match_files")
        warehouse.append_files(files)
        warehouse.add_rarities(build_rarity_rows(files))
        lake.overwrite(repartition_for_write(files))
    get_purge_log(lake).create(PURGE_LOG_SCHEMA)
    check_patches(version_lists, lake, warehouse)
    if free:
        vacuum_tables(lake, warehouse.ledger, *warehouse.storage.values())
    return build_rollover_report(version_lists, lake.read(), get_purge_log(lake).read())
