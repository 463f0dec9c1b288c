"""Reclaim the storage used by expired and rolled-over data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.lake.layout import repartition_for_write, get_lake_table
from matchlake.plans.lake.rollover import detect_patch_changes
from matchlake.plans.lake.upkeep import is_expired, get_latest_upload_time
from matchlake.plans.warehouse.store import Warehouse
from matchlake.sources.inputs import read_input
from matchlake.sources.reclaim import vacuum_tables, get_storage_usage
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, run_concurrently


def storage_reclaim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, free: bool = True
) -> DataFrame:
    """Load a lake and warehouse, expire old files and roll over to the latest patch, recording disk usage after each.

    With `free`, each stage ends by vacuuming the unreferenced data files written by this run. Usage metrics are
    committed after each stage, so a restart resumes from the first stage without metrics.
    """
    base_dir = out_dir or new_job_dir(spark, "reclaim")
    files = read_input(spark, data_dir, "match_files")
    lake = get_lake_table(spark, base_dir)
    warehouse = Warehouse(spark, base_dir)
    report = Table(spark, f"{base_dir}/storage_use")
    tables = {"lake": lake} | {
        name: table.log for name, table in zip(warehouse.names, warehouse.facts)
    }

    def load_tables() -> None:
        if not lake.exists():
            lake.overwrite(repartition_for_write(files))
        warehouse.append_files(files)

    def apply_retention() -> None:
        lake.delete_where(is_expired(get_latest_upload_time(lake.read())))

    def apply_rollover() -> None:
        rollovers = detect_patch_changes(
            read_input(spark, data_dir, "version_lists")
        ).filter("rolled_over")
        if last_rollover_date := rollovers.select(F.max("run_date")).first()[0]:
            purge_lake = partial(
                lake.delete_where, F.col("ingest_date") < last_rollover_date
            )
            run_concurrently(
                spark, purge_lake, partial(warehouse.delete_before, last_rollover_date)
            )

    for stage, run_stage in {
        "filled": load_tables,
        "expired": apply_retention,
        "rolled_over": apply_rollover,
    }.items():
        if stage in report.notes():
            continue
        run_stage()
        if free:
            vacuum_tables(*tables.values(), warehouse.ledger, warehouse.rarity)
        usage_dfs = (
            get_storage_usage(table).select(F.lit(stage), F.lit(name), "*")
            for name, table in tables.items()
        )
        stage_usage = reduce(DataFrame.union, usage_dfs).toDF(
            "stage", "table_name", "rows_on_disk", "bytes_on_disk"
        )
        report.append(stage_usage, **{stage: True})
    return report.read()
