"""Utilities for vacuuming unreferenced data files and measuring table storage usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.sources.storage import Storage, list_owned_folders
from matchlake.sources.tables import Table


def vacuum_tables(*tables: Table) -> None:
    """Delete unreferenced data files written by this run, including orphans from interrupted writes.

    Only folders created by this process are affected; use `Table.retired_files` to list files left by earlier runs
    for external cleanup. Older versions become unreadable, so no other job may be using the tables.
    """
    for table in tables:
        storage = Storage(table.spark, table.path)
        active_parts = set(table.parts())
        for write_folder in list_owned_folders(table.data_folder):
            _delete_unreferenced_files(active_parts, write_folder, storage)


def _delete_unreferenced_files(
    active_parts: set[str], path: str, storage: Storage
) -> None:
    if any(part.startswith(f"{path}/") for part in active_parts):
        for name in storage.names_in(path):
            _delete_unreferenced_files(active_parts, f"{path}/{name}", storage)
    elif path not in active_parts:
        storage.remove(path)


def get_storage_usage(table: Table) -> DataFrame:
    """Return one row with `rows_on_disk` and `bytes_on_disk` for all data files, including unreferenced ones."""
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    row_count_df = table.spark.read.load(
        table.data_folder, "parquet", "match_id string", **read_options
    ).select(F.count("*"))
    files_df = table.spark.read.load(table.data_folder, "binaryFile", **read_options)
    total_bytes_df = files_df.select(
        F.zeroifnull(F.sum("length")).alias("bytes_on_disk")
    )
    return total_bytes_df.select(
        row_count_df.scalar().alias("rows_on_disk"), "bytes_on_disk"
    )
