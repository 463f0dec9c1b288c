"""Parquet tables with atomic writes.

Plain Parquet does not support in-place merges, and an interrupted overwrite loses data. Each change is therefore
written to a new folder, and a small commit file then lists the folders and files that make up the table:

    <table>/data/write=<id>/<partition folders>/part-*.parquet
    <table>/commits/<version>.json

This module never deletes files. `retired_files` lists unreferenced files for the storage owner to clean up.
A table supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.sources.schemas import prune_schema
from matchlake.sources.storage import Storage, allocate_unique_folder
from matchlake.sources.workspace import new_job_dir, unsorted_writes

RowFilter = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A table snapshot. Each entry in `parts` is a whole write folder, or a subfolder or file retained from one."""

    version: int
    schema: dict
    partition_by: list[str]
    parts: list[str]
    notes: dict


class Table:
    """A versioned Parquet table. Extra keyword arguments to a write are stored as commit metadata (`notes`).

    `partition_by` applies only to new tables; existing tables keep their original partitioning. `options`
    are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        **options,
    ):
        self.spark = spark
        self.path = path
        self.data_folder = f"{path}/data"
        self._new_layout = list(partition_by)
        self._options = options
        self._storage = Storage(spark, path)

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table does not exist."""
        return int(
            (
                self._storage.last_match(f"{self.path}/commits/*.json") or "0"
            ).removesuffix(".json")
        )

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        return self._state().notes

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, according to the `batch` commit metadata."""
        return self.notes().get("batch", -1) >= batch_id

    def schema(self) -> StructType:
        return StructType.fromJson(self._state().schema)

    def layout(self) -> list[str]:
        return self._state().partition_by

    def parts(self) -> list[str]:
        return self._locate(self._state().parts)

    def files(self) -> list[str]:
        """List the data files of the current version. Any Parquet reader can open them."""
        snapshot = self._state()
        return self._locate(self._files_in(snapshot.parts, snapshot))

    def retired_files(self) -> list[str]:
        """List the data files in storage that the current version does not reference."""
        snapshot = self._state()
        write_folders = self._storage.names_in(self.data_folder)
        return self._locate(
            self._files_in(write_folders, snapshot)
            - self._files_in(snapshot.parts, snapshot)
        )

    def read(
        self,
        version: int | None = None,
        schema: StructType | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result.

        `schema` prunes columns and nested fields. `with_file` adds a `_file` column with each row's source file.
        """
        snapshot = self._state(version)
        if not snapshot.version:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(
            snapshot.parts,
            snapshot._replace(schema=schema.jsonValue()) if schema else snapshot,
            with_file,
        )

    def read_fields(self, *paths: str, with_file: bool = False) -> DataFrame:
        """Read only the given columns and nested fields. Otherwise Spark reads a whole array just to get its length."""
        return self.read(
            schema=prune_schema(self.schema(), list(paths)), with_file=with_file
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._state()._replace(schema=schema.jsonValue()), [], {})

    def append(self, df: DataFrame, **notes) -> None:
        snapshot, new_part = self._add(df)
        self._commit(snapshot, [*snapshot.parts, new_part], notes)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once."""
        if self.has_batch(batch_id):
            write_to_noop_sink(df)
        else:
            self.append(df, batch=batch_id)

    def overwrite(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None, **notes
    ) -> None:
        """Replace all rows. `verify` validates the written data and can raise to abort the commit."""
        snapshot = self._state()._replace(schema=df.schema.jsonValue())
        parts = [self._write(df, snapshot)]
        if verify:
            verify(self._scan(parts, snapshot))
        self._commit(snapshot, parts, notes)

    def compact(self) -> None:
        """Compact small files into a few large ones without changing the data."""
        snapshot = self._state()
        self._commit(
            snapshot,
            [
                self._write(
                    self.read(snapshot.version).hint(
                        "rebalance", *snapshot.partition_by
                    ),
                    snapshot,
                )
            ],
            {},
        )

    def clear(self) -> None:
        """Truncate the table and reset its commit metadata."""
        if self.exists():
            self._commit(self._state()._replace(notes={}), [], {})

    def delete_where(self, condition: Column, **notes) -> None:
        """Delete the rows matching `condition`."""
        snapshot = self._state()
        self._commit(
            snapshot, self._without(snapshot, *_build_row_filters(condition)), notes
        )

    def replace_where(self, condition: Column, df: DataFrame, **notes) -> None:
        """Replace the rows matching `condition` with `df`."""
        snapshot, new_part = self._add(df)
        self._commit(
            snapshot,
            [*self._without(snapshot, *_build_row_filters(condition)), new_part],
            notes,
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        within: Column | None = None,
        **notes,
    ) -> None:
        """Upsert `df`, replacing all existing rows that match on `keys` (null-safe). `df` is evaluated once.

        Pass `replacing` to specify the keys to delete when some have no replacement rows. If all rows to delete
        are known to satisfy a predicate, pass it as `within` to skip scanning the rest of the table.
        """
        snapshot, new_part = self._add(df)
        delete_keys_df = (
            self._scan([new_part], snapshot) if replacing is None else replacing
        )
        delete_keys_df = delete_keys_df.select(
            *(F.col(key).alias(f"_{key}") for key in keys)
        ).distinct()
        join_condition = reduce(
            and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys)
        )
        scan_filter = F.lit(True) if within is None else within
        retained_parts = self._without(
            snapshot,
            leaving=lambda target_df: target_df.filter(scan_filter).join(
                delete_keys_df, join_condition, "semi"
            ),
            staying=lambda target_df: target_df.join(
                delete_keys_df, join_condition, "anti"
            ),
        )
        self._commit(snapshot, [*retained_parts, new_part], notes)

    def _add(self, df: DataFrame) -> tuple[Commit, str]:
        """Validate `df` against the table schema and write it as a new, uncommitted part."""
        snapshot = self._state()
        if not snapshot.parts:
            snapshot = snapshot._replace(schema=df.schema.jsonValue())
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(snapshot.schema)
        }
        if expected_dtypes != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return snapshot, self._write(df, snapshot)

    def _without(
        self, snapshot: Commit, leaving: RowFilter, staying: RowFilter
    ) -> list[str]:
        """Return the table's parts after removing the rows selected by `leaving`. Only affected files are rewritten."""
        if not snapshot.parts:
            return []
        affected_files_df = (
            leaving(self._scan(snapshot.parts, snapshot, with_file=True))
            .select("_file")
            .distinct()
        )
        affected_files = {
            _relative_data_path(uri) for (uri,) in affected_files_df.collect()
        }
        if not affected_files:
            return snapshot.parts
        affected_parts = {
            part for name in affected_files for part in (*_parent_dirs(name), name)
        }.intersection(snapshot.parts)
        unchanged_files = self._files_in(affected_parts, snapshot) - affected_files
        rewritten_part = self._write(
            staying(
                self._scan(
                    _collapse_file_paths(
                        affected_files, unchanged_files | affected_parts
                    ),
                    snapshot,
                )
            ),
            snapshot,
        )
        return [
            *set(snapshot.parts).difference(affected_parts),
            *_collapse_file_paths(unchanged_files, affected_files | affected_parts),
            rewritten_part,
        ]

    def _locate(self, parts: Iterable[str]) -> list[str]:
        return [f"{self.data_folder}/{name}" for name in sorted(parts)]

    def _files_in(self, parts: Iterable[str], snapshot: Commit) -> set[str]:
        return {
            _relative_data_path(uri) for uri in self._scan(parts, snapshot).inputFiles()
        }

    def _scan(
        self, parts: Iterable[str], snapshot: Commit, with_file: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema).toNullable()
        paths = self._locate(parts)
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.data_folder)
                .parquet(*paths)
            )
            file_col = F.col("_metadata.file_path")
        else:
            df = create_empty_df(self.spark, schema)
            file_col = F.lit("")
        return df.select(
            *schema.names, *([file_col.alias("_file")] if with_file else [])
        )

    def _write(self, df: DataFrame, snapshot: Commit) -> str:
        folder = allocate_unique_folder(f"{self.data_folder}/write=w")
        with unsorted_writes(df.sparkSession):
            df.write.options(**self._options).partitionBy(
                *snapshot.partition_by
            ).parquet(folder)
        return folder.rpartition("/")[2]

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _state(self, version: int | None = None) -> Commit:
        version = self.version() if version is None else version
        if not version:
            return Commit(0, StructType().jsonValue(), self._new_layout, [], {})
        return Commit(**json.loads(self._storage.read_text(self._commit_file(version))))

    def _commit(self, snapshot: Commit, parts: list[str], notes: dict) -> None:
        commit = snapshot._replace(
            version=snapshot.version + 1,
            parts=sorted(parts),
            notes=snapshot.notes | notes,
        )
        try:
            self._storage.create_text(
                self._commit_file(commit.version), json.dumps(commit._asdict())
            )
        except FileExistsError as exc:
            raise RuntimeError(
                f"Another writer changed {self.path}; this write was not committed."
            ) from exc


def _build_row_filters(condition: Column) -> tuple[RowFilter, RowFilter]:
    """Return one filter for rows matching `condition` and one for rows where it is false or null."""
    return lambda df: df.filter(condition), lambda df: df.filter(
        ~condition | condition.isNull()
    )


def _relative_data_path(uri: str) -> str:
    """Return a data file's path relative to the table's data folder."""
    return "write=" + unquote(uri).rpartition("/data/write=")[2]


def _parent_dirs(part: str) -> list[str]:
    """List a part's ancestor folders, starting from its write folder."""
    return list(
        accumulate(part.split("/")[:-1], lambda parent, folder: f"{parent}/{folder}")
    )


def _collapse_file_paths(files: set[str], excluded_paths: set[str]) -> set[str]:
    """Collapse files to their topmost folders containing no excluded path, so commits grow per partition, not per file."""
    shared_folders = {
        folder for part in excluded_paths for folder in _parent_dirs(part)
    }
    return {
        next(
            (folder for folder in _parent_dirs(name) if folder not in shared_folders),
            name,
        )
        for name in files
    }


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Evaluate an already committed micro-batch without writing it, since the streaming state still depends on it."""
    batch_df.write.format("noop").mode("append").save()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def get_output_table(
    spark: SparkSession,
    name: str,
    out_dir: str | None,
    partition_by: Sequence[str] = (),
) -> Table:
    """Return the table at `<out_dir>/<name>`, using a new shared job directory if `out_dir` is not set."""
    return Table(spark, f"{out_dir or new_job_dir(spark, name)}/{name}", partition_by)


def overwrite_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the table at `<out_dir>/<name>` with `df` and read it back."""
    table = get_output_table(df.sparkSession, name, out_dir)
    table.overwrite(df)
    return table.read()
