"""Lake storage layout: full nested match documents, many per data file, partitioned by patch and ingest date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.functions.dates import is_on_dates, utc_date
from matchlake.functions.identifiers import extract_date_code
from matchlake.functions.versions import extract_patch
from matchlake.operators.days import collect_distinct_days
from matchlake.sources import schemas
from matchlake.sources.inputs import get_match_file_schema, read_match_files
from matchlake.sources.tables import Commit, Table
from matchlake.sources.workspace import new_job_dir

PARTITION_SCHEMA = schemas.nullable_struct(
    patch=schemas.STRING, ingest_date=schemas.DATE
)
PARTITION_COLUMNS = PARTITION_SCHEMA.names
LAKE_SCHEMA = StructType(
    [
        *schemas.MATCH_FILE_SCHEMA,
        *schemas.nullable_struct(fetch_id=schemas.LONG),
        *PARTITION_SCHEMA,
    ]
)


class Lake(Table):
    """Table of match files whose commit metadata records the patches and the upload dates of each run's files.

    The date in a file name can differ from its upload date, so readers use this metadata for partition pruning.
    """

    def ingest_dates(self, days: Sequence[str]) -> list[date]:
        """Return the ingest dates whose partitions may contain files named with one of these `yymmdd` codes."""
        return sorted(
            {
                date.fromisoformat(upload_date)
                for _, upload_date, day in self._uploads()
                if day in days
            }
        )

    def patches(self) -> set[str]:
        """Return the patches that the lake may contain."""
        return {patch for patch, _, _ in self._uploads() if patch}

    def _uploads(self, state: Commit | None = None) -> list[Sequence[str | None]]:
        state = state or self._state()
        return (
            state.notes["uploads"]
            if "uploads" in state.notes
            else self._uploads_in(state.parts, state)
        )

    def _uploads_in(
        self, parts: Sequence[str], state: Commit
    ) -> list[Sequence[str | None]]:
        upload_columns = (
            "patch",
            F.col("ingest_date").cast("string"),
            extract_date_code(),
        )
        return (
            self._scan(parts, state).select(*upload_columns).distinct().collect()
            if parts
            else []
        )

    def _commit(self, state: Commit, parts: list[str], metadata: dict) -> None:
        new_parts = [
            part for part in set(parts).difference(state.parts) if "/" not in part
        ]
        uploads = {
            *map(tuple, self._uploads(state)),
            *map(tuple, self._uploads_in(new_parts, state)),
        }
        super()._commit(state, parts, metadata | {"uploads": sorted(uploads, key=str)})


def get_lake_table(spark: SparkSession, base_dir: str | None) -> Lake:
    """Return the lake table in a job's directory, at the path other jobs read as their match files input."""
    return Lake(
        spark,
        f"{base_dir or new_job_dir(spark, 'lake')}/match_files",
        PARTITION_COLUMNS,
    )


def read_lake(
    spark: SparkSession,
    data_dir: str,
    *board_fields: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Read like `read_match_files`, adding `patch` and `ingest_date`; filters on them prune a lake table's partitions.

    With `days`, read only completed files named with one of these `yymmdd` codes. Plain Parquet can't push down
    a filter on a name suffix, so in that case a first pass over names and upload times finds the dates to scan.
    """
    lake = get_lake_table(spark, data_dir)
    if lake.exists():
        files = lake.read(
            schema=StructType(
                [*get_match_file_schema(*board_fields), *PARTITION_SCHEMA]
            )
        )
    else:
        files = _with_partition_columns(
            read_match_files(spark, data_dir, *board_fields)
        )
    if days is None:
        return files
    files = files.filter(extract_date_code().isin(*days))
    if lake.exists():
        return files.filter(F.col("ingest_date").isin(lake.ingest_dates(days)))
    return files.filter(
        is_on_dates("uploaded_at", collect_distinct_days(files, "ingest_date"))
    )


def with_layout(files: DataFrame) -> DataFrame:
    """Conform match files to the lake schema. `fetch_id` identifies the source request, or is null if unknown."""
    fetch_id = (
        F.col("fetch_id")
        if "fetch_id" in files.columns
        else F.lit(None).cast(schemas.LONG)
    )
    return (
        _with_partition_columns(files)
        .withColumn("fetch_id", fetch_id)
        .select(*LAKE_SCHEMA.names)
    )


def repartition_for_write(files: DataFrame) -> DataFrame:
    """Conform to the lake schema and rebalance: small partitions get one file, large ones are split across tasks."""
    return with_layout(files).hint("rebalance", *PARTITION_COLUMNS)


def _with_partition_columns(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"patch": extract_patch(), "ingest_date": utc_date("uploaded_at")}
    )
