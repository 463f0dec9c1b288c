"""Migrate a legacy lake, where each file has its own inferred schema, into the typed lake.

Legacy files have dotted column names, and a numeric field can be an integer in one file and a double in another.
Spark's Parquet reader can't read them with a single explicit schema or with schema merging. Instead, executors read
the Parquet footers, files are grouped by their pruned schema, and each group is read and cast separately.
"""

import json
import re
from collections import defaultdict
from datetime import date
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from matchlake.functions.dates import format_date_code
from matchlake.plans.lake.layout import repartition_for_write, get_lake_table
from matchlake.sources import schemas
from matchlake.sources.storage import Storage
from matchlake.sources.tables import create_empty_df

LEGACY_FILE_SCHEMA = schemas.nullable_struct(
    **{
        "file_name": schemas.STRING,
        "metadata.match_id": schemas.STRING,
        "info.game_datetime": schemas.LONG,
        "info.game_length": schemas.DOUBLE,
        "info.game_version": schemas.STRING,
        "info.queue_id": schemas.INT,
        "info.participants": schemas.participants("item_names"),
    }
)

# Maps alternative field names in legacy files to their canonical names.
FIELD_ALIASES = {"itemNames": "item_names"}


def read_legacy_lake(
    spark: SparkSession, source_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read the Parquet files directly under `source_dir` as match files, optionally only those named for `run_date`.

    Missing fields are null. `uploaded_at` is the file's modification time, and a missing `file_name`
    falls back to the name of the Parquet file.
    """
    paths_by_schema = _group_files_by_schema(
        spark,
        source_dir,
        f"*-{format_date_code(run_date)}.parquet" if run_date else "*.parquet",
    )
    typed_dfs = (
        _to_match_files(spark.read.schema(schema).parquet(*paths))
        for schema, paths in paths_by_schema.items()
    )
    return reduce(
        DataFrame.union, typed_dfs, create_empty_df(spark, schemas.MATCH_FILE_SCHEMA)
    )


def _group_files_by_schema(
    spark: SparkSession, source_dir: str, glob_pattern: str
) -> dict[StructType, list[str]]:
    """Group file paths by pruned schema. The driver collects the paths, as in any scan; executors read the footers."""

    @F.arrow_udf("string")
    def read_footer_schema(uris: pa.Array) -> pa.Array:
        arrow_schemas = (
            pq.read_schema(re.sub(r"\As3a:", "s3:", uri)) for uri in uris.to_pylist()
        )
        return pa.array(
            [from_arrow_schema(schema).json() for schema in arrow_schemas], pa.string()
        )

    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
        .load(source_dir)
    )
    top_level_path = F.concat(
        F.lit(f"{Storage(spark, source_dir).full_name(source_dir)}/"),
        F.substring_index("path", "/", -1),
    )
    files = listing.where(F.col("path") == top_level_path).select(
        "path", read_footer_schema("_metadata.file_path").alias("schema")
    )
    paths_by_schema = defaultdict(list)
    for schema, _, paths in (
        files.groupBy("schema", F.spark_partition_id())
        .agg(F.collect_list("path"))
        .collect()
    ):
        paths_by_schema[
            _prune_to_declared_type(
                StructType.fromJson(json.loads(schema)), LEGACY_FILE_SCHEMA
            )
        ] += paths
    return paths_by_schema


def _prune_to_declared_type(source_type: DataType, declared_type: DataType) -> DataType:
    """Prune a file's type to the fields in the declared type. Parquet stores all-null columns as integers."""
    if isinstance(source_type, ArrayType) and isinstance(declared_type, ArrayType):
        return ArrayType(
            _prune_to_declared_type(source_type.elementType, declared_type.elementType)
        )
    if isinstance(source_type, StructType) and isinstance(declared_type, StructType):
        source_names = _map_field_names(source_type)
        declared_fields = {
            source_names[field.name]: field.dataType
            for field in declared_type
            if field.name in source_names
        }
        pruned_fields = {
            name: _prune_to_declared_type(source_type[name].dataType, dtype)
            for name, dtype in declared_fields.items()
        }
        return schemas.nullable_struct(
            **pruned_fields
            or {
                source_type[0].name: _prune_to_declared_type(
                    source_type[0].dataType, NullType()
                )
            }
        )
    return schemas.INT if isinstance(source_type, NullType) else source_type


def _cast_by_name(
    value: Column, source_type: DataType, declared_type: DataType
) -> Column:
    """Cast recursively, matching fields by name. A field with only nulls or empty lists has no nested source type."""
    if isinstance(source_type, ArrayType) and isinstance(declared_type, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_by_name(
                element, source_type.elementType, declared_type.elementType
            ),
        )
    if isinstance(source_type, StructType) and isinstance(declared_type, StructType):
        source_fields = {
            name: (value[source_name], source_type[source_name].dataType)
            for name, source_name in _map_field_names(source_type).items()
        }
        fields = (
            _cast_by_name(
                *source_fields.get(f.name, (F.lit(None), NullType())), f.dataType
            ).alias(f.name)
            for f in declared_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return (
        F.lit(None) if isinstance(declared_type, ArrayType | StructType) else value
    ).cast(declared_type)


def _map_field_names(source_type: StructType) -> dict[str, str]:
    return {FIELD_ALIASES.get(name, name): name for name in source_type.names}


def _to_match_files(legacy_files: DataFrame) -> DataFrame:
    rows = legacy_files.select(
        _cast_by_name(F.struct("*"), legacy_files.schema, LEGACY_FILE_SCHEMA).alias(
            "row"
        ),
        F.col("_metadata").alias("file"),
    )
    flattened = rows.select(
        "file",
        *(
            F.col("row")[name].alias(name.rpartition(".")[2])
            for name in LEGACY_FILE_SCHEMA.names
        ),
    )
    derived_columns = {
        "file_name": F.coalesce("file_name", "file.file_name"),
        "uploaded_at": F.col("file.file_modification_time"),
        "game_datetime": F.timestamp_millis("game_datetime"),
    }
    return flattened.withColumns(derived_columns).select(
        *schemas.MATCH_FILE_SCHEMA.names
    )


def migrate_lake(
    spark: SparkSession, data_dir: str, out_dir: str, run_date: date | None = None
) -> DataFrame:
    """Upsert the legacy lake in `data_dir` into the lake in `out_dir` by file name, and return the merged lake.

    With `run_date`, only that run's files are read and replaced, so a legacy collector can keep running.
    """
    lake = get_lake_table(spark, out_dir)
    partition_filter = (
        F.col("ingest_date").isin(lake.ingest_dates([format_date_code(run_date)]))
        if run_date
        else None
    )
    lake.merge(
        repartition_for_write(read_legacy_lake(spark, data_dir, run_date)),
        ["file_name"],
        within=partition_filter,
    )
    return lake.read().select(*schemas.MATCH_FILE_SCHEMA.names)
