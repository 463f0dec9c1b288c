"""Read input tables from a data directory.

An input is either a plain Parquet file or directory `<name>.parquet`, or a table `<name>` stored by a job.
The stored table takes precedence, so every report also runs on the lake and warehouse maintained by the daily run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.sources import schemas
from matchlake.sources.revisions import MergeOnReadTable


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of a plain Parquet input."""
    return f"{data_dir}/{table}.parquet"


def get_input_table(spark: SparkSession, data_dir: str, table: str) -> MergeOnReadTable:
    """Return a handle to a stored table in the data directory. The table may not exist."""
    return MergeOnReadTable(spark, f"{data_dir}/{table}")


def read_input(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with its declared schema or a pruned one."""
    schema = schema or schemas.INPUT_SCHEMAS[table]
    stored_table = get_input_table(spark, data_dir, table)
    if stored_table.log.exists():
        return stored_table.read(schema)
    return spark.read.schema(schema).parquet(get_input_path(data_dir, table))


def get_input_schema(table: str, *field_paths: str) -> StructType:
    """Return an input table's schema pruned to the given columns and nested fields."""
    return schemas.prune_schema(schemas.INPUT_SCHEMAS[table], list(field_paths))


def get_match_file_schema(*participant_fields: str) -> StructType:
    """Return the match file schema with participants pruned to the given fields, such as 'units.tier'."""
    top_level_cols = (
        name for name in schemas.MATCH_FILE_SCHEMA.names if name != "participants"
    )
    return get_input_schema(
        "match_files",
        *top_level_cols,
        *(f"participants.{field}" for field in participant_fields),
    )


def read_match_files(
    spark: SparkSession, data_dir: str, *participant_fields: str
) -> DataFrame:
    """Read the match files with participants pruned to the given fields.

    Catalyst doesn't prune nested fields through an aggregate or a generator, so jobs list the fields
    they use to avoid decoding and shuffling the rest of each document.
    """
    return read_input(
        spark, data_dir, "match_files", get_match_file_schema(*participant_fields)
    )
