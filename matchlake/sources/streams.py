"""Helpers for reading input tables as streams and running queries with the available-now trigger."""

import math
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.sources import schemas
from matchlake.sources.inputs import get_input_path, get_input_table
from matchlake.sources.revisions import REVISION_METADATA_SCHEMA
from matchlake.sources.storage import Storage
from matchlake.sources.tables import Table

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# By default, Spark skips files over a week older than the newest one seen, which would miss restored files.
NO_AGE_LIMIT = "36500d"

BatchSink = Callable[[DataFrame, int], None]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_dir: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an input table as a stream, using its declared schema or a pruned one.

    A folder is streamed in place. A single file cannot be read in micro-batches, so it is split into smaller
    files under `job_dir`; if it is later replaced, its new rows are appended. A stored table streams only the
    files of its current commit, which excludes purged rows and interrupted writes. Rewritten matches are
    redelivered, and the streams that consume match files deduplicate them.
    """
    schema = schema or schemas.INPUT_SCHEMAS[table_name]
    source_path = get_input_path(data_dir, table_name)
    table = get_input_table(spark, data_dir, table_name)
    storage = Storage(spark, source_path)
    if table.log.exists():
        return table.current(
            _read_table_stream(
                table.log, StructType([*schema, *REVISION_METADATA_SCHEMA])
            )
        )
    if fingerprint := storage.file_stamp(source_path):
        split_path = (
            f"{job_dir}/pieces_of_{table_name}/{zlib.crc32(schema.json().encode()):08x}"
        )
        return _read_table_stream(
            _split_into_batch_files(
                spark.read.schema(schema).parquet(source_path), fingerprint, split_path
            ),
            schema,
        )
    return _read_file_stream(
        spark, source_path, schema, storage.file_count(source_path)
    )


def _read_table_stream(table: Table, schema: StructType) -> DataFrame:
    parts = table.parts()
    storage = Storage(table.spark, table.path)
    parts_glob = (
        ",".join(part.removeprefix(f"{table.data_folder}/") for part in parts)
        or "nothing"
    )
    file_count = sum(map(storage.file_count, parts))
    return _read_file_stream(
        table.spark,
        f"{table.data_folder}/{{{parts_glob}}}",
        schema,
        file_count,
        recursiveFileLookup=True,
    )


def _read_file_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    file_count: int,
    **options: bool,
) -> DataFrame:
    files_per_batch = min(max(round(file_count / NUM_BATCHES), 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=NO_AGE_LIMIT, **options
    )
    return reader.parquet(source_path)


def _split_into_batch_files(df: DataFrame, fingerprint: str, path: str) -> Table:
    """Accumulate all rows seen in a file. The initial load writes up to `NUM_BATCHES` files per input partition."""
    split_table = Table(df.sparkSession, path)
    if not split_table.exists():
        (max_partition_rows,) = (
            df.groupBy(F.spark_partition_id()).count().select(F.max("count")).first()
        )
        Table(
            split_table.spark,
            path,
            maxRecordsPerFile=math.ceil((max_partition_rows or 0) / NUM_BATCHES),
        ).overwrite(df, stamp=fingerprint)
    elif split_table.notes()["stamp"] != fingerprint:
        split_table.append(df.exceptAll(split_table.read()), stamp=fingerprint)
    return split_table


def run_available_now(
    stream_df: DataFrame,
    job_dir: str,
    name: str,
    sink: BatchSink,
    output_mode: str = "append",
) -> None:
    """Pass all available micro-batches to `sink`, which must be idempotent.

    The checkpoint location includes `name`, so multiple streams can share a job directory.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_dir}/progress/{name}"
    )
    query = writer.foreachBatch(sink).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
