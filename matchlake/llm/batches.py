"""Helpers for running vectorized code in Spark tasks, in chunks that bound Python worker memory usage."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from matchlake.llm.arrays import run_start_mask
from matchlake.sources.workspace import setting

CHUNK_SIZE = 1 << 19

ColumnBatch = Mapping[str, object]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the `doc_id` and `text` columns that every operator reads, plus any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all input columns in a `row` struct to avoid name collisions."""
    return select_id_and_text(docs, F.struct("*").alias("row"))


def limit_batch_bytes(
    spark: SparkSession, max_bytes: int = 12 << 20
) -> AbstractContextManager[None]:
    """Return a context manager that caps the Arrow batches sent to Python workers at about `max_bytes`."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges with a total size of about `limit` each. A row is never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_chunks(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Slice a batch into chunks of about `limit` text bytes or list elements."""
    return (
        batch[start:stop]
        for start, stop in chunk_bounds(sum(map(_value_sizes, batch.columns)), limit)
    )


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of about `limit` text bytes or list elements."""
    _configure_local_worker_path()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        bounds = chunk_bounds(sum(map(_value_sizes, columns)), limit)
        results = [
            func(*(column[start:stop] for column in columns)).cast(arrow_type)
            for start, stop in bounds
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(run, return_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    limit: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply `func` to each chunk of about `limit` bytes or list elements. It may return any number of rows."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, limit):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to each group, producing any number of rows. The caller must bound the group size."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return groups.applyInArrow(run, schema)


def map_batched_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to roughly chunk-sized batches of complete groups, sorted by numeric keys.

    Use this instead of `map_groups` when there are many small groups.
    """
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, CHUNK_SIZE)
        ):
            table = pa.Table.from_batches([*pending, chunk])
            if last_group_start := np.flatnonzero(
                run_start_mask(*(table[key].to_numpy() for key in keys))
            )[-1]:
                yield table[:last_group_start]
            pending = table[last_group_start:].to_batches()
        if pending:
            yield pa.Table.from_batches(pending)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batch in iter_group_batches(batches):
            yield from pa.Table.from_pydict(
                func(group_batch), arrow_schema
            ).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def map_cogroups(
    groups: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each pair of cogrouped tables, as `map_groups` does for single groups."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(left, right), arrow_schema)

    return groups.applyInArrow(run, schema)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: object, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build a list array with `num_rows` rows from values sorted by parent row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32),
        values,
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    """Estimate each value's size for chunking. Empty values have a nonzero size, which caps the rows per chunk."""
    if pa.types.is_primitive(values.type):
        return np.ones(len(values), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64) + 128


def _configure_local_worker_path() -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, it is shipped with `--py-files`."""
    sc = SparkContext.getOrCreate()
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.partition("[")[0] == "local" and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
