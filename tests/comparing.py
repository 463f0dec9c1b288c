"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.jobs import load_reference_sql
from matchlake.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to tuples of hashable values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_to_hashable(row) for row in result]


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return "NaN" if value != value else value


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows and duplicate counts, in any order. Floats may differ by `tolerance`."""
    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    unexpected, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, wanted {expected_row}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as the output of its reference SQL."""
    expected = run_sql(data_dir, load_reference_sql(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
