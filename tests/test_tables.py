import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlake.cli import main
from matchlake.sources.tables import Table
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/with space/numbers")


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_overwrite(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])
    assert all(Path(path).exists() for path in table.retired_files())
    assert set(table.retired_files()).isdisjoint(table.files())


def test_merge_rewrites_only_files_with_matching_keys(table, rows):
    table.append(rows(("a", 1)))
    untouched_files = table.files()
    table.append(rows(("b", 1), ("b", 2), ("c", 3), (None, 4)))
    table.merge(rows(("b", 9), (None, 8), ("d", 7)), ["key"])
    assert_same_rows(table.read(), [("a", 1), ("b", 9), ("c", 3), (None, 8), ("d", 7)])
    assert set(untouched_files) < set(table.files())


def test_merge_deletes_keys_without_replacement_rows(table, rows):
    table.append(rows(("a", 1), ("b", 2)))
    table.merge(rows(), ["key"], replacing=rows(("a", 0)))
    assert_same_rows(table.read(), [("b", 2)])


def test_delete_where_keeps_rows_when_predicate_is_null(table, rows):
    table.append(rows(("a", 1), ("b", None), ("c", 3)))
    table.delete_where(F.col("value") < 2)
    assert_same_rows(table.read(), [("b", None), ("c", 3)])


def test_reopened_table_preserves_partitioning_and_special_partition_values(
    spark, out_dir, rows
):
    Table(spark, out_dir, ["key"]).append(
        rows(("007", 1), ("a/b %*", 2), (None, 3), ("x y", 4), ("x y", 5))
    )
    reopened = Table(spark, out_dir)
    reopened.replace_where(F.col("value").isin(2, 4), rows(("a/b %*", 6)))
    assert_same_rows(
        reopened.read(), [("007", 1), ("a/b %*", 6), (None, 3), ("x y", 5)]
    )
    assert all("/key=" in path for path in reopened.files())


def test_interrupted_merge_leaves_table_unchanged(table, rows, stop_before_commit):
    table.append(rows(("a", 1), ("b", 2)), source="first")
    stop_before_commit(
        lambda: table.merge(rows(("a", 5)), ["key"], source="second"), "numbers"
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert table.notes() == {"source": "first"}


def test_append_batch_is_idempotent(table, rows):
    for batch_id in (0, 1, 1):
        table.append_batch(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("a", 1)).withColumn("value", F.lit("text")))


def test_concurrent_write_conflict_rejects_later_commit(table, rows):
    with pytest.raises(RuntimeError, match="Another writer"):
        table.overwrite(
            rows(("slow", 1)), verify=lambda _: table.append(rows(("fast", 2)))
        )
    assert_same_rows(table.read(), [("fast", 2)])


def test_merge_skips_rows_outside_predicate(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("a", 5), ("b", 6)))
    table.merge(rows(("a", 9)), ["key"], within=F.col("value") >= 5)
    assert_same_rows(table.read(), [("a", 1), ("b", 6), ("a", 9)])


def test_partial_replace_keeps_unaffected_files(spark, out_dir, rows):
    table = Table(spark, out_dir, ["key"])
    table.append(rows(("a", 1), ("b", 2), ("c", 3)))
    file_a, file_b, file_c = table.files()
    table.delete_where(F.col("key") == "a")
    table.replace_where(F.col("key") == "b", rows(("b", 7)))
    assert_same_rows(table.read(), [("b", 7), ("c", 3)])
    assert file_c in table.files() and table.retired_files() == [file_a, file_b]


def test_commit_lists_untouched_partitions_as_directories_and_excludes_retired_files(
    spark, out_dir, rows
):
    table = Table(spark, out_dir, ["key"], maxRecordsPerFile=1)
    table.append(rows(*((key, value) for key in "ab" for value in range(3))))
    for value in range(3):
        table.delete_where((F.col("key") == "a") & (F.col("value") == value))
        assert_same_rows(
            table.read(),
            [("a", i) for i in range(value + 1, 3)] + [("b", i) for i in range(3)],
        )
    parts = json.loads(max(Path(out_dir, "commits").glob("*.json")).read_text())[
        "parts"
    ]
    assert [part.partition("/")[2] for part in parts if "/" in part] == ["key=b"]


def test_compaction_preserves_rows_and_commit_metadata(table, rows):
    for batch_id in range(3):
        table.append_batch(rows(("a", batch_id)), batch_id)
    main(["compact", table.path])
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert len(table.files()) == 1 and table.has_batch(2)
