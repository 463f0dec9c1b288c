"""Check that jobs avoid unnecessary sorting, buffering and shuffling of wide rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from matchlake.operators import partitions
from matchlake.plans.lake import quality
from matchlake.plans.marts.core import champ_stats
from matchlake.plans.marts.intermediate import board_champions
from matchlake.plans.warehouse.backfill import backfill_with_resume
from matchlake.plans.warehouse.store import Warehouse
from matchlake.sources.destination import Destination
from matchlake.sources.inputs import read_input
from tests.comparing import assert_same_rows
from tests.made_up import make_board, make_match_file


@pytest.fixture
def writes(monkeypatch, capsys):
    """Capture each write's physical plan and the number of files a task can open before it falls back to sorting."""
    recorded_writes = []

    def spy_on(write_method):
        def wrapper(writer, *args, **options):
            recorded_writes.append(
                (
                    writer._df,
                    int(
                        writer._spark.conf.get(
                            "spark.sql.maxConcurrentOutputFileWriters"
                        )
                    ),
                )
            )
            return write_method(writer, *args, **options)

        return wrapper

    def iter_write_plans():
        for df, max_writers in recorded_writes:
            df.explain()
            yield capsys.readouterr().out, max_writers

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return iter_write_plans


def assert_repartitioned_before_aggregation(plan):
    num_partitions, upstream_plan = re.search(
        r"hashpartitioning\(match_id[^)]*, (\d+)\)(.*?)FileScan", plan, re.DOTALL
    ).groups()
    assert int(num_partitions) > 8 and "Aggregate" not in upstream_plan


def test_champ_stats_scales_partitions_with_input_size(
    spark, given, writes, monkeypatch
):
    monkeypatch.setattr(partitions, "STORED_BYTES_PER_TASK", 50)
    champ_stats(
        spark, given(units_played_all=[("m", 1, "c", 1, [])], unit_rarity=[("c", 1)])
    )
    ((plan, _),) = writes()
    assert_repartitioned_before_aggregation(plan)


@pytest.fixture
def two_copies(given):
    return given(
        match_files=[
            make_match_file("m", make_board(1, "old")),
            make_match_file("m", make_board(1, "new", "new"), day=1),
        ]
    )


def get_document_join_plans(writes) -> list[str]:
    return [
        plan for plan, _ in writes() if "LeftSemi" in plan and "participants" in plan
    ]


def test_backfill_joins_documents_once_for_all_tables(
    spark_without_broadcasts, two_copies, writes
):
    load_log_df = backfill_with_resume(spark_without_broadcasts, two_copies)
    assert_same_rows(
        load_log_df.select("matches_loaded", "unit_rows"), [(1, 1), (0, 0)]
    )
    (plan,) = get_document_join_plans(writes)
    assert "Sort" not in plan


def test_merge_joins_documents_once_and_reads_avoid_sorting(
    spark_without_broadcasts, two_copies, out_dir, writes
):
    warehouse = Warehouse(spark_without_broadcasts, out_dir)
    warehouse.adopt(
        {
            "units_played_all": warehouse.spark.sql(
                "SELECT 'm' AS match_id, 'stored' AS unit_name"
            )
        }
    )
    warehouse.merge_files(read_input(warehouse.spark, two_copies, "match_files"))
    units_df = warehouse.units.read().select("unit_name")
    assert_same_rows(units_df, [("new",), ("new",)])
    assert len(get_document_join_plans(writes)) == 1
    units_df.write.parquet(f"{out_dir}/copy")
    assert "Sort" not in list(writes())[-1][0]


def test_dedup_keeps_latest_file_without_sorting_documents(
    spark_without_broadcasts, two_copies, writes
):
    deduplicated_df = quality.dedup_matches(spark_without_broadcasts, two_copies)
    assert_same_rows(deduplicated_df.select("participant_count", "copies"), [(1, 2)])
    (plan,) = [plan for plan, _ in writes() if "participants" in plan]
    assert "Sort" not in plan


def test_dedup_removes_exact_duplicates_of_latest_file(spark, two_copies):
    files_df = read_input(spark, two_copies, "match_files")
    deduplicated_df = quality.distinct_matches(files_df.union(files_df))
    assert_same_rows(
        deduplicated_df.select("file_name", "copies"), [("m-240331.parquet", 4)]
    )


def test_match_validation_uses_concurrent_writers_and_restores_session_config(
    spark, two_copies, writes
):
    quality.match_validation(spark, two_copies)
    ((_, max_writers),) = writes()
    assert (
        max_writers > 2
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_board_champions_scales_partitions_with_input_size(
    spark, given, capsys, monkeypatch
):
    monkeypatch.setattr(partitions, "STORED_BYTES_PER_TASK", 50)
    board_champions(spark, given(units_played_all=[("m", 1, "c", 1, [])])).explain()
    assert_repartitioned_before_aggregation(capsys.readouterr().out)


def test_replace_partitions_uses_concurrent_writers(spark, writes):
    destination = Destination.fresh(spark, "unsorted")
    df = spark.range(4).selectExpr("id", "string(id % 2) AS day")
    destination.replace_partitions(spark, {"numbers": df}, "day", ["0", "1"])
    assert_same_rows(
        destination.read(spark, "numbers"), [(0, "0"), (1, "1"), (2, "0"), (3, "1")]
    )
    ((_, max_writers),) = writes()
    assert max_writers > 2
