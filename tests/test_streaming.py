"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random

import pytest

from matchlake.jobs import discover_jobs
from matchlake.plans.lake.layout import repartition_for_write, get_lake_table
from matchlake.plans.lake.rollover import patch_rollover
from matchlake.plans.lake.upkeep import lake_compaction, raw_retention_sweep
from matchlake.plans.warehouse.load import daily_match_load
from matchlake.plans.warehouse.store import Warehouse
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.streaming import fetching, loading, results
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    at,
    make_edge_case_tables,
    make_board,
    make_fetch,
    make_match_file,
    unit,
    write_table,
)

STREAMED_TABLES = ("match_files", "match_fetches", "match_listings", "units_played_all")


@pytest.fixture
def deliver(tmp_path):
    """Split each streamed table into four shuffled parts and write the requested parts to its source directory."""
    source_dir = tmp_path / "arriving"
    tables = make_edge_case_tables(seed=11)
    for table, rows in tables.items():
        random.Random(5).shuffle(rows)
        if table not in STREAMED_TABLES:
            write_table(source_dir / f"{table}.parquet", table, rows)

    def write_parts(*parts: int) -> str:
        for table in STREAMED_TABLES:
            for part in parts:
                write_table(
                    source_dir / f"{table}.parquet" / f"part-{part}.parquet",
                    table,
                    tables[table][part::4],
                )
        return str(source_dir)

    return write_parts


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_starts_with_empty_source(spark, tmp_path, name):
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert discover_jobs()[name](spark, str(tmp_path)).isEmpty()


def assert_each_match_queued_once(queue_df, data_dir):
    assert_same_rows(
        queue_df.select("match_id"),
        run_sql(data_dir, "SELECT DISTINCT match_id FROM match_listings"),
    )
    listings = run_sql(
        data_dir, "SELECT match_id, puuid, listed_at FROM match_listings"
    )
    assert set(collect_rows(queue_df)) <= set(collect_rows(listings))


def test_queue_deduplicates_matches(spark, data_dir):
    assert_each_match_queued_once(
        fetching.stream_match_dedup(spark, data_dir), data_dir
    )


def test_replaying_committed_batch_preserves_queued_rows(
    spark, deliver, out_dir, stop_after_commit
):
    stop_after_commit(
        lambda: fetching.stream_match_dedup(spark, deliver(0, 1), out_dir),
        "match_queue",
        nth=3,
    )
    emitted_rows = collect_rows(Table(spark, f"{out_dir}/match_queue").read())
    source_dir = deliver(2, 3)
    queue_df = fetching.stream_match_dedup(spark, source_dir, out_dir)
    assert_each_match_queued_once(queue_df, source_dir)
    assert emitted_rows and set(emitted_rows) <= set(collect_rows(queue_df))


def test_replaying_committed_batch_does_not_double_count_totals(
    spark, deliver, out_dir, stop_after_commit
):
    job = results.stream_daily_augment_stats
    stop_after_commit(
        lambda: job(spark, deliver(0, 1), out_dir), "daily_augment_totals", nth=3
    )
    source_dir = deliver(2, 3)
    assert_matches_sql(job(spark, source_dir, out_dir), job, source_dir)


def run_incrementally(spark, job, source_dir, out_dir, files):
    for i, file in enumerate(files):
        write_table(
            source_dir / "match_files.parquet" / f"{i}.parquet", "match_files", [file]
        )
        yield job(spark, str(source_dir), out_dir)


def test_new_patch_evicts_previous_patch_state(spark, tmp_path, out_dir):
    versions = ("14.9", "14.10", "14.9")
    files = [
        make_match_file(f"m{i}", make_board(i + 1, traits=[("Fog", 1)]), version=v)
        for i, v in enumerate(versions)
    ]
    old_patch_df, new_patch_df, after_late_file_df = run_incrementally(
        spark, results.stream_current_patch_traits, tmp_path, out_dir, files
    )
    assert_same_rows(old_patch_df, [("Fog", 1, "14.9.1", 1, 1.0, 100.0)])
    assert_same_rows(new_patch_df, [("Fog", 1, "14.10.1", 1, 2.0, 100.0)])
    assert_same_rows(after_late_file_df, new_patch_df)
    assert_same_rows(
        Table(spark, f"{out_dir}/counted_plays").read().select("match_id"), [("m1",)]
    )


def test_newer_empty_version_deletes_units_and_stale_version_is_ignored(
    spark, tmp_path, out_dir
):
    files = [
        make_match_file("m", make_board(1, "c"), day=1),
        make_match_file("m", day=2),
        make_match_file("m", make_board(1, "d"), day=0),
    ]
    snapshots = run_incrementally(
        spark, loading.stream_warehouse_load, tmp_path, out_dir, files
    )
    assert [units_df.count() for units_df in snapshots] == [1, 0, 0]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, out_dir):
    for name, mtime in (("recent", 1.7e9), ("restored", 1.6e9)):
        path = tmp_path / "match_files.parquet" / f"{name}.parquet"
        write_table(
            path, "match_files", [make_match_file(name, make_board(1, puuid=name))]
        )
        os.utime(path, (mtime, mtime))
        form_df = results.stream_player_form(spark, str(tmp_path), out_dir)
    assert_same_rows(form_df.select("puuid"), [("recent",), ("restored",)])


def test_player_form_consumes_lake_written_by_ingest_stream(spark, tmp_path, out_dir):
    lake_dir = str(tmp_path / "lake")
    for day in (0, 1):
        fetch = make_fetch(
            day, make_match_file(f"m{day}", make_board(day + 1, puuid="p"), day=day)
        )
        write_table(
            tmp_path / "match_fetches.parquet" / f"{day}.parquet",
            "match_fetches",
            [fetch],
        )
        loading.stream_match_ingest(spark, str(tmp_path), lake_dir)
        form_df = results.stream_player_form(spark, lake_dir, out_dir)
        if not day:
            lake_compaction(spark, lake_dir, lake_dir)
    assert_same_rows(form_df.select("puuid", "placements"), [("p", [2, 1])])


def test_overwritten_input_file_is_reprocessed_without_duplicates(
    spark, tmp_path, out_dir
):
    for row_count in (4, 6):
        write_table(
            tmp_path / "units_played_all.parquet",
            "units_played_all",
            [("m", 2, "c", 1, ["Bell"])] * row_count,
        )
        assert_same_rows(
            results.stream_champ_items(spark, str(tmp_path), out_dir),
            [("c", "Bell", row_count, 2.0)],
        )


@pytest.mark.parametrize("purge", [raw_retention_sweep, patch_rollover])
def test_new_stream_skips_purged_rows_and_uncommitted_writes(
    spark, given, out_dir, stop_before_commit, purge
):
    files = [
        make_match_file("purged", make_board(1, "c"), day=-40),
        make_match_file("kept", make_board(1, "c"), day=1),
    ]
    purge(
        spark,
        given(match_files=files, version_lists=[(at(0).date(), ["14.9.1"])]),
        out_dir,
    )
    uncommitted_df = repartition_for_write(
        read_input(
            spark,
            given(match_files=[make_match_file("stopped", make_board(1, "c"))]),
            "match_files",
        )
    )
    stop_before_commit(
        lambda: get_lake_table(spark, out_dir).append(uncommitted_df), "match_files"
    )
    assert_same_rows(
        loading.stream_warehouse_load(spark, out_dir).select("match_id"), [("kept",)]
    )


def test_champ_items_reflect_warehouse_loads_upserts_and_rollover(
    spark, given, out_dir
):
    def write_match(match_id, day, item):
        return given(
            match_files=[
                make_match_file(
                    match_id, make_board(day + 1, unit("c", [item] * 4)), day=day
                )
            ]
        )

    def run_stream():
        return results.stream_champ_items(spark, out_dir, out_dir)

    daily_match_load(spark, write_match("a", 0, "Bell"), out_dir)
    assert_same_rows(run_stream(), [("c", "Bell", 4, 1.0)])
    daily_match_load(spark, write_match("b", 1, "Bell"), out_dir)
    assert_same_rows(run_stream(), [("c", "Bell", 8, 1.5)])
    Warehouse(spark, out_dir).merge_files(
        read_input(spark, write_match("a", 2, "Gong"), "match_files")
    )
    assert_same_rows(run_stream(), [("c", "Bell", 4, 2.0), ("c", "Gong", 4, 3.0)])
    Warehouse(spark, out_dir).clear()
    assert run_stream().isEmpty()


def test_batch_writes_form_only_for_affected_players(spark, tmp_path, out_dir):
    large_match = make_match_file(
        "crowd", *(make_board(1, puuid=f"p{i}") for i in range(50))
    )
    files = [large_match, make_match_file("one", make_board(8, puuid="p0"), day=1)]
    *_, form_df = run_incrementally(
        spark, results.stream_player_form, tmp_path, out_dir, files
    )
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out_dir}/player_form/data"
    )
    assert (form_df.count(), written_df.count()) == (50, 52)
