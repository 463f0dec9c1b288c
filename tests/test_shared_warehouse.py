"""Tests for loaders sharing one lake and warehouse, and for publishing marts to external readers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.plans.daily_run import daily_run_end_to_end
from matchlake.plans.lake.ingest import match_ingest_to_lake
from matchlake.plans.lake.migration import migrate_lake
from matchlake.plans.lake.quality import misfiled_matches
from matchlake.plans.marts.build import warehouse_build
from matchlake.plans.marts.publishing import dashboard_publish
from matchlake.plans.shared_run import shared_warehouse_run
from matchlake.plans.warehouse.backfill import backfill_with_resume
from matchlake.plans.warehouse.load import daily_match_load
from matchlake.plans.warehouse.upserts import warehouse_match_upsert
from matchlake.sources.destination import Destination
from matchlake.sources.inputs import read_input
from matchlake.streaming.loading import stream_match_ingest, stream_warehouse_load
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import (
    at,
    make_board,
    catalog,
    make_fetch,
    make_match_file,
    set_mtime,
    unit,
)


def make_single_board_match(match_id, placement, **kwargs):
    board = make_board(
        placement, unit("Ada", rarity=1), augments=["Wager"], traits=[("Fog", 3)]
    )
    return make_match_file(match_id, board, **kwargs)


def test_all_loaders_write_to_shared_directory(spark, given, tmp_path, out_dir):
    legacy_file = tmp_path / "old-240329.parquet"
    legacy_boards = make_single_board_match("old", 1)["participants"]
    pq.write_table(
        pa.table({"metadata.match_id": ["old"], "info.participants": [legacy_boards]}),
        legacy_file,
    )
    set_mtime(legacy_file, at(-1))
    migrate_lake(spark, str(tmp_path), out_dir)
    duplicate_fetches = [
        make_fetch(1, make_single_board_match("twice", 2, hour=1)),
        make_fetch(2, make_single_board_match("twice", 7, hour=2)),
    ]
    stream_match_ingest(spark, given(match_fetches=duplicate_fetches), out_dir)
    matches = [
        make_single_board_match("same_day", 3),
        make_single_board_match("daily", 4, day=1),
        make_single_board_match("fix", 5, day=1),
    ]
    fetches = [make_fetch(*fetch_args) for fetch_args in enumerate(matches, 3)]
    version_lists = [(at(day).date(), ["14.9.1"]) for day in (0, 1)]
    match_ingest_to_lake(
        spark, given(match_fetches=fetches, version_lists=version_lists), out_dir
    )
    assert misfiled_matches(spark, out_dir).isEmpty()

    def read_placements():
        return sorted(
            placement
            for _, placement, *_ in collect_rows(
                read_input(spark, out_dir, "units_played_all")
            )
        )

    backfill_log_df = backfill_with_resume(spark, out_dir, out_dir, last=at(0).date())
    assert_same_rows(
        backfill_log_df, [(at(-1).date(), 1, 1, 1, 1, 1), (at(0).date(), 3, 2, 2, 2, 2)]
    )
    daily_match_load(spark, out_dir, out_dir, days=["240331"])
    assert read_placements() == [1, 2, 3, 4, 5]
    warehouse_match_upsert(
        spark, given(match_files=[make_single_board_match("fix", 8, day=2)]), out_dir
    )
    assert read_placements() == [1, 2, 3, 4, 8]
    stream_warehouse_load(spark, out_dir, out_dir)
    daily_match_load(spark, out_dir, out_dir, days=["240331"])
    assert read_placements() == [1, 3, 4, 7, 8]

    dimension_keys = [("Ada", None, 2), ("Wager", None, None), ("Fog", "Gold", None)]
    marts_df = warehouse_build(spark, out_dir, f"{out_dir}/marts").drop("mart")
    assert_same_rows(marts_df, [(*key, 4.6, 60.0, 20.0, 5) for key in dimension_keys])


def test_shared_run_recovers_from_failure_in_each_load(
    spark, awkward_dir, out_dir, stop_before_commit
):
    def run():
        return shared_warehouse_run(spark, awkward_dir, out_dir)

    # Each attempt fails one stage later: backfill, daily load, upsert, stream.
    failure_points = {
        "traits_played_all": 2,
        "augments_played_all": 2,
        "unit_rarity": 2,
        "units_played_all": 3,
    }
    for table, nth in failure_points.items():
        stop_before_commit(run, table, nth)
    assert_matches_sql(run(), shared_warehouse_run, awkward_dir)
    rarities = collect_rows(read_input(spark, out_dir, "unit_rarity"))
    assert_matches_sql(run(), shared_warehouse_run, awkward_dir)
    assert_same_rows(read_input(spark, out_dir, "unit_rarity"), rarities)


def test_redelivery_with_same_name_and_timestamp_replaces_loaded_file(spark, given):
    input_dir = given(
        match_files=[make_single_board_match("m", 1, day=3)],
        match_files_later=[make_single_board_match("m", 6, day=3)],
    )
    assert_same_rows(
        shared_warehouse_run(spark, input_dir).select("placement"), [(6,)] * 3
    )


def test_external_readers_see_only_current_mart_after_two_daily_runs(
    spark, given, out_dir
):
    input_dir = given(
        match_fetches=[
            make_fetch(day, make_single_board_match(f"m{day}", 1 + 5 * day, day=day))
            for day in (0, 1)
        ],
        version_lists=[(at(day).date(), ["14.9.1"]) for day in (0, 1)],
        asset_catalogs=[catalog("augments", [("Wager", "Early Wager")])],
    )
    destination = Destination.fresh(spark, "dashboard")
    for day in (0, 1):
        daily_run_end_to_end(spark, input_dir, out_dir, [at(day).date()], destination)
    location = spark.catalog.getDatabase(destination.database).locationUri
    for mart_df in (
        spark.table(f"{destination.database}.augment_stats"),
        spark.read.parquet(f"{location}/augment_stats"),
    ):
        assert_same_rows(mart_df, [("Early Wager", 3.5, 50.0, 50.0, 2)])
    assert_same_rows(
        spark.read.parquet(f"{location}/augment_id_to_name"), [("Wager", "Early Wager")]
    )


def test_failed_publish_is_completed_by_next_run(spark, given, awkward_dir):
    destination = Destination.fresh(spark, "dashboard")
    corrupt_dir = given(augments_played_all=[("m", 1, ["Gone"])])
    with open(f"{corrupt_dir}/traits_played_all.parquet", "w") as file:
        file.write("spoilt on purpose")
    with pytest.raises(Exception, match="traits_played_all"):
        dashboard_publish(spark, corrupt_dir, destination=destination)
    assert_matches_sql(
        dashboard_publish(spark, awkward_dir, destination=destination),
        dashboard_publish,
        awkward_dir,
    )
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables(destination.database)
                if not table.isTemporary
            ]
        )
        == 9
    )
