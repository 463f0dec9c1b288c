"""Tests for the output, failure recovery and idempotency of the collection and lake jobs."""

from datetime import timedelta
from os.path import getsize
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.plans.collection.discovery import daily_match_discovery
from matchlake.plans.collection.fetches import fetch_retry_backlog
from matchlake.plans.lake import upkeep
from matchlake.plans.lake.ingest import match_ingest_to_lake, get_quarantine_table
from matchlake.plans.lake.layout import (
    repartition_for_write,
    get_lake_table,
    with_layout,
)
from matchlake.plans.lake.migration import migrate_lake
from matchlake.plans.lake.quality import (
    dedup_matches,
    match_validation,
    misfiled_matches,
)
from matchlake.plans.lake.reclaim import storage_reclaim
from matchlake.plans.lake.rollover import patch_rollover, get_patch_state
from matchlake.plans.warehouse.store import Warehouse
from matchlake.sources.inputs import read_input
from matchlake.sources.schemas import MATCH_FILE_SCHEMA
from matchlake.sources.storage import Storage
from matchlake.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at, make_board, make_fetch, make_match_file, unit


def stored(spark, base_dir, table_name):
    return Table(spark, f"{base_dir}/{table_name}").read()


def test_discovery_rerun_overwrites_only_requested_date(spark, given, out_dir):
    player_inputs = {
        "ladder_entries": [
            (at(day).date(), "NA1", "challenger", "s", 1, 1, 1) for day in (1, 2)
        ],
        "summoners": [("s", "NA1", "p")],
    }
    listings = [("p", "first", at(0), at(1)), ("p", "second", at(1), at(2))]
    daily_match_discovery(
        spark, given(**player_inputs, match_listings=listings), out_dir
    )
    rerun_df = daily_match_discovery(
        spark, given(**player_inputs), out_dir, run_dates=[at(2).date()]
    )
    assert_same_rows(rerun_df, [(at(1).date(), "NA1", "first", 1)])


def test_retry_list_contains_only_retryable_matches(spark, given, out_dir):
    fetches = [
        (i, f"m{status}", at(0), status, None)
        for i, status in enumerate((200, 403, 429, 500, 503))
    ]
    fetch_retry_backlog(spark, given(match_fetches=fetches), out_dir)
    assert_same_rows(stored(spark, out_dir, "retry_work_list"), [("m429",), ("m500",)])


def test_ingest_preserves_documents_and_quarantines_bad_responses(
    spark, given, out_dir
):
    file = make_match_file(
        "m",
        make_board(
            1, unit("c", ["i", None]), puuid="p", augments=["a"], traits=[("t", 2)]
        ),
        None,
    )
    fetches = [
        make_fetch(1, file),
        (2, "x", at(0), 429, "slow down"),
        (3, "y", at(0), 200, "{"),
    ]
    input_dir = given(
        match_fetches=fetches,
        match_files=[file],
        version_lists=[(at(0).date(), ["14.9.1"])],
    )
    match_ingest_to_lake(spark, input_dir, out_dir)
    lake = get_lake_table(spark, out_dir)
    quarantined_df = get_quarantine_table(spark, out_dir).read()
    assert_same_rows(
        lake.read().select(*MATCH_FILE_SCHEMA.names),
        read_input(spark, input_dir, "match_files"),
    )
    assert all("/patch=14.9.1/ingest_date=2024-03-30/" in path for path in lake.files())
    assert_same_rows(
        quarantined_df.select("reason", "body"),
        [("retryable", "slow down"), ("unreadable", "{")],
    )


def test_dedup_preserves_every_file_not_listed_as_dropped(spark, awkward_dir, out_dir):
    dedup_matches(spark, awkward_dir, out_dir)
    dropped_df = stored(spark, out_dir, "dropped_files")
    expected_df = read_input(spark, awkward_dir, "match_files").join(
        dropped_df, "file_name", "anti"
    )
    assert_same_rows(
        stored(spark, out_dir, "distinct_matches").select(*MATCH_FILE_SCHEMA.names),
        expected_df,
    )


def test_refetch_list_contains_each_missing_match_once(spark, given, out_dir):
    file_names = ("a-1.parquet", "lost-1.parquet", "lost-2.parquet", "b-9.parquet")
    files = [make_match_file("a", file_name=name) for name in file_names] + [
        make_match_file("b")
    ]
    misfiled_matches(spark, given(match_files=files), out_dir)
    assert_same_rows(stored(spark, out_dir, "refetch_work_list"), [("lost",)])


def test_validation_classifies_every_file_exactly_once(spark, sample_dir, out_dir):
    invalid_df = (
        match_validation(spark, sample_dir, out_dir).select("file_name").distinct()
    )
    checked_df = stored(spark, out_dir, "checked_files")
    assert_same_rows(
        checked_df.select(*MATCH_FILE_SCHEMA.names),
        read_input(spark, sample_dir, "match_files"),
    )
    assert_same_rows(
        checked_df.filter(F.col("verdict") != "valid").select("file_name"), invalid_df
    )


def test_in_place_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, awkward_dir, out_dir
):
    upkeep.lake_compaction(spark, awkward_dir, out_dir)
    lake = get_lake_table(spark, out_dir)
    upkeep.compact(lake.read(), lake, documents_per_file=5)
    assert_same_rows(
        lake.read().select(*MATCH_FILE_SCHEMA.names),
        read_input(spark, awkward_dir, "match_files"),
    )
    assert all(
        1 <= row.output_files <= 1 + row.documents / 5
        for row in upkeep.build_partition_inventory(lake).collect()
    )


def test_compaction_does_not_commit_on_data_loss(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(
        upkeep, "with_layout", lambda df: with_layout(df.filter("queue_id = 1100"))
    )
    with pytest.raises(RuntimeError, match="changed the lake"):
        upkeep.lake_compaction(spark, awkward_dir, out_dir)
    assert not get_lake_table(spark, out_dir).exists()


def populate_lake(spark, data_dir, out_dir):
    get_lake_table(spark, out_dir).overwrite(
        repartition_for_write(read_input(spark, data_dir, "match_files"))
    )


@pytest.mark.parametrize("existing", [True, False])
def test_retention_sweep_has_inclusive_cutoff_and_is_idempotent(
    spark, given, out_dir, existing
):
    offsets = {"old": (0, 1), "exactly": (1, 2), "nearly": (1, 2.001), "new": (3, 2)}
    input_dir = given(
        match_files=[
            make_match_file(name, day=day, hour=hour)
            for name, (day, hour) in offsets.items()
        ]
    )
    if existing:
        populate_lake(spark, input_dir, out_dir)
    first_df, second_df = (
        upkeep.raw_retention_sweep(
            spark, input_dir, out_dir, at(3, 2), timedelta(days=2)
        )
        for _ in range(2)
    )
    assert_same_rows(
        get_lake_table(spark, out_dir).read().select("match_id"),
        [("nearly",), ("new",)],
    )
    assert [
        sum(row.files_expired for row in report_df.collect())
        for report_df in (first_df, second_df)
    ] == [2, 0]


@pytest.mark.parametrize(
    ("table", "nth", "existing"),
    [
        ("traits_played_all", 2, True),
        ("match_files", 2, True),
        ("match_files", 3, False),
        ("purged_files", 3, False),
    ],
)
def test_interrupted_rollover_completes_on_restart(
    spark, given, out_dir, stop_before_commit, table, nth, existing
):
    files = [
        make_match_file(f"m{day}", make_board(1, "c"), day=day, hour=0)
        for day in range(4)
    ]
    version_lists = [
        (at(day).date(), [patch])
        for day, patch in enumerate(["14.9.1", "14.9.1", "14.10.1", "14.10.1"])
    ]
    input_dir = given(match_files=files, version_lists=version_lists)
    if existing:
        populate_lake(spark, input_dir, out_dir)
    Warehouse(spark, out_dir).merge_files(read_input(spark, input_dir, "match_files"))
    stop_before_commit(lambda: patch_rollover(spark, input_dir, out_dir), table, nth)
    patch_rollover(spark, input_dir, out_dir)
    lake = get_lake_table(spark, out_dir)
    version = lake.version()
    assert_matches_sql(
        patch_rollover(spark, input_dir, out_dir), patch_rollover, input_dir
    )
    assert (get_patch_state(lake), lake.version()) == (
        ("14.10.1", at(2).date()),
        version,
    )
    assert_same_rows(lake.read().select("match_id"), [("m2",), ("m3",)])
    assert all(
        table.read().isEmpty() for table in Warehouse(spark, out_dir).tables.values()
    )


def list_data_files(directory) -> set[str]:
    return {str(path) for path in Path(directory).rglob("part-*.parquet")}


@pytest.fixture
def two_patches(given):
    files = [
        make_match_file(f"m{day}", make_board(1, "c", "d"), day=day)
        for day in (-40, 0, 1, 2)
    ]
    return given(match_files=files, version_lists=[(at(2).date(), ["14.10.1"])])


def test_rollover_populates_tables_and_reports_purged_rows(spark, two_patches, out_dir):
    (report,) = patch_rollover(spark, two_patches, out_dir).collect()
    lake = get_lake_table(spark, out_dir)
    units = Warehouse(spark, out_dir).units.log
    assert (
        lake.read(1).count(),
        report.files_purged,
        lake.read().count(),
        report.files_held,
    ) == (4, 3, 1, 1)
    assert (units.read(units.version() - 1).count(), units.read().count()) == (8, 0)


def test_retention_sweep_populates_lake_and_reports_expired_rows(
    spark, two_patches, out_dir
):
    expired_count = sum(
        row.files_expired
        for row in upkeep.raw_retention_sweep(spark, two_patches, out_dir).collect()
    )
    lake = get_lake_table(spark, out_dir)
    assert (
        lake.read(1).count(),
        expired_count,
        lake.read().count(),
        len(lake.retired_files()),
    ) == (4, 1, 3, 1)


@pytest.mark.parametrize("job", [patch_rollover, upkeep.raw_retention_sweep])
def test_purge_vacuums_output_on_request_and_preserves_input(
    spark, two_patches, out_dir, job
):
    report_df = job(spark, two_patches, out_dir, free=True)
    lake = get_lake_table(spark, out_dir)
    assert_matches_sql(report_df, job, two_patches)
    assert list_data_files(lake.path) == set(lake.files()) and not list_data_files(
        f"{out_dir}/units_played_all"
    )
    assert read_input(spark, two_patches, "match_files").count() == 4


def test_files_from_other_runs_are_listed_but_not_deleted(spark, two_patches, out_dir):
    other_run_dir = (
        f"{out_dir}/match_files/data/write=earlier/patch=1.1.1/ingest_date=2020-01-01"
    )
    spark.range(1).coalesce(1).write.parquet(other_run_dir)
    upkeep.raw_retention_sweep(spark, two_patches, out_dir, free=True)
    assert (
        set(get_lake_table(spark, out_dir).retired_files())
        == list_data_files(other_run_dir)
        != set()
    )
    with pytest.raises(ValueError, match="this run"):
        Storage(spark, out_dir).remove(other_run_dir)


@pytest.mark.parametrize(
    ("table", "nth"),
    [("traits_played_all", 2), ("storage_use", 2), ("units_played_all", 3)],
)
def test_interrupted_reclaim_completes_on_restart(
    spark, two_patches, out_dir, stop_before_commit, table, nth
):
    stop_before_commit(lambda: storage_reclaim(spark, two_patches, out_dir), table, nth)
    report_df = (
        storage_reclaim(spark, two_patches, out_dir)
        .groupBy("stage")
        .pivot("table_name")
        .sum("rows_on_disk")
    )
    assert_same_rows(
        report_df,
        [("filled", 4, 4, 4, 8), ("expired", 4, 3, 4, 8), ("rolled_over", 1, 1, 1, 2)],
    )


def test_disk_usage_matches_live_table_data_after_reclaim(spark, data_dir, out_dir):
    report_df = (
        storage_reclaim(spark, data_dir, out_dir)
        .filter("stage = 'rolled_over'")
        .drop("stage")
    )
    tables = {"lake": get_lake_table(spark, out_dir)} | Warehouse(
        spark, out_dir
    ).storage
    table_sizes = {
        name: (table.read().count(), sum(map(getsize, table.files())))
        for name, table in tables.items()
    }
    assert_same_rows(
        report_df,
        [(name, *table_sizes[name]) for name in table_sizes if name != "unit_rarity"],
    )


def test_reclaim_reports_zero_counts_for_empty_input(spark, empty_dir):
    assert_same_rows(
        storage_reclaim(spark, empty_dir).select("rows_on_disk"), [(0,)] * 12
    )


def test_migration_unifies_inferred_schemas_of_legacy_files(spark, tmp_path, out_dir):
    participant = {
        "level": 9,
        "units": [{"tier": 2, "itemNames": ["i"], "character_id": "c"}],
        "placement": 1,
        "augments": [],
    }
    legacy_files = {
        "a-240330.parquet": {
            "metadata.match_id": "a",
            "info.game_length": 2150,
            "info.participants": [participant],
        },
        "b-240330.parquet": {
            "metadata.match_id": "b",
            "info.game_length": 0.5,
            "info.participants": [],
        },
        "c-240330.parquet": {
            "metadata.match_id": "c",
            "info.game_length": None,
            "info.game_datetime": 1711756800000,
        },
    }
    for name, row in legacy_files.items():
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / name)
    migrated_df = migrate_lake(spark, str(tmp_path), out_dir)
    expected = [
        (
            "a-240330.parquet",
            2150.0,
            None,
            [(None, 1, None, None, [], None, [("c", ["i"], None, 2)])],
        ),
        ("b-240330.parquet", 0.5, None, []),
        ("c-240330.parquet", None, at(0), None),
    ]
    assert migrated_df.schema == MATCH_FILE_SCHEMA
    assert_same_rows(
        migrated_df.select("file_name", "game_length", "game_datetime", "participants"),
        expected,
    )


def test_migration_by_run_date_is_incremental_and_idempotent(spark, tmp_path, out_dir):
    for name, game_length in (("a-240330", 1), ("b-240331", 2.5), ("c-240401", 3)):
        pq.write_table(
            pa.Table.from_pylist([{"info.game_length": game_length}]),
            tmp_path / f"{name}.parquet",
        )
    for day in (0, 1, 0):
        migrate_lake(spark, str(tmp_path), out_dir, at(day).date())
    assert_same_rows(
        read_input(spark, out_dir, "match_files").select("game_length"),
        [(1.0,), (2.5,)],
    )
