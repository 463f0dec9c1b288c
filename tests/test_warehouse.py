"""Check that loads, merges and exports are safe to rerun after an interruption at any point."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.cli import main
from matchlake.operators.naming import build_display_name_transform
from matchlake.plans.lookups.history import lookup_history
from matchlake.plans.lookups.name_tables import lookup_tables_load
from matchlake.plans.warehouse.audits import (
    warehouse_consistency_audit,
    warehouse_duplicate_repair,
)
from matchlake.plans.warehouse.backfill import backfill, backfill_with_resume
from matchlake.plans.warehouse.export import cloud_warehouse_export
from matchlake.plans.warehouse.load import daily_match_load
from matchlake.plans.warehouse.profiling import name_variants
from matchlake.plans.warehouse.relabel import warehouse_relabel
from matchlake.plans.warehouse.store import TableNames, Warehouse
from matchlake.plans.warehouse.upserts import unit_rarity_upsert, warehouse_match_upsert
from matchlake.sources.destination import Destination
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at, make_board, catalog, make_match_file, unit


def test_daily_load_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, out_dir, stop_before_commit
):
    daily_match_load(spark, awkward_dir, out_dir, days=["240330"])
    stop_before_commit(
        lambda: daily_match_load(spark, awkward_dir, out_dir), "traits_played_all"
    )
    daily_match_load(spark, awkward_dir, out_dir)
    assert_matches_sql(
        daily_match_load(spark, awkward_dir, out_dir, days=["240401"]),
        daily_match_load,
        awkward_dir,
    )


def test_daily_load_pads_incomplete_lobbies_and_uses_custom_table_names(
    spark, given, out_dir
):
    input_dir = given(
        match_files=[
            make_match_file("m", make_board(1, "c")),
            make_match_file("other_day", make_board(1, "d"), day=1),
        ]
    )
    loaded_df = daily_match_load(
        spark, input_dir, out_dir, ["240330"], TableNames("u", "t", "a", "r")
    )
    assert_same_rows(
        loaded_df.groupBy("target").count(), [("u", 1), ("t", 8), ("a", 8), ("r", 1)]
    )


@pytest.mark.parametrize(
    ("table", "nth"), [("augments_played_all", 3), ("load_log", 3)]
)
def test_backfill_resumes_after_last_logged_date(
    spark, awkward_dir, out_dir, stop_before_commit, table, nth
):
    files_df = read_input(spark, awkward_dir, "match_files")
    warehouse = Warehouse(spark, out_dir)
    stop_before_commit(
        lambda: backfill(
            files_df, warehouse, at(0).date(), at(9).date(), dates_per_step=3
        ),
        table,
        nth,
    )
    assert_same_rows(
        warehouse.load_log.read().select("ingest_date"),
        [(at(day).date(),) for day in range(3)],
    )
    logged_files = {
        path for path in warehouse.units.log.files() if "ingest_date=2024-03-30" in path
    }
    assert_matches_sql(
        backfill_with_resume(spark, awkward_dir, out_dir),
        backfill_with_resume,
        awkward_dir,
    )
    assert logged_files and logged_files <= set(warehouse.units.log.files())


@pytest.mark.parametrize("table", ["loaded_files", "traits_played_all"])
def test_newer_file_replaces_rows_from_interrupted_merge(
    spark, given, out_dir, stop_before_commit, table
):
    def merge(*files):
        warehouse.merge_files(
            read_input(spark, given(match_files=files), "match_files")
        )

    warehouse = Warehouse(spark, out_dir)
    merge(make_match_file("other", make_board(1, "kept")))
    stop_before_commit(
        lambda: merge(make_match_file("m", make_board(1, "stale"), day=1)), table
    )
    merge(make_match_file("m", make_board(1, "fresh"), day=2))
    assert_same_rows(
        warehouse.units.read().select("unit_name"), [("kept",), ("fresh",)]
    )


def test_rarity_upsert_ignores_older_records(spark, given, out_dir):
    for day, rarity in ((5, 4), (1, 2)):
        match_file = make_match_file(
            "m", make_board(1, unit("c", rarity=rarity)), day=day
        )
        merged_df = unit_rarity_upsert(spark, given(match_files=[match_file]), out_dir)
    assert_same_rows(merged_df, [("c", 4, at(5).date())])


def test_export_writes_each_day_once(spark, awkward_dir, out_dir):
    spark.sql("CREATE DATABASE hosted")
    for days in (["240330"], None, ["240401"]):
        counts_df = cloud_warehouse_export(
            spark, awkward_dir, out_dir, days, Destination("hosted", "orc")
        )
    assert_matches_sql(counts_df, cloud_warehouse_export, awkward_dir)
    assert_same_rows(
        spark.table("hosted.units_played_all").drop("day"),
        Warehouse(spark, out_dir).units.read(),
    )


def test_late_and_corrected_files_are_exported_exactly_once(spark, given, out_dir):
    def export(*files, days=None):
        cloud_warehouse_export(
            spark, given(match_files=files), out_dir, days, destination
        )
        return sorted(
            name
            for (name,) in destination.read(spark, "units_played_all")
            .select("unit_name")
            .collect()
        )

    destination = Destination.fresh(spark, "hosted")
    first_file = make_match_file("a", make_board(1, "first"))
    next_day_file = make_match_file("b", make_board(1, "next"), day=1)
    late_file = make_match_file(
        "c", make_board(1, "late"), day=1, file_name="c-240330.parquet"
    )
    corrected_file = make_match_file(
        "a", make_board(1, "corrected"), day=5, file_name=first_file["file_name"]
    )
    assert export(first_file, next_day_file) == ["first", "next"]
    assert export(first_file, next_day_file, late_file, days=["240330"]) == [
        "first",
        "late",
        "next",
    ]
    assert export(corrected_file) == ["corrected", "late", "next"]
    assert export(next_day_file | {"participants": []}) == ["corrected", "late"]


@pytest.mark.parametrize("days", [4, 40])
def test_rows_written_by_corrections_are_independent_of_history_size(
    spark, given, out_dir, days
):
    def merge_and_count_written_rows(files) -> int:
        existing_files = set(Path(out_dir).rglob("part-*.parquet"))
        warehouse.merge_files(
            read_input(spark, given(match_files=files), "match_files")
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(out_dir).rglob("part-*.parquet")) - existing_files
        )

    warehouse = Warehouse(spark, out_dir)
    merge_and_count_written_rows(
        [
            make_match_file(f"m{i}", make_board(1, "old", "old"), day=i // 10)
            for i in range(10 * days)
        ]
    )
    corrections = [
        make_match_file(f"m{i * days // 2}", make_board(1, "new"), day=50)
        for i in range(20)
    ]
    # Each match writes a data row and a marker to each of three tables, plus one ledger entry. Rarities add two rows.
    assert merge_and_count_written_rows(corrections) == 20 * 7 + 2
    expected = [("new", 20), ("old", 2 * (10 * days - 20))]
    assert_same_rows(
        read_input(spark, out_dir, "units_played_all").groupBy("unit_name").count(),
        expected,
    )
    main(["compact", warehouse.units.log.path])
    assert_same_rows(
        spark.read.parquet(*warehouse.units.log.files()).groupBy("unit_name").count(),
        expected,
    )


def test_relabel_applies_new_catalog_exactly_once_after_interruption(
    spark, given, out_dir, stop_before_commit
):
    old_names = [
        ("a", "Bell"),
        ("b", "Gong"),
        ("c", "Twin"),
        ("d", "Twin"),
        ("e", "Gone"),
    ]
    new_names = [
        ("a", "Gong"),
        ("b", "Drum"),
        ("c", "Left"),
        ("d", "Right"),
        ("raw", "Named"),
        ("Gone", "Not this"),
    ]
    input_dir = given(
        asset_catalogs=[
            catalog(endpoint, names, version)
            for endpoint in ("items", "traits")
            for names, version in ((old_names, "13.24.1"), (new_names, "14.10.1"))
        ],
        units_played_all=[
            ("m", 1, "Bell", 1, ["Bell", "Gong", None, "Twin", "Gone", "raw"])
        ]
        * 2,
        traits_played_all=[("m", 1, ["Bell"], [2])],
    )
    stop_before_commit(
        lambda: warehouse_relabel(spark, input_dir, out_dir), "traits_played_all", nth=2
    )
    expected = [("Bell", ["Gong", "Drum", None, "Twin", "Gone", "Named"])] * 2 + [
        (None, ["Gong"])
    ]
    for _ in range(2):
        assert_same_rows(
            warehouse_relabel(spark, input_dir, out_dir).select("unit_name", "names"),
            expected,
        )


def test_join_and_inline_name_lookups_match_for_flat_tables(spark, awkward_dir):
    names = [
        ("items", "Bell", "Anvil"),
        ("items", "Anvil", ""),
        ("champs", "Akali", "Ada"),
        ("traits", "Bo", "No"),
    ]
    names = spark.createDataFrame(names, ["endpoint", "id", "name"])
    units_df = read_input(spark, awkward_dir, "units_played_all")
    assert_same_rows(
        build_display_name_transform(names, inline_limit=0)(units_df),
        build_display_name_transform(names)(units_df),
    )


def test_duplicate_repair_preserves_legitimate_duplicate_units(spark, given):
    match_rows = [
        ("m", 1, "twin", 1, []),
        ("m", 1, "twin", 1, []),
        ("m", 1, "twin", 1, None),
    ]
    assert_same_rows(
        warehouse_duplicate_repair(spark, given(units_played_all=match_rows * 3)),
        [(*row, 3) for row in match_rows],
    )


def test_units_differing_only_by_items_are_not_treated_as_duplicate_load(spark, given):
    unit_rows = [("m", 1, "twin", 1, items) for items in ([], None, [None])]
    boards = [("m", i) for i in range(1, 9)]
    input_dir = given(
        units_played_all=unit_rows, traits_played_all=boards, augments_played_all=boards
    )
    assert warehouse_consistency_audit(spark, input_dir).isEmpty()
    assert_same_rows(
        warehouse_duplicate_repair(spark, input_dir), [(*row, 1) for row in unit_rows]
    )


def test_name_variants_normalizes_case_whitespace_and_unicode_but_not_accents(
    spark, given
):
    names = ["Zo\u00e9"] * 2 + ["Zoe\u0301", "ZO\u00c9", " Zo\u00e9", "Zoe", None]
    variants_df = name_variants(spark, given(augments_played_all=[("m", 1, names)]))
    assert_same_rows(
        variants_df, [("augment", name, 1, "Zo\u00e9", 2) for name in names[2:5]]
    )


def test_consistency_audit_reports_first_problem_per_match(spark, given):
    lobbies = {
        "sound": range(1, 9),
        "incomplete": range(1, 8),
        "repeated": range(1, 9),
        "mismatched": range(2, 10),
    }
    boards = [
        (match_id, placement)
        for match_id, placements in lobbies.items()
        for placement in placements
    ]
    input_dir = given(
        units_played_all=[
            (match_id, 1, "c", 1, []) for match_id in (*lobbies, "repeated", "missing")
        ],
        traits_played_all=[(*key, [], []) for key in boards],
        augments_played_all=[(*key, []) for key in boards],
    )
    problems_df = warehouse_consistency_audit(spark, input_dir).select(
        "match_id", "problem"
    )
    assert_same_rows(
        problems_df,
        [(name, name) for name in ("incomplete", "repeated", "mismatched", "missing")],
    )


def test_lookup_load_overwrites_previous_catalog(spark, given, out_dir):
    catalogs = [
        catalog("champs", [("c", "Old")]),
        catalog("items", [("i", "Neu")], "14.1.1", "de_DE"),
    ]
    input_dir = given(asset_catalogs=catalogs)
    lookup_tables_load(spark, input_dir, out_dir)
    assert_same_rows(
        lookup_tables_load(spark, input_dir, out_dir, "14.1.1", "de_DE"),
        [("items", "i", "Neu", "Other")],
    )


def test_lookup_history_is_independent_of_version_merge_order(spark, given, out_dir):
    names_by_version = {
        "14.9.1": [("a", "Bell"), ("b", "Cap")],
        "14.9.2": [("a", "Bell")],
        "14.10.1": [("a", "Gong"), ("b", "Cap")],
    }
    for version in ("14.9.1", "14.10.1", "14.9.2", "14.10.1"):
        history_df = lookup_history(
            spark,
            given(
                asset_catalogs=[catalog("items", names_by_version[version], version)]
            ),
            out_dir,
        )
    expected = [
        ("a", "14.9.1", "14.10.1", "Bell"),
        ("a", "14.10.1", None, "Gong"),
        ("b", "14.9.1", "14.9.2", "Cap"),
        ("b", "14.10.1", None, "Cap"),
    ]
    assert_same_rows(
        history_df.filter(F.col("endpoint") == "items").drop("locale", "endpoint"),
        expected,
    )
