"""Tests for mart business rules, using inputs small enough to verify by hand."""

import pytest

from matchlake.plans.marts.build import warehouse_build
from matchlake.plans.marts.core import (
    augment_stats,
    champ_stats,
    sort_for_dashboard,
    trait_stats,
)
from matchlake.plans.marts.incremental import AugmentTotals, incremental_stats_merge
from matchlake.plans.marts.intermediate import board_champions, trait_zip_join
from matchlake.sources.inputs import read_input
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_board, make_match_file

UNITS = [
    ("m1", 1, "Akali", 2, ["Bell"]),
    ("m1", 1, "Akali", 2, ["Anvil", "Empty Bag", "Bell"]),
    ("m1", 6, "Akali", 3, None),
    ("m2", 2, "Akali", 1, ["Empty Bag", "Empty Bag"]),
    ("m2", 2, "Nameless", 1, []),
]


def test_champ_stats_deduplicates_and_excludes_units_with_only_empty_bags_or_no_cost(
    spark, given
):
    input_dir = given(units_played_all=UNITS, unit_rarity=[("Akali", 6)])
    assert_same_rows(
        champ_stats(spark, input_dir), [("K/DA Akali", 5, 3, 3.5, 50.0, 50.0, 2)]
    )


def test_two_rarities_with_same_cost_double_play_count(spark, given):
    input_dir = given(
        units_played_all=UNITS,
        unit_rarity=[("Akali", 2), ("Akali", 3), ("Akali", None)],
    )
    assert_same_rows(
        champ_stats(spark, input_dir).select("cost", "times_played"),
        [(3, 4), (None, 2)],
    )


def test_board_champions_merges_items_of_duplicate_units(spark, given):
    expected = [
        ("m1", 1, ("K/DA Akali", 2, ["Anvil", "Bell", "Bell"])),
        ("m1", 6, ("K/DA Akali", 3, [])),
        ("m2", 2, ("Nameless", 1, [])),
    ]
    assert_same_rows(board_champions(spark, given(units_played_all=UNITS)), expected)


def test_null_augments_have_average_placement_but_zero_play_count(spark, given):
    input_dir = given(
        augments_played_all=[("m", 3, ["A", None]), ("m", None, ["A"]), ("m", 1, None)]
    )
    assert_same_rows(
        augment_stats(spark, input_dir),
        [("A", 3.0, 50.0, 0.0, 2), (None, 3.0, None, None, 0)],
    )


def test_percentages_round_half_up(spark, given):
    input_dir = given(
        augments_played_all=[("m", 1, ["A"])] * 23 + [("m", 8, ["A"])] * 137
    )
    assert augment_stats(spark, input_dir).first().top_1_pct == 14.38


def test_duplicate_boards_cause_quadratic_join_fanout(spark, given):
    input_dir = given(traits_played_all=[("m", 1, ["Fog", "Loam"], [2])] * 3)
    assert_same_rows(trait_zip_join(spark, input_dir), [("Fog", 2, 9, 3)])


def test_dashboard_sorts_styles_ascending_from_bronze(spark, given):
    mart_df = trait_stats(
        spark, given(traits_played_all=[("m", 1, ["Fog"] * 4, [3, 0, 1, 2])])
    )
    assert [
        row.style for row in sort_for_dashboard(mart_df, "trait_stats").collect()
    ] == ["Bronze", "Silver", "Gold"]


def test_rebuild_overwrites_marts_and_registers_every_model(
    spark, given, awkward_dir, out_dir
):
    warehouse_build(spark, given(augments_played_all=[("m", 1, ["Gone"])]), out_dir)
    assert_matches_sql(
        warehouse_build(spark, awkward_dir, out_dir), warehouse_build, awkward_dir
    )
    staging = {
        "champs_played_all",
        "traits_played_all",
        "augments_played_all",
        "champ_costs",
    }
    intermediate = {"int_champs_played_all", "int_champ_items", "int_traits_all"}
    assert staging | intermediate <= {view.name for view in spark.catalog.listTables()}
    assert spark.sql("SELECT avg_tier FROM champ_stats").count() > 0


@pytest.mark.parametrize("loads", [1, 5])
def test_incremental_totals_are_independent_of_batch_boundaries(
    spark, awkward_dir, loads
):
    assert_matches_sql(
        incremental_stats_merge(spark, awkward_dir, loads=loads),
        incremental_stats_merge,
        awkward_dir,
    )


def test_upsert_keeps_latest_record_after_interruption_and_replay(
    spark, given, out_dir, stop_before_commit
):
    def make_batch(*files):
        return read_input(spark, given(match_files=files), "match_files")

    older_df = make_batch(
        make_match_file("m", make_board(1, augments=["A", "B"])),
        make_match_file("n", make_board(8, augments=["A"])),
    )
    newer_df = make_batch(make_match_file("m", make_board(3, augments=["A"]), day=1))
    mart = AugmentTotals(spark, out_dir)
    mart.merge(older_df)
    stop_before_commit(lambda: mart.merge(newer_df), "augment_ledger")
    for batch_df in (newer_df, newer_df, older_df):
        mart.merge(batch_df)
    assert_same_rows(
        mart.read().select("augment_id", "plays", "placement_sum", "top_4", "top_1"),
        [("A", 2, 11, 1, 0)],
    )
