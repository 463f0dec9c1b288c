import pytest

from matchlake.cli import main
from matchlake.plans.daily_run import daily_run_end_to_end
from matchlake.plans.lake.layout import get_lake_table
from matchlake.plans.lake.upkeep import lake_compaction
from matchlake.plans.lake.views import participants
from matchlake.plans.marts.core import augment_stats
from matchlake.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.made_up import at, make_board, catalog, make_fetch, make_match_file, unit

NEW_VERSION = "Version 14.10.1"
EXPECTED_FINAL_MART = [("Wager", 4.0, 50.0, 0.0, 2)]


@pytest.fixture
def three_days(given):
    """Build inputs where the patch changes on day two and a match is refetched with a different result on day three."""

    def make_participant(placement):
        return make_board(
            placement,
            unit("AB10_Akali", rarity=4),
            augments=["AB_Wager"],
            traits=[("Set10_Fog", 1)],
        )

    files = [
        make_match_file("old", make_participant(8)),
        make_match_file("again", make_participant(1), day=1, version=NEW_VERSION),
        make_match_file("once", make_participant(6), day=1, version=NEW_VERSION),
        make_match_file("again", make_participant(2), day=2, version=NEW_VERSION),
    ]
    return given(
        match_fetches=[make_fetch(i, file) for i, file in enumerate(files)],
        version_lists=[
            (at(day).date(), [patch])
            for day, patch in enumerate(["14.9.1", "14.10.1", "14.10.1"])
        ],
        asset_catalogs=[
            catalog("augments", [("AB_Wager", "Wager")]),
            catalog("champs", [("AB10_Akali", "Akali")]),
        ],
    )


def test_incremental_runs_match_backfill_and_old_date_rerun_does_not_roll_back(
    spark, three_days, out_dir
):
    marts = [
        daily_run_end_to_end(spark, three_days, out_dir, [at(day).date()])
        for day in (0, 1, 2, 0)
    ]
    assert_same_rows(marts[0], [("Wager", 8.0, 0.0, 0.0, 1)])
    for mart in (marts[2], marts[3], daily_run_end_to_end(spark, three_days)):
        assert_same_rows(mart, EXPECTED_FINAL_MART)
    assert_same_rows(
        get_lake_table(spark, out_dir).read().select("patch").distinct(), [("14.10.1",)]
    )
    champions = Table(spark, f"{out_dir}/marts/champ_stats").read()
    assert_same_rows(champions, [("K/DA Akali", 4, 1, 4.0, 50.0, 0.0, 2)])


@pytest.mark.parametrize(
    "table",
    [
        "match_files",
        "quarantine",
        "champ_id_to_name",
        "units_played_all",
        "trait_stats",
    ],
)
def test_restart_after_any_stage_produces_same_marts(
    spark, three_days, out_dir, stop_before_commit, table
):
    stop_before_commit(lambda: daily_run_end_to_end(spark, three_days, out_dir), table)
    assert_same_rows(
        daily_run_end_to_end(spark, three_days, out_dir), EXPECTED_FINAL_MART
    )


def test_cli_runs_single_date_and_lists_mart_files(spark, three_days, out_dir, capsys):
    main(
        [
            "daily_run_end_to_end",
            three_days,
            "--out-dir",
            out_dir,
            "--run-dates",
            "2024-03-30",
        ]
    )
    assert "Wager" in capsys.readouterr().out
    main(["files", f"{out_dir}/marts/augment_stats"])
    assert_same_rows(
        spark.read.parquet(*capsys.readouterr().out.split()),
        [("Wager", 8.0, 0.0, 0.0, 1)],
    )


def test_downstream_jobs_read_daily_run_lake_and_warehouse(spark, three_days, out_dir):
    daily_run_end_to_end(spark, three_days, out_dir)
    lake_compaction(spark, out_dir, out_dir)
    assert_same_rows(augment_stats(spark, out_dir), EXPECTED_FINAL_MART)
    assert_same_rows(
        participants(spark, out_dir).select("match_id"),
        [("again",), ("again",), ("once",)],
    )
    assert_same_rows(
        get_lake_table(spark, out_dir).read().select("fetch_id"), [(1,), (2,), (3,)]
    )


def test_cli_saves_result_to_directory_or_table(spark, given, out_dir):
    for placement in (8, 1):
        data_dir = given(augments_played_all=[("m", placement, ["Wager"])])
        main(["augments_played", data_dir, "--save-table", "saved_picks"])
    main(["augments_played", data_dir, "--save", out_dir])
    for saved_df in (spark.table("saved_picks"), spark.read.parquet(out_dir)):
        assert_same_rows(saved_df, [("m", 1, "Wager")])


def test_cli_runs_sql_against_models(spark, given, capsys):
    data_dir = given(units_played_all=[("m", 1, "Akali", 2, ["Bell"])])
    main(
        [
            "sql",
            data_dir,
            "--query",
            "SELECT champion.name, champion.items FROM int_champs_played_all",
        ]
    )
    assert "|K/DA Akali|[Bell]|" in capsys.readouterr().out
