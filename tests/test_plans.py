"""Tests for the query plan properties that jobs rely on to scale to large inputs."""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.operators.dedup import latest_files
from matchlake.operators.skew import skew_join
from matchlake.plans.analytics.champions import contested_champ_stats
from matchlake.plans.analytics.players import league_champ_stats
from matchlake.plans.collection.fetches import fetch_outcome_report
from matchlake.plans.lake.layout import repartition_for_write, get_lake_table
from matchlake.plans.lake.migration import read_legacy_lake
from matchlake.plans.lake.quality import find_misnamed_files
from matchlake.plans.lake.selection import daily_slice, latest_patch_only
from matchlake.plans.lake.views import lobby_seats, match_boards, units_played
from matchlake.plans.lookups.enrichment import clean_asset_ids
from matchlake.plans.marts.cube import build_champion_cube
from matchlake.plans.marts.intermediate import champ_items, trait_styles
from matchlake.plans.marts.staging import augments_played, champs_played
from matchlake.plans.warehouse.load import daily_match_load
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.json_objects import VALUES
from matchlake.sources.revisions import MergeOnReadTable
from tests.comparing import assert_same_rows
from tests.made_up import at, make_board, make_match_file


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures the physical plan as text (the final AQE plan after a `collect`)."""

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def spark_for_skew(spark_without_broadcasts):
    """Return a session in which AQE treats a partition of a few kilobytes as skewed."""
    session = spark_without_broadcasts.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    "job",
    [
        match_boards,
        lobby_seats,
        units_played,
        clean_asset_ids,
        champs_played,
        augments_played,
        trait_styles,
    ],
)
def test_unnesting_uses_single_scan_without_shuffle_or_python_udf(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_unused_nested_fields_are_pruned(spark, awkward_dir, out_dir, plan_of):
    get_lake_table(spark, out_dir).overwrite(
        repartition_for_write(read_input(spark, awkward_dir, "match_files").limit(3))
    )
    for input_dir in (awkward_dir, out_dir):
        files_df = read_match_files(
            spark, input_dir, "placement", "units.character_id", "units.tier"
        )
        (read_schema,) = re.findall(
            "ReadSchema: (.*participants.*)",
            plan_of(build_champion_cube(files_df), "formatted"),
        )
        assert (
            "array<struct<placement:int,units:array<struct<character_id:string,tier:int>>>>"
            in read_schema
        )
        assert "game_length" not in read_schema


@pytest.fixture
def lake_with_only(spark, given, out_dir):
    """Write a lake and corrupt every file outside the given partitions, so reading any other partition fails."""
    files = [
        make_match_file(f"m{day}", make_board(1, "c"), day=day) for day in range(4)
    ]
    files += [
        make_match_file(
            "late", make_board(1, "c"), day=3, file_name="late-240331.parquet"
        )
    ]
    files += [
        make_match_file("new", day=2, version="14.10"),
        make_match_file("casual", version="14.11", queue_id=1090),
    ]

    def write_lake(*partitions: str) -> str:
        lake = get_lake_table(spark, out_dir)
        for batch in (files[:4], files[4:]):
            lake.append(
                repartition_for_write(
                    read_input(spark, given(match_files=batch), "match_files")
                )
            )
        for path in lake.files():
            if not any(f"/{partition}/" in path for partition in partitions):
                Path(path).write_text("spoilt on purpose")
        return out_dir

    return write_lake


def test_daily_jobs_prune_partitions_and_include_late_upload(spark, lake_with_only):
    lake_dir = lake_with_only("ingest_date=2024-03-31", "ingest_date=2024-04-02")
    assert_same_rows(
        daily_slice(spark, lake_dir, at(1).date()).select("match_id"),
        [("m1",), ("late",)],
    )
    loaded_df = daily_match_load(spark, lake_dir, days=["240331"]).filter(
        "target = 'units_played_all'"
    )
    assert_same_rows(loaded_df.select("match_id"), [("m1",), ("late",)])


def test_older_patch_partitions_are_pruned(spark, lake_with_only):
    latest_df = latest_patch_only(
        spark, lake_with_only("patch=14.11.1", "patch=14.10.1")
    )
    assert_same_rows(latest_df.select("match_id", "patch"), [("new", "14.10.1")])


def test_legacy_files_use_one_pruned_scan_per_set_of_column_types(
    spark, tmp_path, plan_of
):
    for i, game_length in enumerate([1, 2, 3.5, 4.5]):
        pq.write_table(
            pa.table({"info.game_length": [game_length], f"unused{i}": [0]}),
            tmp_path / f"{i}.parquet",
        )
    plan = plan_of(read_legacy_lake(spark, str(tmp_path)))
    assert (
        plan.count("FileScan parquet") == 2
        and "unused" not in plan
        and "Arrow" not in plan
    )


def test_timestamps_have_parquet_statistics_for_data_skipping(spark, given, out_dir):
    lake = get_lake_table(spark, out_dir)
    lake.overwrite(
        repartition_for_write(
            read_input(spark, given(match_files=[make_match_file("m")]), "match_files")
        )
    )
    column = pq.read_metadata(*lake.files()).row_group(0).column(1)
    assert (column.path_in_schema, column.statistics.min) == ("uploaded_at", at(0, 0.5))


def test_file_deduplication_does_not_sort_or_shuffle_payloads(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        latest_files(read_input(spark, awkward_dir, "match_files"), "participants")
    )
    assert "LeftAnti" in plan and "Sort" not in plan and "hashpartitioning" not in plan


def test_merge_on_read_avoids_shuffle_for_small_revisions(spark, out_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = MergeOnReadTable(session, out_dir, ["id"])
    table.append(session.range(100_000))
    table.revise(session.range(1), outdated=session.range(3))
    assert table.read().count() == 99_998 and "hashpartitioning" not in plan_of(
        table.read()
    )


def test_champ_items_applies_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(champ_items(spark, awkward_dir))
    )


def test_contested_champ_stats_does_not_shuffle_by_match_and_unit(
    spark, awkward_dir, plan_of
):
    assert not re.search(
        r"Exchange \w+\(match_id#\d+, unit_name",
        plan_of(contested_champ_stats(spark, awkward_dir)),
    )


def test_valid_response_is_parsed_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(fetch_outcome_report(spark, awkward_dir)).count(f'{{"{VALUES}":[') == 1
    )


def test_skew_join_splits_hot_key(spark_for_skew, plan_of):
    key = F.when(F.col("id") < 10_000, 0).otherwise(F.col("id"))
    skewed_df = spark_for_skew.range(0, 30_000, 1, 24).select("id", key.alias("key"))
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "left"
    ).select("id", "count")
    assert_same_rows(
        joined_df.collect(), [(i, 10_000 if i < 10_000 else 1) for i in range(30_000)]
    )
    assert "skew=true" in plan_of(joined_df)


def test_find_misnamed_files_splits_skewed_match_key(spark_for_skew, plan_of):
    match_id = F.when(F.col("id") < 10_000, "hot").otherwise(
        F.concat(F.lit("held"), "id")
    )
    files_df = spark_for_skew.range(0, 30_000, 1, 24).select(
        F.md5(F.col("id").cast("string")).alias("file_name"), match_id
    )
    report_df = find_misnamed_files(files_df.toDF("file_name", "match_id"))
    assert len(report_df.collect()) == 30_000
    assert "skew=true" in plan_of(report_df)


def test_league_champ_stats_splits_skewed_player_key(spark_for_skew, given, plan_of):
    """Spark splits a skewed partition by map task, so the boards must be large enough to span several tasks."""

    def make_lobby(i):
        players = ("hot", f"p{i}-1", f"p{i}-2")
        return [
            make_board(1, sha256(f"{i}{puuid}".encode()).hexdigest(), puuid=puuid)
            for puuid in players
        ]

    input_dir = given(
        match_files=[make_match_file(f"m{i}", *make_lobby(i)) for i in range(30_000)],
        ladder_entries=[(at(-1).date(), "NA1", "master", "s", 1, 1, 1)],
        summoners=[("s", "NA1", "hot")],
    )
    report_df = league_champ_stats(spark_for_skew, input_dir)
    assert (
        sum(row.boards for row in report_df.collect() if row.league == "master")
        == 30_000
    )
    assert "skew=true" in plan_of(report_df)
