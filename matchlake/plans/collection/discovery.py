"""Build work lists of matches to fetch from the tracked players' match histories."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import is_on_dates, previous_day_epoch_range, utc_date
from matchlake.operators.days import collect_distinct_days
from matchlake.operators.ranking import get_top_k_per_group
from matchlake.operators.skew import skew_join
from matchlake.plans.collection.ladder import get_tracked_players, tracked_players
from matchlake.sources.answers import HTTP_OK
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table, get_output_table, overwrite_table

FIRST_PULL_MATCHES = 20
COVERAGE_STATES = ("on_time", "late", "fetched_only", "failed", "never_requested")


def with_run_date(listings: DataFrame) -> DataFrame:
    """Add the collection `run_date`, the day after the game. Listings with a null `started_at` are dropped."""
    return listings.filter(F.col("started_at").isNotNull()).withColumn(
        "run_date", F.date_add(utc_date("started_at"), 1)
    )


def discover_matches(
    ladder: DataFrame,
    summoners: DataFrame,
    listings: DataFrame,
    work_list: Table,
    run_dates: Sequence[date],
) -> None:
    """Write tracked players' matches from the day before each run, overwriting only the given run dates."""
    ladder = ladder.filter(F.col("snapshot_date").isin(*run_dates))
    listings = listings.filter(
        is_on_dates(
            "started_at", (run_date - timedelta(days=1) for run_date in run_dates)
        )
    )
    players = tracked_players(ladder, summoners).withColumnRenamed(
        "snapshot_date", "run_date"
    )
    player_matches = (
        with_run_date(listings).select("run_date", "puuid", "match_id").distinct()
    )
    by_match = player_matches.join(players, ["run_date", "puuid"]).groupBy(
        "run_date", "region_code", "match_id"
    )
    matches = by_match.agg(F.count("*").alias("tracked_players")).hint(
        "rebalance", "run_date"
    )
    work_list.replace_where(F.col("run_date").isin(*run_dates), matches)


def get_recent_matches(
    players: DataFrame,
    listings: DataFrame,
    matches_per_player: int = FIRST_PULL_MATCHES,
) -> DataFrame:
    """Select each player's latest matches and return one row per match, counting the players it was selected for."""
    player_listings = skew_join(
        listings.filter(F.col("started_at").isNotNull()), players, "puuid", "semi"
    )
    history = player_listings.groupBy("puuid", "match_id").agg(
        F.max("started_at").alias("started_at")
    )
    recent_matches = get_top_k_per_group(
        history,
        ["puuid"],
        [F.desc("started_at"), F.desc("match_id")],
        matches_per_player,
    )
    return recent_matches.groupBy("match_id").agg(
        F.max("started_at").alias("started_at"), F.count("*").alias("tracked_players")
    )


def coverage(listings: DataFrame, files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count listed matches in each ingestion state per game date.

    The three tables are unioned and aggregated by match in one pass, which avoids join fan-out from duplicate keys.
    """
    events = (
        listings.select("match_id", "started_at")
        .unionByName(files.select("match_id", "uploaded_at"), allowMissingColumns=True)
        .unionByName(
            fetches.select(
                "match_id", F.col("http_status").eqNullSafe(HTTP_OK).alias("answered")
            ),
            allowMissingColumns=True,
        )
    )
    matches = events.groupBy("match_id").agg(
        utc_date(F.min("started_at")).alias("game_date"),
        utc_date(F.min("uploaded_at")).alias("stored_on"),
        F.bool_or("answered").alias("answered"),
    )
    state = (
        F.when(F.datediff("stored_on", "game_date") >= 2, "late")
        .when(F.col("stored_on").isNotNull(), "on_time")
        .when(F.col("answered"), "fetched_only")
        .when(F.col("answered").isNotNull(), "failed")
        .otherwise("never_requested")
    )
    by_date = (
        matches.filter(F.col("game_date").isNotNull())
        .withColumn("state", state)
        .groupBy("game_date")
    )
    state_counts = (
        F.count_if(F.col("state") == name).alias(name) for name in COVERAGE_STATES
    )
    return by_date.agg(F.count("*").alias("listed"), *state_counts)


def daily_match_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return each run's work list of matches to fetch. `run_dates` defaults to all ladder snapshot dates."""
    work_list = get_output_table(spark, "daily_work_list", out_dir, ["run_date"])
    ladder = read_input(spark, data_dir, "ladder_entries")
    summoners = read_input(spark, data_dir, "summoners")
    run_dates = (
        collect_distinct_days(ladder, "snapshot_date")
        if run_dates is None
        else run_dates
    )
    discover_matches(
        ladder,
        summoners,
        read_input(spark, data_dir, "match_listings"),
        work_list,
        run_dates,
    )
    return work_list.read()


def first_pull_match_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the work list for the lake's initial load: each tracked player's last 20 matches."""
    players = get_tracked_players(
        read_input(spark, data_dir, "ladder_entries"),
        read_input(spark, data_dir, "summoners"),
    )
    return overwrite_table(
        get_recent_matches(players, read_input(spark, data_dir, "match_listings")),
        "first_work_list",
        out_dir,
    )


def day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's request window (the previous day in epoch seconds, inclusive) with listing and match counts."""
    by_run_date = with_run_date(read_input(spark, data_dir, "match_listings")).groupBy(
        "run_date"
    )
    counts = by_run_date.agg(
        F.count("*").alias("listings"),
        F.count_distinct("match_id").alias("match_count"),
    )
    start, end = previous_day_epoch_range("run_date")
    return counts.select(
        "run_date",
        start.alias("start_time"),
        end.alias("end_time"),
        "listings",
        "match_count",
    )


def discovery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of listed matches ingested on time, late or not at all, per game date."""
    return coverage(
        *(
            read_input(spark, data_dir, t)
            for t in ("match_listings", "match_files", "match_fetches")
        )
    )
