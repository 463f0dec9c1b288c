"""Player-level and league-level analytics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values
from matchlake.functions.dates import utc_date
from matchlake.operators.asof import with_next_event
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.placement import (
    TOTAL_COLUMNS,
    is_top_4,
    placement_metric_exprs,
    percent,
    placement_total_exprs,
)
from matchlake.operators.popularity import compute_champion_totals, compute_pick_rates
from matchlake.operators.skew import skew_join
from matchlake.plans.collection.ladder import with_puuid
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.workspace import checkpoint

# A ladder entry determines a player's league on its snapshot date and for this many days afterwards.
ENTRY_VALID_DAYS = 7

# A player counts as returning if their next game starts within this interval of the current game's start.
RETURN_WINDOW = timedelta(hours=24)


def compute_player_stats(files: DataFrame) -> DataFrame:
    """Compute each player's placement stats, last game time and most played champion.

    Every board is also counted under a null champion, so one pass produces player totals and per-champion counts.
    """
    boards = extract_placed_boards(files, "game_datetime").filter(
        F.col("puuid").isNotNull()
    )
    champions = F.array_append(distinct_values("units.character_id"), F.lit(None))
    picks = boards.withColumn("champion", F.explode(champions))
    totals = picks.groupBy("puuid", "champion").agg(
        *placement_total_exprs(), F.max("game_datetime").alias("last_played")
    )

    is_total_row = F.col("champion").isNull()
    players = totals.groupBy("puuid").agg(
        *(
            F.max(F.when(is_total_row, F.col(name))).alias(name)
            for name in (*TOTAL_COLUMNS, "last_played")
        ),
        F.min(
            F.when(
                ~is_total_row,
                F.struct((-F.col("plays")).alias("rank"), "champion", "plays"),
            )
        ).alias("favourite"),
    )
    return players.select(
        "puuid",
        F.col("plays").alias("boards"),
        *placement_metric_exprs().values(),
        "last_played",
        F.col("favourite.champion").alias("favourite_champ"),
        F.zeroifnull("favourite.plays").alias("favourite_boards"),
    )


def compute_next_game_stats(files: DataFrame) -> DataFrame:
    """Compute the player return rate within `RETURN_WINDOW` and next-game results per placement."""
    games = extract_placed_boards(files, "game_datetime").select(
        "puuid", "game_datetime", "match_id", "placement"
    )
    games = checkpoint(games.dropna())
    probes = games.select(
        "puuid",
        "placement",
        (F.col("game_datetime") + timedelta(microseconds=1)).alias("after"),
    )
    with_next_game = with_next_event(
        probes, games, "puuid", "after", "game_datetime", "match_id", "placement"
    )
    next_placement = F.when(
        F.col("event.game_datetime") < F.col("after") + RETURN_WINDOW,
        F.col("event.placement"),
    )
    return_count = F.count(next_placement)
    return with_next_game.groupBy("placement").agg(
        F.count("*").alias("games"),
        return_count.alias("next_games"),
        percent(return_count, F.count("*")).alias("return_pct"),
        F.avg(next_placement).alias("next_avg_placement"),
        percent(F.count_if(is_top_4(next_placement)), return_count).alias(
            "next_top_4_pct"
        ),
    )


def resolve_daily_leagues(ladder: DataFrame, summoners: DataFrame) -> DataFrame:
    """Return (puuid, game_date, league) from the latest valid ladder entry, breaking ties by highest league.

    Exploding each entry to one row per day until it expires or is superseded (usually one day) turns a board's
    as-of lookup into an equi-join. Each player's window partition has at most one row per day and league.
    """
    entries = (
        with_puuid(ladder, summoners)
        .select("puuid", "snapshot_date", "league")
        .distinct()
    )
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy("puuid").orderBy("snapshot_date", F.desc("league"))
    )
    intervals = entries.withColumn(
        "days",
        F.least(F.datediff(next_date, "snapshot_date"), F.lit(ENTRY_VALID_DAYS + 1)),
    )
    daily_entries = intervals.select(
        "puuid",
        "snapshot_date",
        F.posexplode(F.array_repeat("league", "days")).alias("age", "league"),
    )
    return daily_entries.select(
        "puuid", F.date_add("snapshot_date", "age").alias("game_date"), "league"
    )


def compute_league_stats(
    files: DataFrame, ladder: DataFrame, summoners: DataFrame
) -> DataFrame:
    """Compute champion stats grouped by the player's league as of the game date."""
    boards = extract_placed_boards(files, utc_date("game_datetime").alias("game_date"))
    with_league = skew_join(
        boards, resolve_daily_leagues(ladder, summoners), ["puuid", "game_date"], "left"
    )
    return compute_pick_rates(
        compute_champion_totals(with_league.fillna({"league": "untracked"}), "league"),
        "league",
    )


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's placement stats and most played champion."""
    return compute_player_stats(
        read_match_files(spark, data_dir, "puuid", "placement", "units.character_id")
    )


def next_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player retention and next-game performance by placement."""
    return compute_next_game_stats(
        read_match_files(spark, data_dir, "puuid", "placement")
    )


def league_champ_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion pick rates and average placements per league."""
    files = read_match_files(
        spark, data_dir, "puuid", "placement", "units.character_id"
    )
    ladder = read_input(spark, data_dir, "ladder_entries")
    summoners = read_input(spark, data_dir, "summoners")
    return compute_league_stats(files, ladder, summoners)
