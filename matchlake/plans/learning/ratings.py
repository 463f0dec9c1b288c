"""Champion (Bradley-Terry) and player (Elo) ratings from head-to-head placements."""

from itertools import takewhile
from operator import eq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.operators.bradley_terry import fit_strengths
from matchlake.operators.compositions import read_lineups
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.matchups import compute_head_to_head
from matchlake.operators.placement import sum_columns
from matchlake.operators.skew import skew_join
from matchlake.sources import schemas
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import Table, get_output_table
from matchlake.sources.workspace import checkpoint, staged

INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400

# Game days between full snapshots of the standings, which bounds the history each step has to read.
DAYS_PER_SNAPSHOT = 30
STANDING_SCHEMA = schemas.nullable_struct(
    puuid=schemas.STRING,
    games=schemas.LONG,
    gain=schemas.DOUBLE,
    game_date=schemas.DATE,
)


def compute_champion_strengths(lineups: DataFrame) -> DataFrame:
    """Return each champion's wins, losses and opponent-adjusted Bradley-Terry strength."""
    matchups = checkpoint(compute_head_to_head(lineups))
    totals = checkpoint(matchups.groupBy("name").agg(*sum_columns(["wins", "losses"])))
    return totals.join(fit_strengths(totals, matchups), "name").withColumnRenamed(
        "name", "unit_name"
    )


def compute_player_ratings(files: DataFrame, standings: Table) -> DataFrame:
    """Incrementally compute each player's game count and Elo rating in game date order.

    Each day depends on the previous one, so days run sequentially, each appending the standings of its players.
    The table metadata stores a checksum of each processed day's input. A run resumes from the first new or changed
    day, so late-arriving files are rated on the date the match was played.
    """
    boards = extract_placed_boards(
        files, utc_date("game_datetime").alias("game_date")
    ).dropna(subset=["game_date", "puuid"])
    placements = boards.groupBy("match_id", "game_date", "puuid").agg(
        F.min("placement").alias("placement")
    )
    standings.create(STANDING_SCHEMA)
    with staged(
        placements.hint("rebalance", "game_date"), "seats", partition_by=["game_date"]
    ) as placements:
        checksums = placements.groupBy(F.col("game_date").cast("string")).agg(
            F.bit_xor(F.xxhash64(*placements.columns))
        )
        input_days = sorted(map(list, checksums.collect()))
        processed_days = standings.notes().get("days", [])
        resume_index = len(list(takewhile(bool, map(eq, input_days, processed_days))))
        if resume_index < len(processed_days):
            standings.delete_where(
                F.col("game_date") >= processed_days[resume_index][0],
                days=processed_days[:resume_index],
            )
        for day_index in range(resume_index, len(input_days)):
            game_date = F.lit(input_days[day_index][0]).cast("date")
            updated = _update_ratings(
                placements.filter(F.col("game_date") == game_date),
                _get_latest_standings(standings),
                day_index % DAYS_PER_SNAPSHOT == 0,
            )
            standings.append(
                updated.withColumn("game_date", game_date),
                days=input_days[: day_index + 1],
            )
    return _get_latest_standings(standings).select(
        "puuid", "games", (INITIAL_RATING + F.col("gain")).alias("rating")
    )


def _get_latest_standings(standings: Table) -> DataFrame:
    """Return each player's latest standing from the last snapshot and subsequent daily updates."""
    snapshots = standings.notes().get("days", [])[::DAYS_PER_SNAPSHOT]
    recent = (
        standings.read().filter(F.col("game_date") >= snapshots[-1][0])
        if snapshots
        else standings.read()
    )
    return recent.groupBy("puuid").agg(
        F.max("games").alias("games"), F.max_by("gain", "games").alias("gain")
    )


def _update_ratings(
    placements: DataFrame, previous_standings: DataFrame, full_snapshot: bool
) -> DataFrame:
    """Score one day's lobbies in parallel and return standings for its players, or all players if `full_snapshot`."""
    player = F.struct(
        "puuid",
        "placement",
        *(F.zeroifnull(name).alias(name) for name in ("games", "gain"))
    )
    lobbies = (
        skew_join(placements, previous_standings, "puuid", "left")
        .groupBy("match_id")
        .agg(F.collect_list(player).alias("lobby"))
    )
    results_by_player = (
        lobbies.filter(F.size("lobby") > 1)
        .select("lobby", F.inline("lobby"))
        .groupBy("puuid")
    )
    updated = results_by_player.agg(
        (F.max("games") + F.count("*")).alias("games"),
        (F.max("gain") + F.sum(_elo_delta())).alias("gain"),
    )
    return (
        updated.union(previous_standings.join(updated, "puuid", "anti"))
        if full_snapshot
        else updated
    )


def _elo_delta() -> Column:
    """Return a player's Elo change against `lobby`, an array no larger than one document's participant list."""

    def add_residual(acc: Column, opponent: Column) -> Column:
        actual_score = (
            F.signum(opponent["placement"].cast("double") - F.col("placement")) + 1
        ) / 2
        return (
            acc
            + actual_score
            - 1 / (1 + F.pow(10, (opponent["gain"] - F.col("gain")) / ELO_SCALE))
        )

    return (
        F.aggregate("lobby", F.lit(0.0), add_residual)
        * ELO_K_FACTOR
        / (F.size("lobby") - 1)
    )


def champ_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion strength ratings from head-to-head placements."""
    return compute_champion_strengths(read_lineups(spark, data_dir))


def player_skill_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update player Elo ratings day by day from head-to-head placements, resuming from the stored standings."""
    standings = get_output_table(spark, "standings", out_dir, ["game_date"])
    return compute_player_ratings(
        read_match_files(spark, data_dir, "puuid", "placement"), standings
    )
