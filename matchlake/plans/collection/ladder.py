"""Ladder reports: tracked top-league players, roster changes, league cutoffs and crawl depth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import game
from matchlake.operators.graphs import nearest_sources
from matchlake.operators.percentiles import compute_exact_percentiles
from matchlake.sources.inputs import read_input, read_match_files
from matchlake.sources.workspace import checkpoint

# A summoner id is only unique within its region.
ACCOUNT_KEY = ["region_code", "summoner_id"]


def with_puuid(ladder: DataFrame, summoners: DataFrame) -> DataFrame:
    """Add the global player id to ladder entries, dropping entries with no matching account."""
    return ladder.join(summoners.select(*ACCOUNT_KEY, "puuid").distinct(), ACCOUNT_KEY)


def tracked_players(ladder: DataFrame, summoners: DataFrame) -> DataFrame:
    """Return the distinct (snapshot_date, region_code, puuid) rows in the tracked leagues."""
    tracked = ladder.filter(F.col("league").isin(*game.TRACKED_LEAGUES))
    return (
        with_puuid(tracked, summoners)
        .select("snapshot_date", "region_code", "puuid")
        .distinct()
    )


def get_tracked_players(ladder: DataFrame, summoners: DataFrame) -> DataFrame:
    """Return the distinct puuids tracked in each region's latest snapshot."""
    latest_dates = ladder.groupBy("region_code").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_entries = ladder.join(latest_dates, ["region_code", "snapshot_date"], "semi")
    return tracked_players(latest_entries, summoners).select("puuid").distinct()


def detect_roster_changes(ladder: DataFrame) -> DataFrame:
    """Return one row per player and snapshot where the league differs from the region's previous snapshot.

    Each entry is unpivoted into `new_league` on its own date and `old_league` on the region's next snapshot date,
    so a single aggregation detects entries, league changes and exits. League names sort from best to worst.
    """
    snapshot_dates = ladder.select("region_code", "snapshot_date").distinct()
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy("region_code").orderBy("snapshot_date")
    )
    entries = ladder.join(
        snapshot_dates.withColumn("next_date", next_date),
        ["region_code", "snapshot_date"],
    )
    unpivot_expr = F.stack(
        F.lit(2),
        "snapshot_date",
        F.lit(None),
        "league",
        "next_date",
        "league",
        F.lit(None),
    )
    leagues = (
        entries.select(
            *ACCOUNT_KEY,
            unpivot_expr.alias("snapshot_date", "old_league", "new_league")
        )
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy(*ACCOUNT_KEY, "snapshot_date")
        .agg(
            F.min("old_league").alias("old_league"),
            F.min("new_league").alias("new_league"),
        )
    )
    old = F.col("old_league")
    new = F.col("new_league")
    change = (
        F.when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "promoted")
        .otherwise("demoted")
    )
    return leagues.filter(~old.eqNullSafe(new)).withColumn("change_type", change)


def compute_league_cutoffs(ladder: DataFrame) -> DataFrame:
    """Compute league point statistics per snapshot, region and league, with the cutoff change since the last snapshot.

    The cutoff is the minimum. Duplicate entries for a player are resolved by best league, then highest points.
    """
    group_keys = ["snapshot_date", "region_code", "league"]
    entries = ladder.dropna(subset=["league_points"]).withColumn(
        "lowness", -F.col("league_points").cast("bigint")
    )
    best = F.min(F.struct("league", "lowness", "league_points")).alias("best")
    players = (
        entries.groupBy("snapshot_date", *ACCOUNT_KEY)
        .agg(best)
        .select("snapshot_date", "region_code", "best.*")
    )
    points = F.col("league_points").cast("bigint")
    percentiles = compute_exact_percentiles(
        players, group_keys, points, cutoff_points=0, median_points=50, top_points=100
    )
    previous_cutoff = F.lag("cutoff_points").over(
        Window.partitionBy("region_code", "league").orderBy("snapshot_date")
    )
    league_stats = percentiles.withColumnsRenamed(
        {"count": "players", "mean": "avg_points"}
    )
    return league_stats.withColumn(
        "cutoff_change", F.col("cutoff_points") - previous_cutoff
    )


def compute_crawl_depth(files: DataFrame, seed_players: DataFrame) -> DataFrame:
    """Compute each player's hop count to the nearest seed player in the graph of shared lobbies."""
    participants = files.select(
        F.col("match_id").alias("group"), F.explode("participants.puuid").alias("node")
    )
    lobbies = checkpoint(participants.filter(F.col("node").isNotNull()).distinct())
    distances = nearest_sources(
        lobbies, seed_players.select(F.col("puuid").alias("node"))
    )
    all_players = lobbies.select("node").distinct().join(distances, "node", "left")
    return all_players.select(
        F.col("node").alias("puuid"), "hops", F.col("source").alias("nearest_start")
    )


def ladder_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players who entered, left or moved within the top leagues between consecutive snapshots."""
    return detect_roster_changes(read_input(spark, data_dir, "ladder_entries"))


def ladder_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each league's daily points cutoff, an indicator of the skill level of the collected games."""
    return compute_league_cutoffs(read_input(spark, data_dir, "ladder_entries"))


def match_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's distance in lobbies from the nearest tracked player, or null if unreachable."""
    tracked = get_tracked_players(
        read_input(spark, data_dir, "ladder_entries"),
        read_input(spark, data_dir, "summoners"),
    )
    return compute_crawl_depth(read_match_files(spark, data_dir, "puuid"), tracked)
