"""Champion pick rate and placement trends by day and patch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.versions import extract_patch, version_sort_key
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.placement import sum_columns
from matchlake.operators.popularity import compute_champion_totals, compute_pick_rates
from matchlake.sources.inputs import read_match_files
from matchlake.sources.workspace import checkpoint

TRAILING_DAYS = 7


def compute_daily_trend(files: DataFrame) -> DataFrame:
    """Compute each champion's stats per game date and over the seven-day window ending on that date.

    Daily totals are exploded into all seven windows that contain them, so date gaps need no special handling.
    """
    boards = extract_placed_boards(files, utc_date("game_datetime").alias("game_date"))
    daily_totals = compute_champion_totals(
        boards.filter(F.col("game_date").isNotNull()), "game_date"
    )
    window_ends = F.explode(
        F.array(*(F.date_add("game_date", offset) for offset in range(TRAILING_DAYS)))
    )
    trailing_totals = (
        daily_totals.withColumn("game_date", window_ends)
        .groupBy("game_date", "character_id")
        .agg(*sum_columns())
    )
    trailing_rates = compute_pick_rates(
        trailing_totals, "game_date"
    ).withColumnsRenamed(
        {
            name: f"{name}_{TRAILING_DAYS}d"
            for name in ("boards", "pick_pct", "avg_placement")
        }
    )
    return compute_pick_rates(daily_totals, "game_date").join(
        trailing_rates, ["game_date", "character_id"]
    )


def compute_patch_deltas(files: DataFrame) -> DataFrame:
    """Compute each champion's stats per patch and the change from the previous patch."""
    boards = extract_placed_boards(files, extract_patch().alias("patch")).filter(
        F.col("patch").isNotNull()
    )
    totals = checkpoint(compute_champion_totals(boards, "patch"))
    previous_patch = F.lag("patch").over(Window.orderBy(version_sort_key("patch")))
    patches = totals.filter(F.col("character_id").isNull()).select(
        "patch", previous_patch.alias("previous_patch")
    )

    rates = compute_pick_rates(totals, "patch")
    previous_rates = rates.drop("boards").toDF(
        "previous_patch", "character_id", "earlier_pct", "earlier_placement"
    )
    comparison = rates.join(patches, "patch").join(
        previous_rates, ["previous_patch", "character_id"], "left"
    )
    pick_change = F.when(
        F.col("previous_patch").isNotNull(),
        F.col("pick_pct") - F.zeroifnull("earlier_pct"),
    )
    return comparison.select(
        *(
            "patch",
            "character_id",
            "previous_patch",
            "boards",
            "pick_pct",
            "avg_placement",
        ),
        pick_change.alias("pick_pct_change"),
        (F.col("avg_placement") - F.col("earlier_placement")).alias(
            "avg_placement_change"
        ),
    )


def daily_champ_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's daily and trailing seven-day pick rate and average placement."""
    return compute_daily_trend(
        read_match_files(spark, data_dir, "placement", "units.character_id")
    )


def patch_over_patch_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's patch-over-patch change in pick rate and average placement."""
    return compute_patch_deltas(
        read_match_files(spark, data_dir, "placement", "units.character_id")
    )
