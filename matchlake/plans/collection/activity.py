"""Daily activity metrics for the collection pipeline."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.identifiers import extract_region
from matchlake.sources.inputs import read_input

SECONDS_PER_HOUR = 3_600


def build_collection_events(
    listings: DataFrame, fetches: DataFrame, files: DataFrame
) -> DataFrame:
    """Union listings, requests and uploads into one event log, with `delay` in seconds since the game started."""

    def to_events(
        df: DataFrame, event_type: str, event_time_col: str, game_start: Column
    ) -> DataFrame:
        delay = F.unix_seconds(event_time_col) - F.unix_seconds(game_start)
        return df.select(
            F.lit(event_type).alias("event"),
            "match_id",
            F.col(event_time_col).alias("at"),
            delay.alias("delay"),
        )

    event_dfs = (
        to_events(listings, "listed", "listed_at", F.col("started_at")),
        to_events(fetches, "requested", "fetched_at", F.lit(None).cast("timestamp")),
        to_events(files, "stored", "uploaded_at", F.col("game_datetime")),
    )
    return reduce(DataFrame.unionByName, event_dfs)


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Compute event counts, distinct match counts and mean delay per UTC date, region and event type."""
    grouped = events.groupBy(
        utc_date("at").alias("event_date"),
        extract_region().alias("region_code"),
        "event",
    )
    return grouped.agg(
        F.count("*").alias("events"),
        F.count_distinct("match_id").alias("match_count"),
        (F.avg("delay") / SECONDS_PER_HOUR).alias("avg_delay_hours"),
    )


def daily_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily listing, request and upload counts and ingestion lag, to help detect pipeline stalls."""
    tables = (
        read_input(spark, data_dir, table)
        for table in ("match_listings", "match_fetches", "match_files")
    )
    return aggregate_daily_events(build_collection_events(*tables))
