"""Streaming jobs for API requests: the work queue, error rates and fetch SLA tracking."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.identifiers import extract_region
from matchlake.operators.asof import with_next_event
from matchlake.operators.days import collect_distinct_days
from matchlake.operators.placement import percent
from matchlake.operators.skew import skew_join
from matchlake.sources.answers import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from matchlake.sources.inputs import get_input_schema
from matchlake.sources.revisions import MergeOnReadTable
from matchlake.sources.streams import run_available_now, stream_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, staged
from matchlake.streaming.state import deduplicate_stream

ERROR_WINDOW = "10 minutes"
ERROR_SLIDE = "5 minutes"
ERROR_KEY = ["window_start", "region_code"]
FETCH_SLA = timedelta(hours=1)
LISTING_COLUMNS = ["puuid", "match_id", "listed_at"]
LISTING_FETCH_COLUMNS = [*LISTING_COLUMNS, "fetch_id", "fetched_at", "on_time"]

# The fetch schema without the response body.
REQUEST_SCHEMA = get_input_schema(
    "match_fetches", "fetch_id", "match_id", "fetched_at", "http_status"
)


def enqueue_matches(listings_df: DataFrame, job_dir: str) -> Table:
    """Append each listed match to the queue table once, in the micro-batch where it first appears."""
    queue_table = Table(listings_df.sparkSession, f"{job_dir}/match_queue")
    deduplicated_df = deduplicate_stream(
        listings_df.select("match_id", "puuid", "listed_at"), ["match_id"]
    )
    queue_table.create(deduplicated_df.schema)
    run_available_now(
        deduplicated_df, job_dir, "queue", queue_table.append_batch, "update"
    )
    return queue_table


def track_error_rate(fetches_df: DataFrame, job_dir: str) -> MergeOnReadTable:
    """Maintain counts of total, throttled and failed requests per region and sliding window."""
    status = F.col("http_status")
    window_counts_df = fetches_df.groupBy(
        F.window("fetched_at", ERROR_WINDOW, ERROR_SLIDE),
        extract_region().alias("region_code"),
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(~status.eqNullSafe(HTTP_OK)).alias("failed"),
    )
    rates_df = window_counts_df.select(
        F.col("window.start").alias("window_start"),
        *("region_code", "fetches", "throttled", "failed"),
        percent("failed", "fetches").alias("failed_pct"),
    )
    rates_table = MergeOnReadTable(
        fetches_df.sparkSession, f"{job_dir}/fetch_error_rate", ERROR_KEY
    )
    rates_table.create(rates_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, "changed_windows") as updates_df:
            rates_table.revise(
                updates_df, rates_table.read().join(updates_df, ERROR_KEY, "semi")
            )

    run_available_now(rates_df, job_dir, "error_rate", upsert_batch, "update")
    return rates_table


def join_first_successful_fetch(
    listings_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Left join each listing to the first successful fetch of its match within the SLA."""
    joined_df = with_next_event(
        listings_df, responses_df, "match_id", "listed_at", "fetched_at", "fetch_id"
    )
    on_time = F.coalesce(
        F.col("event.fetched_at") <= F.col("listed_at") + FETCH_SLA, F.lit(False)
    )
    fetch_cols = (
        F.when(on_time, F.col("event")[name]).alias(name)
        for name in ("fetch_id", "fetched_at")
    )
    return joined_df.select(*LISTING_COLUMNS, *fetch_cols, on_time.alias("on_time"))


def join_listing_fetch_streams(
    listings_df: DataFrame, fetches_df: DataFrame, job_dir: str
) -> MergeOnReadTable:
    """Incrementally left join distinct listings to their successful fetches, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark, which would drop late rows, and pairs every listing
    of a match with every fetch of it. Instead, each micro-batch recomputes only the matches it contains, reads
    only the day partitions within the SLA of its rows, and upserts only the changed results.
    """
    spark = listings_df.sparkSession
    responses_table = Table(spark, f"{job_dir}/answers", ["day"])
    results_table = MergeOnReadTable(
        spark, f"{job_dir}/answered_listings", LISTING_COLUMNS, ["day"]
    )
    successful_df = fetches_df.filter(F.col("http_status") == HTTP_OK).select(
        "match_id", "fetched_at", "fetch_id"
    )
    events_df = listings_df.select(*LISTING_COLUMNS).unionByName(
        successful_df, allowMissingColumns=True
    )
    results_table.create(
        _rebalance_by_day(
            events_df.withColumn("on_time", F.lit(False)).select(
                *LISTING_FETCH_COLUMNS
            ),
            "listed_at",
        ).schema
    )

    def update_results(batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.coalesce("listed_at", "fetched_at")
        is_response = F.col("fetch_id").isNotNull()
        days = collect_distinct_days(
            batch_df,
            F.explode(
                F.array(
                    utc_date(event_time - FETCH_SLA), utc_date(event_time + FETCH_SLA)
                )
            ),
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            pruned_df = df.filter(F.col("day").isin(days))
            return skew_join(
                pruned_df, batch_df.select("match_id").distinct(), "match_id", "semi"
            )

        responses_table.append_batch(
            _rebalance_by_day(
                batch_df.filter(is_response).select(*successful_df.columns),
                "fetched_at",
            ),
            batch_id,
        )
        with staged(
            filter_affected_rows(results_table.read()).select(*LISTING_FETCH_COLUMNS),
            "reopened",
        ) as existing_df:
            affected_listings_df = (
                batch_df.filter(~is_response)
                .select(*LISTING_COLUMNS)
                .union(existing_df.select(*LISTING_COLUMNS))
                .distinct()
            )
            results_df = join_first_successful_fetch(
                affected_listings_df, filter_affected_rows(responses_table.read())
            )
            with staged(
                results_df.subtract(existing_df), "changed_answers"
            ) as updates_df:
                results_table.revise(
                    _rebalance_by_day(updates_df, "listed_at"),
                    existing_df.join(updates_df, LISTING_COLUMNS, "semi"),
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "arrivals") as staged_df:
            update_results(staged_df, batch_id)

    run_available_now(events_df, job_dir, "answers", process_batch)
    return results_table


def _rebalance_by_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("day", utc_date(timestamp_col)).hint("rebalance", "day")


def stream_match_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the match listings stream into a work queue with one row per match."""
    job_dir = out_dir or new_job_dir(spark, "match_queue")
    return enqueue_matches(
        stream_input(spark, data_dir, "match_listings", job_dir), job_dir
    ).read()


def stream_fetch_error_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor requests for rate limiting and outages over sliding ten-minute windows."""
    job_dir = out_dir or new_job_dir(spark, "error_rate")
    return track_error_rate(
        stream_input(spark, data_dir, "match_fetches", job_dir, REQUEST_SCHEMA), job_dir
    ).read()


def stream_listing_fetch_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the listing and fetch streams to identify listings that miss the one-hour SLA."""
    job_dir = out_dir or new_job_dir(spark, "answered_listings")
    listings_df = stream_input(spark, data_dir, "match_listings", job_dir)
    fetches_df = stream_input(spark, data_dir, "match_fetches", job_dir, REQUEST_SCHEMA)
    return (
        join_listing_fetch_streams(listings_df, fetches_df, job_dir)
        .read()
        .select(*LISTING_FETCH_COLUMNS)
    )
