"""Parse raw match API responses into typed match documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.versions import extract_patch
from matchlake.sources import schemas
from matchlake.sources.json_objects import with_json_object

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_TOO_MANY_REQUESTS = 429
RETRYABLE_STATUSES = (HTTP_TOO_MANY_REQUESTS, 500)

# Epoch milliseconds for years 1 to 9999. Game timestamps outside this range are parsed as null.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_responses(fetches_df: DataFrame, boards: bool = True) -> DataFrame:
    """Return one row per fetch with its parsed document fields, or a `failure` reason.

    The requested match id becomes `requested_id`, while `match_id` comes from the document. With
    `boards=False` the parser skips the participants, which make up most of the response body.
    """
    fields = ["game_datetime", "game_length", "game_version", "queue_id"] + [
        "participants"
    ] * boards
    schema = schemas.prune_schema(
        schemas.MATCH_DOCUMENT_SCHEMA,
        ["metadata", *(f"info.{field}" for field in fields)],
    )
    responses_df = fetches_df.withColumn(
        "answer", F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    )
    info = F.col("document.info")
    game_timestamp = F.when(
        info["game_datetime"].between(*EPOCH_MILLIS_RANGE),
        F.timestamp_millis(info["game_datetime"]),
    )
    columns = [
        "fetch_id",
        F.col("match_id").alias("requested_id"),
        "fetched_at",
        "http_status",
        "body",
        utc_date("fetched_at").alias("ingest_date"),
        _classify_failure(
            F.col("http_status"), F.col("document.metadata.match_id")
        ).alias("failure"),
        F.col("document.metadata.match_id").alias("match_id"),
        game_timestamp.alias("game_datetime"),
        *(
            info[field].alias(field)
            for field in ("game_length", "game_version", "queue_id")
        ),
        extract_patch(info["game_version"]).alias("patch"),
    ]
    if boards:
        columns.append(
            info["participants"]
            .cast(schemas.participants("item_names"))
            .alias("participants")
        )
    return with_json_object(responses_df, "answer", schema, "document").select(*columns)


def _classify_failure(status: Column, match_id: Column) -> Column:
    return (
        F.when(status.isin(*RETRYABLE_STATUSES), "retryable")
        .when(status == HTTP_FORBIDDEN, "forbidden")
        .when(~status.eqNullSafe(HTTP_OK), "error")
        .when(match_id.isNull(), "unreadable")
    )
