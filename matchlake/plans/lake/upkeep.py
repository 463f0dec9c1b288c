"""Lake maintenance: small-file compaction and retention."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import length, nested_length
from matchlake.plans.lake.layout import (
    PARTITION_COLUMNS,
    repartition_for_write,
    get_lake_table,
    with_layout,
)
from matchlake.sources import schemas
from matchlake.sources.inputs import read_input
from matchlake.sources.reclaim import vacuum_tables
from matchlake.sources.tables import Table
from matchlake.sources.workspace import checkpoint, stage

DOCUMENTS_PER_FILE = 250_000
MAX_AGE = timedelta(days=30)


def compact(
    files: DataFrame, lake: Table, documents_per_file: int = DOCUMENTS_PER_FILE
) -> None:
    """Overwrite the lake with a compacted copy of `files`, which may be read from the lake itself.

    Each partition is sharded according to its row count. The write is committed only if its
    row count and checksum match the source.
    """
    rows = with_layout(files).withColumn("folder", F.struct(*PARTITION_COLUMNS))
    shard_counts = rows.groupBy("folder").agg(
        F.ceil(F.count("*") / documents_per_file).alias("shards")
    )
    with_shard_counts = rows.join(stage(shard_counts, "folder_sizes"), "folder")
    repartitioned = with_shard_counts.repartition(
        "folder", F.pmod(F.xxhash64("file_name"), F.col("shards"))
    )

    def verify_fingerprint(written: DataFrame) -> None:
        expected = _compute_fingerprint(files)
        actual = _compute_fingerprint(written)
        if expected != actual:
            raise RuntimeError(
                f"Compaction changed the lake's content from {expected} to {actual}."
            )

    lake.overwrite(repartitioned.drop("folder", "shards"), verify_fingerprint)


def _compute_fingerprint(files: DataFrame) -> Row:
    checksum = F.sum(F.xxhash64(*schemas.MATCH_FILE_SCHEMA.names).cast("decimal(20,0)"))
    return files.select(F.count("*").alias("rows"), checksum.alias("checksum")).first()


def build_partition_inventory(lake: Table) -> DataFrame:
    """Count the documents, matches, boards, units and data files in each lake partition."""
    rows = lake.read_fields(
        *PARTITION_COLUMNS, "match_id", "participants.units.tier", with_file=True
    )
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("documents"),
        F.count_distinct("match_id").alias("match_count"),
        F.sum(length("participants")).alias("boards"),
        F.sum(nested_length("participants.units")).alias("units"),
        F.count_distinct("_file").alias("output_files"),
    )


def is_expired(sweep_time: datetime, max_age: timedelta = MAX_AGE) -> Column:
    """Return whether a row has reached `max_age`, by partition date or, on the cutoff date, by upload time."""
    cutoff = sweep_time.astimezone(UTC) - max_age
    ingest_date = F.col("ingest_date")
    return (ingest_date < cutoff.date()) | (
        (ingest_date == cutoff.date()) & (F.col("uploaded_at") <= cutoff)
    )


def get_latest_upload_time(files: DataFrame) -> datetime:
    """Return the latest upload time, or the Unix epoch if there are no files."""
    (microseconds,) = files.select(F.unix_micros(F.max("uploaded_at"))).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=microseconds or 0)


def build_expiry_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count expired files, retained files and matches with no remaining file, per upload date."""
    combined = before.withColumn("kept", F.lit(0)).union(
        after.withColumn("kept", F.lit(1))
    )
    file_counts = combined.groupBy(
        "match_id", F.col("ingest_date").alias("upload_date")
    )
    file_counts = file_counts.agg(
        F.sum(1 - 2 * F.col("kept")).alias("expired"), F.sum("kept").alias("kept")
    )
    flagged = file_counts.withColumn(
        "lost", F.sum("kept").over(Window.partitionBy("match_id")) == 0
    )
    return flagged.groupBy("upload_date").agg(
        F.sum("expired").alias("files_expired"),
        F.sum("kept").alias("files_kept"),
        F.count_if("lost").alias("matches_lost"),
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the match files, partitioned by patch and ingest date, and return the partition inventory.

    If `out_dir` equals `data_dir`, an existing lake is compacted in place.
    """
    lake = get_lake_table(spark, out_dir)
    in_place = out_dir == data_dir and lake.exists()
    compact(
        lake.read() if in_place else read_input(spark, data_dir, "match_files"), lake
    )
    return build_partition_inventory(lake)


def raw_retention_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sweep_time: datetime | None = None,
    max_age: timedelta = MAX_AGE,
    free: bool = False,
) -> DataFrame:
    """Delete lake rows expired as of `sweep_time` (default: the latest upload) and return a daily expiry report.

    A missing output lake is first initialized with all match files; the input is never modified. Fully expired
    partitions are dropped without a rewrite. Set `free` to vacuum unreferenced data files written by this run.
    """
    files = read_input(spark, data_dir, "match_files")
    lake = get_lake_table(spark, out_dir)
    if not lake.exists():
        lake.overwrite(repartition_for_write(files))
    before = lake.read()
    lake.delete_where(is_expired(sweep_time or get_latest_upload_time(files), max_age))
    report = checkpoint(build_expiry_report(before, lake.read()))
    if free:
        vacuum_tables(lake)
    return report
