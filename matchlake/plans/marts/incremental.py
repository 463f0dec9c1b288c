"""Per-patch augment totals, updated incrementally with each load."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.versions import extract_patch
from matchlake.operators import flatten
from matchlake.operators.days import lookup_by_keys
from matchlake.operators.dedup import FILE_ORDER, latest_rows
from matchlake.operators.placement import (
    TOTAL_COLUMNS,
    merge_totals,
    placement_total_exprs,
)
from matchlake.sources.inputs import read_match_files
from matchlake.sources.revisions import MergeOnReadTable
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, staged

KEYS = ["patch", "augment_id"]


class AugmentTotals:
    """An incremental mart with a ledger that tracks each match's contribution.

    The ledger is committed last and records the corresponding mart version. A mart version left by an
    interrupted load is therefore never read, and the next load builds on the last committed version.
    Each load looks up its match ids, reads only the ingest date partitions containing them, and appends to the ledger.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.mart = Table(spark, f"{base_dir}/augment_totals")
        self.ledger = MergeOnReadTable(
            spark, f"{base_dir}/augment_ledger", ["match_id"], ["ingest_date"]
        )

    def read(self) -> DataFrame:
        """Read the totals as of the last committed load."""
        return self.mart.read(self.ledger.log.notes().get("mart_version", 0))

    def merge(self, files: DataFrame) -> None:
        """Upsert a batch of matches, retracting the contributions of any superseded versions."""
        picks = F.arrays_zip("participants.placement", "participants.augments").alias(
            "participants"
        )
        ledger_cols = (
            extract_patch().alias("patch"),
            picks,
            utc_date("uploaded_at").alias("ingest_date"),
        )
        incoming = latest_rows(
            files, ["match_id"], FILE_ORDER, *FILE_ORDER, *ledger_cols
        )
        match_ids = files.select("match_id").distinct()
        ledger_exists = self.ledger.log.exists()
        existing = (
            lookup_by_keys(self.ledger.read(), match_ids, "ingest_date")
            if ledger_exists
            else incoming.limit(0)
        )
        entries = existing.select(
            "match_id",
            F.struct(*FILE_ORDER).alias("order"),
            F.struct("*").alias("stored"),
        )
        is_newer = F.col("stored").isNull() | (F.struct(*FILE_ORDER) > F.col("order"))
        with staged(
            incoming.join(entries, "match_id", "left").filter(is_newer),
            "changed_matches",
        ) as changes:
            upserts = changes.select(*incoming.columns)
            superseded = changes.dropna(subset="stored").select("stored.*")
            retractions = _aggregate_totals(superseded).withColumns(
                {name: -F.col(name) for name in TOTAL_COLUMNS}
            )
            base_totals = (
                self.read().unionByName(retractions) if ledger_exists else retractions
            )
            self.mart.overwrite(
                merge_totals(KEYS, base_totals, _aggregate_totals(upserts))
            )
            self.ledger.revise(
                upserts.hint("rebalance", "ingest_date"),
                superseded,
                mart_version=self.mart.version(),
            )


def _aggregate_totals(entries: DataFrame) -> DataFrame:
    plays = flatten.boards(entries).select(
        "patch", "placement", F.explode("augments").alias("augment_id")
    )
    return (
        plays.dropna(subset=["placement", "augment_id"])
        .groupBy(*KEYS)
        .agg(*placement_total_exprs())
    )


def incremental_stats_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge the match files into the stored augment totals in batches ordered by upload time; return the mart."""
    files = read_match_files(spark, data_dir, "placement", "augments")
    mart = AugmentTotals(spark, out_dir or new_job_dir(spark, "augment_totals"))
    min_micros, max_micros = files.select(
        F.unix_micros(F.min("uploaded_at")), F.unix_micros(F.max("uploaded_at"))
    ).first()
    start = min_micros or 0
    span = (max_micros or 0) - (min_micros or 0) + 1
    boundaries = [
        F.timestamp_micros(F.lit(start + span * i // loads)) for i in range(loads + 1)
    ]
    for batch_start, batch_end in pairwise(boundaries):
        mart.merge(
            files.filter(
                (F.col("uploaded_at") >= batch_start)
                & (F.col("uploaded_at") < batch_end)
            )
        )
    return mart.read().select(
        *KEYS, F.col("plays").alias("times_played"), "placement_sum", "top_4", "top_1"
    )
