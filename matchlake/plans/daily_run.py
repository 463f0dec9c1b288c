"""The end-to-end daily pipeline, from raw API responses to the current patch's marts."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.operators import flatten
from matchlake.operators.days import collect_distinct_days
from matchlake.operators.naming import build_display_name_transform
from matchlake.plans.lake.ingest import ingest_matches
from matchlake.plans.lake.layout import get_lake_table, read_lake
from matchlake.plans.lake.rollover import check_patches, get_patch_state
from matchlake.plans.lookups.name_tables import load_lookups
from matchlake.plans.marts.build import build_models
from matchlake.plans.marts.publishing import publish_dashboard
from matchlake.plans.warehouse.store import STORED_FIELDS, Warehouse
from matchlake.sources.catalogs import get_display_names
from matchlake.sources.destination import Destination
from matchlake.sources.inputs import read_input
from matchlake.sources.workspace import new_job_dir


class PipelinePaths(NamedTuple):
    """Storage locations of the daily pipeline's tables."""

    lake: str
    lookups: str
    warehouse: str
    marts: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build paths with the lake and warehouse directly under `root`, so any report can use it as `data_dir`."""
        return cls(root, f"{root}/lookups", root, f"{root}/marts")


def run_daily(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date], paths: PipelinePaths
) -> dict[str, DataFrame]:
    """Run the pipeline for one date, or backfill several at once with the same result, and return the models by name.

    Every stage is idempotent, so an interrupted run can simply be restarted. Matches from a patch superseded
    by one of these runs are skipped rather than written and then purged, but their failed responses are
    still quarantined.
    """
    version_lists = read_input(spark, data_dir, "version_lists")
    lake = get_lake_table(spark, paths.lake)
    warehouse = Warehouse(spark, paths.warehouse)

    check_patches(version_lists, lake, warehouse, run_dates)
    _, patch_since = get_patch_state(lake)
    current_runs = version_lists.filter(F.col("run_date") >= patch_since)
    ingest_matches(
        read_input(spark, data_dir, "match_fetches"),
        current_runs,
        run_dates,
        paths.lake,
        "match_id",
    )

    display_names = get_display_names(
        load_lookups(read_input(spark, data_dir, "asset_catalogs"), paths.lookups)
    )
    ingested_files = read_lake(spark, paths.lake, *STORED_FIELDS).filter(
        F.col("ingest_date").isin(*run_dates)
    )
    warehouse.merge_files(
        ingested_files, flatten.seats, build_display_name_transform(display_names)
    )

    return build_models(spark, paths.warehouse, paths.marts)


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Check the patch, ingest, load the lookups and warehouse, build the marts, and return stats for played augments.

    If `destination` is given, the marts and lookups are also published there as regular tables.
    """
    if run_dates is None:
        run_dates = collect_distinct_days(
            read_input(spark, data_dir, "version_lists"), "run_date"
        )
    models = run_daily(
        spark,
        data_dir,
        run_dates,
        PipelinePaths.under(out_dir or new_job_dir(spark, "daily_run")),
    )
    if destination:
        publish_dashboard(
            models,
            read_input(spark, data_dir, "asset_catalogs"),
            game.CATALOG_VERSION,
            destination,
        )
    return models["augment_stats"].filter(F.col("augment").isNotNull())
