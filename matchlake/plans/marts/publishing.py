"""Publish the marts and lookup tables as regular tables that a dashboard can query."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import game
from matchlake.plans.lookups.name_tables import LOOKUP_TABLES, build_lookup_tables
from matchlake.plans.marts.build import MART_SUBJECTS, read_models
from matchlake.plans.marts.core import build_item_mart
from matchlake.sources.destination import Destination
from matchlake.sources.inputs import read_input


def publish_dashboard(
    models: dict[str, DataFrame],
    catalogs: DataFrame,
    version: str,
    destination: Destination,
) -> None:
    """Overwrite the five marts and four lookup tables. Rerun to complete an interrupted publish."""
    marts = {mart: models[mart] for mart in MART_SUBJECTS}
    item_marts = {
        "item_stats": build_item_mart(models["champs_played_all"]),
        "champ_items": models["int_champ_items"],
    }
    destination.replace(
        catalogs.sparkSession,
        marts | item_marts | build_lookup_tables(catalogs, version),
    )


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    versions: tuple[str, ...] = (game.CATALOG_VERSION, game.LATEST_CATALOG_VERSION),
    destination: Destination | None = None,
) -> DataFrame:
    """Publish with each catalog version in order, then return the published row and play counts per table and name.

    If no destination is given, the tables are written to a new database in the session catalog.
    """
    destination = destination or Destination.fresh(spark, "dashboard")
    models = read_models(spark, data_dir)
    catalogs = read_input(spark, data_dir, "asset_catalogs")
    for version in versions:
        publish_dashboard(models, catalogs, version, destination)

    def read_published(table: str) -> DataFrame:
        plays = (
            F.col("times_played")
            if table in MART_SUBJECTS
            else F.lit(None).cast("long")
        )
        return destination.read(spark, table).select(
            F.lit(table), MART_SUBJECTS.get(table, "name"), plays
        )

    published = reduce(
        DataFrame.union, map(read_published, [*MART_SUBJECTS, *LOOKUP_TABLES.values()])
    )
    by_name = published.toDF("table_name", "name", "plays").groupBy(
        "table_name", "name"
    )
    return by_name.agg(F.count("*").alias("table_rows"), F.sum("plays").alias("plays"))
