"""Export the four tables to a hosted warehouse through a staging directory.

The destination is the catalog configured on the session, and the source and staging directories can be on any
Hadoop-compatible file system, so no connector is built in.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.identifiers import extract_date_code
from matchlake.operators.days import collect_distinct_days
from matchlake.plans.lake.layout import read_lake
from matchlake.plans.warehouse.load import load_days
from matchlake.plans.warehouse.store import TableNames
from matchlake.sources.destination import Destination
from matchlake.sources.workspace import new_job_dir


def export_days(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[str] | None,
    staging_dir: str,
    destination: Destination,
    names: TableNames = TableNames(),
) -> None:
    """Flatten the given days into the staging directory, then overwrite their `day` partitions in the destination.

    The export is idempotent: late or corrected files land exactly once, and a rerun completes an interrupted export.
    Days with no source files are left unchanged. The rarity table is fully overwritten.
    """
    days = collect_distinct_days(
        read_lake(spark, source_dir, days=days), extract_date_code()
    )
    staging = load_days(spark, source_dir, days, staging_dir, names)
    ingest_dates = collect_distinct_days(
        staging.ledger.read().filter(F.col("day").isin(days)), utc_date("uploaded_at")
    )
    export_filter = F.col("ingest_date").isin(ingest_dates) & F.col("day").isin(days)
    fact_dfs = (
        table.read().withColumn("day", extract_date_code()).filter(export_filter)
        for table in staging.facts
    )
    destination.replace_partitions(spark, dict(zip(names, fact_dfs)), "day", days)
    destination.replace(spark, {names.rarity: staging.rarity.read()})


def cloud_warehouse_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[str] | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Export the lake through the staging directory `out_dir` and return each destination table's row count.

    If no destination is given, the tables are written to a new database in the session catalog.
    """
    destination = destination or Destination.fresh(spark, "export")
    export_days(
        spark,
        data_dir,
        days,
        out_dir or new_job_dir(spark, "export_staging"),
        destination,
    )
    tables = {name: destination.read(spark, name) for name in TableNames()}
    count_dfs = (
        tables[name].select(
            F.lit(name).alias("target"), F.count("*").alias("row_count")
        )
        for name in tables
    )
    return reduce(DataFrame.union, count_dfs)
