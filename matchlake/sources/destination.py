"""Standard tables in the session's configured catalog, for consumers that don't use this library."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.workspace import (
    new_job_dir,
    run_concurrently,
    setting,
    unsorted_writes,
)


@dataclass(frozen=True)
class Destination:
    """A target database, optionally catalog-qualified, with its writer format and options."""

    database: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> Self:
        """Create a database in the session catalog whose tables are stored as plain Parquet in the shared directory."""
        location = new_job_dir(spark, job_name)
        database = location.rpartition("/")[2].replace("-", "_")
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {{location}}", location=location
        )
        return cls(database)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.database}.{table}")

    def replace(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each table with its DataFrame. Missing tables are created; existing ones are never dropped."""
        run_concurrently(
            spark,
            *(partial(self._overwrite, df, table) for table, df in tables.items()),
        )

    def replace_partitions(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        partition_col: str,
        partition_values: Sequence[str],
    ) -> None:
        """Overwrite the given partitions of each table with its DataFrame, leaving other partitions unchanged."""

        def overwrite_partitions(df: DataFrame, table: str) -> None:
            self._overwrite(df, table, [partition_col])
            written_partitions = {
                value for (value,) in df.select(partition_col).distinct().collect()
            }
            for empty_partition in set(partition_values) - written_partitions:
                statement = f"INSERT OVERWRITE {self.database}.{table} PARTITION ({partition_col} = {{value}}) TABLE {{none}}"
                spark.sql(
                    statement,
                    value=empty_partition,
                    none=df.drop(partition_col).limit(0),
                )

        with setting(
            spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ), unsorted_writes(spark):
            run_concurrently(
                spark,
                *(
                    partial(overwrite_partitions, df, table)
                    for table, df in tables.items()
                ),
            )

    def _overwrite(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        catalog = df.sparkSession.catalog
        qualified_name = f"{self.database}.{table}"
        if not catalog.tableExists(qualified_name):
            df.limit(0).write.saveAsTable(
                qualified_name,
                self.format,
                partitionBy=partition_by or None,
                **self.options,
            )
        columns = catalog.listColumns(qualified_name)
        if [column.name for column in columns if column.isPartition] != list(
            partition_by
        ):
            raise ValueError(
                f"{qualified_name} must be partitioned by {list(partition_by)}."
            )
        df.select([column.name for column in columns]).write.options(
            **self.options
        ).insertInto(qualified_name, overwrite=True)
