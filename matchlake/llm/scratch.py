"""Temporary storage for the intermediate tables of a single operator run."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.batches import limit_batch_bytes
from matchlake.sources.storage import Storage
from matchlake.sources.workspace import new_job_dir, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes, so the writer checks page sizes frequently and keeps row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 2,
}


class ScratchStorage:
    """Manage a temporary directory on shared storage. Its tables survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_job_dir(spark, name)
        self._storage = Storage(spark, self._folder)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._storage.remove(self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise `df` and truncate its lineage. Upstream shuffle files are cleaned up immediately."""
        path = f"{self._folder}/{next(self._numbers)}"
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"), limit_batch_bytes(
            self._spark
        ):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        materialized = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized] = path
        return materialized

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `keep`. The tables must not be read afterwards."""
        for table in tables:
            self._storage.remove(self._paths.pop(table))
