"""Merge-on-read tables, where the cost of an update scales with the change rather than the table size.

Each write is a revision that appends its rows and a delete marker for each replaced key in a single commit.
Readers filter out older rows with marked keys. `compact` permanently drops the superseded rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.sources import schemas
from matchlake.sources.sizes import with_hash_join_hint
from matchlake.sources.storage import Storage
from matchlake.sources.tables import Table

# A delete marker holds only its key and, in `revision`, the latest revision it invalidates.
REVISION_METADATA_SCHEMA = schemas.nullable_struct(
    revision=schemas.LONG, is_marker=schemas.BOOLEAN
)


class MergeOnReadTable:
    """A merge-on-read view of the `log` table. Keys must be non-null and are persisted in the commit metadata."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.log = Table(spark, path, ["is_marker", *partition_by])
        self._keys = list(keys)

    def create(self, schema: StructType) -> None:
        self.log.create(StructType([*schema, *REVISION_METADATA_SCHEMA]))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `schema`. Skip the merge if the table was never revised."""
        if not self.log.notes().get("marked_keys"):
            return self.log.read(schema=schema).drop(*REVISION_METADATA_SCHEMA.names)
        return self.current(
            self.log.read(
                schema=schema and StructType([*schema, *REVISION_METADATA_SCHEMA])
            )
        )

    def current(self, log_df: DataFrame) -> DataFrame:
        """Apply delete markers to batch or streaming log rows. The markers themselves are also filtered out."""
        keys = self.log.notes().get("marked_keys")
        if keys and (paths := self._marker_paths()):
            markers_df = self.log.spark.read.schema(self.log.schema()).parquet(
                *paths, recursiveFileLookup=True
            )
            markers_df = with_hash_join_hint(
                markers_df.select(F.struct(*keys, "revision").alias("_marker"))
            )
            key_conditions = [F.col(key) == F.col("_marker")[key] for key in keys]
            log_df = log_df.join(
                markers_df,
                [*key_conditions, F.col("revision") <= F.col("_marker.revision")],
                "anti",
            )
        return log_df.drop(*REVISION_METADATA_SCHEMA.names)

    def only_appended_since(self) -> int:
        """Return the latest version that updated or deleted rows."""
        return self.log.notes().get("only_appended_since", self.log.version())

    def append(self, df: DataFrame, **notes) -> None:
        self.log.append(
            self._revision(df), only_appended_since=self.only_appended_since(), **notes
        )

    def revise(self, df: DataFrame, outdated: DataFrame, **notes) -> None:
        """Upsert `df`, replacing all existing rows whose keys are in `outdated`. New keys need not be listed."""
        markers_df = self._revision(
            outdated.select(*self._keys).distinct(), is_marker=True
        )
        log_df = self._revision(df).unionByName(markers_df, allowMissingColumns=True)
        self.log.append(log_df, marked_keys=self._keys, **self._changed(notes))

    def rewrite(
        self, df: DataFrame, keys: Sequence[str], replacing: DataFrame, within: Column
    ) -> None:
        """Run a copy-on-write `Table.merge`. Use when most rows in the partitions selected by `within` change."""
        self.log.merge(
            self._revision(df),
            keys,
            replacing,
            within & ~F.col("is_marker"),
            **self._changed({}),
        )

    def delete_where(self, condition: Column) -> None:
        self.log.delete_where(condition & ~F.col("is_marker"), **self._changed({}))

    def overwrite(self, df: DataFrame, **notes) -> None:
        self.log.overwrite(self._revision(df), marked_keys=[], **self._changed(notes))

    def compact(self) -> None:
        """Compact the current rows into a few large files and drop the delete markers."""
        if "only_appended_since" in self.log.notes():
            self.overwrite(self.read().hint("rebalance", *self.log.layout()[1:]))
        else:
            self.log.compact()

    def _marker_paths(self) -> list[str]:
        """Return the delete marker paths. A separate scan lets Spark estimate their size and broadcast them."""
        storage = Storage(self.log.spark, self.log.path)
        marker_partition = "is_marker=true"
        paths = (
            part if f"/{marker_partition}" in part else f"{part}/{marker_partition}"
            for part in self.log.parts()
        )
        return [path for path in paths if storage.names_in(path)]

    def _revision(self, df: DataFrame, is_marker: bool = False) -> DataFrame:
        revision = F.lit(self.log.version() + (not is_marker)).cast("long")
        return df.withColumns({"revision": revision, "is_marker": F.lit(is_marker)})

    def _changed(self, notes: dict) -> dict:
        return notes | {"only_appended_since": self.log.version() + 1}
