"""Warehouse storage: the unit, trait and augment fact tables and the champion rarity table.

All loaders write these tables through `Warehouse`. Each fact row records its source file and is partitioned by that
file's upload date. A ledger with one narrow row per loaded file lets loaders build incrementally on each other.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.functions.dates import start_of_day, utc_date
from matchlake.functions.identifiers import extract_date_code
from matchlake.operators import flatten
from matchlake.operators.days import collect_distinct_days
from matchlake.operators.dedup import FILE_ORDER, chosen_files
from matchlake.sources import schemas
from matchlake.sources.revisions import MergeOnReadTable
from matchlake.sources.tables import Table
from matchlake.sources.workspace import run_concurrently, staged

# The participant fields stored in the warehouse.
STORED_FIELDS = ("placement", "augments", "traits.name", "traits.style", "units")

FILE_KEY = ["match_id", *FILE_ORDER]
PROVENANCE_SCHEMA = schemas.nullable_struct(
    slot=schemas.INT, file_name=schemas.STRING, ingest_date=schemas.DATE
)
UNITS_SCHEMA = StructType(
    [
        *schemas.INPUT_SCHEMAS["units_played_all"],
        *schemas.nullable_struct(unit_position=schemas.INT),
        *PROVENANCE_SCHEMA,
    ]
)
TRAITS_SCHEMA = StructType(
    [*schemas.INPUT_SCHEMAS["traits_played_all"], *PROVENANCE_SCHEMA]
)
AUGMENTS_SCHEMA = StructType(
    [*schemas.INPUT_SCHEMAS["augments_played_all"], *PROVENANCE_SCHEMA]
)
RARITY_SCHEMA = StructType(
    [
        *schemas.INPUT_SCHEMAS["unit_rarity"],
        *schemas.nullable_struct(last_seen=schemas.DATE),
    ]
)

# `merge` is the id of the merge that upserted the file; it is null for appended files.
LEDGER_SCHEMA = schemas.nullable_struct(
    match_id=schemas.STRING,
    uploaded_at=schemas.TIMESTAMP,
    file_name=schemas.STRING,
    day=schemas.STRING,
    merge=schemas.LONG,
)

Transform = Callable[[DataFrame], DataFrame]


class TableNames(NamedTuple):
    """Names of the four warehouse tables."""

    units: str = "units_played_all"
    traits: str = "traits_played_all"
    augments: str = "augments_played_all"
    rarity: str = "unit_rarity"


class Warehouse:
    """The four warehouse tables in one directory, plus the control tables that make loads idempotent.

    The `ledger` is written ahead of the data, so it lists every match a table may contain, even after an interrupted
    load. `load_log` lists the backfilled dates.
    """

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, names: TableNames = TableNames()
    ):
        self.spark, self.names = spark, names
        self.facts = [
            MergeOnReadTable(
                spark, f"{warehouse_dir}/{name}", ["match_id"], ["ingest_date"]
            )
            for name in names[:3]
        ]
        self.units, self.traits, self.augments = self.facts
        self.rarity = Table(spark, f"{warehouse_dir}/{names.rarity}")
        self.ledger = Table(spark, f"{warehouse_dir}/loaded_files")
        self.load_log = Table(spark, f"{warehouse_dir}/load_log")
        self.tables = dict(zip(names, (*self.facts, self.rarity)))
        self.storage = dict(
            zip(names, (*(table.log for table in self.facts), self.rarity))
        )

    def create(self) -> None:
        """Create the four tables and the ledger if they don't exist."""
        for table, schema in zip(
            (*self.tables.values(), self.ledger),
            (
                UNITS_SCHEMA,
                TRAITS_SCHEMA,
                AUGMENTS_SCHEMA,
                RARITY_SCHEMA,
                LEDGER_SCHEMA,
            ),
        ):
            table.create(schema)

    def clear(self) -> None:
        """Truncate all tables. The control tables are cleared first so they never reference deleted rows."""
        for table in (self.ledger, self.load_log, *self.storage.values()):
            table.clear()

    def adopt(self, seed_dfs: Mapping[str, DataFrame]) -> None:
        """Seed each given table that doesn't exist yet with externally loaded rows whose source files are unknown."""
        table_schemas = dict(
            zip(
                self.names,
                (UNITS_SCHEMA, TRAITS_SCHEMA, AUGMENTS_SCHEMA, RARITY_SCHEMA),
            )
        )
        new_tables = {
            name: _conform_to_schema(seed_dfs[name], table_schemas[name])
            for name in seed_dfs
            if not self.storage[name].exists()
        }
        if match_id_dfs := [
            df.select("match_id")
            for name, df in new_tables.items()
            if name != self.names.rarity
        ]:
            self.ledger.append(
                _conform_to_schema(
                    reduce(DataFrame.union, match_id_dfs).distinct(), LEDGER_SCHEMA
                )
            )
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].overwrite, df)
                for name, df in new_tables.items()
            ),
        )

    def append_files(
        self, files_df: DataFrame, explode_boards: Transform = flatten.boards
    ) -> None:
        """Append each file's rows, replacing any previously loaded from the same file. Matches are not deduplicated.

        A file is skipped if a merge has already replaced its match with that file or a later one.
        """
        self.create()
        file_keys_df = files_df.select(*FILE_KEY)
        if not self.ledger.parts():
            self._append(files_df, explode_boards, [])
            return
        days, min_upload_micros = file_keys_df.select(
            F.collect_set(_file_day_or_empty()), F.unix_micros(F.min("uploaded_at"))
        ).first()
        already_loaded_df = (
            self.ledger.read()
            .filter(F.col("day").isin(days))
            .join(file_keys_df, ["match_id", "file_name"], "semi")
        )
        merges_df = self.ledger.read().filter(
            F.col("uploaded_at") >= F.timestamp_micros(F.lit(min_upload_micros or 0))
        )
        merges_df = merges_df.filter(self._merged()).select(
            "match_id", F.struct(*FILE_ORDER).alias("merged")
        )
        outdated_df = file_keys_df.join(merges_df, "match_id").filter(
            F.col("merged") >= F.struct(*FILE_ORDER)
        )
        with staged(outdated_df.select(*FILE_KEY), "outdated_files") as outdated_df:
            self._append(
                files_df.join(outdated_df, FILE_KEY, "anti"),
                explode_boards,
                collect_distinct_days(already_loaded_df, utc_date("uploaded_at")),
            )

    def merge_files(
        self,
        files_df: DataFrame,
        explode_boards: Transform = flatten.boards,
        name: Transform = lambda df: df,
        again: bool = False,
    ) -> None:
        """Upsert each match from its latest file in `files_df`, unless a later file has already been loaded.

        Files are selected using only the three key columns, and the `name` transform is applied last, to the output
        rows. Only those rows are written, regardless of table size. Previously merged files are skipped unless `again`
        is set. A merge is complete once all four tables have recorded its id, so a rerun finishes an interrupted one.
        """
        self.create()
        with staged(
            self._winners(files_df, again), "winning_files"
        ) as latest_df, ExitStack() as stack:
            max_copies, has_existing_matches = latest_df.select(
                F.max("copies"), F.bool_or("known")
            ).first()
            if not max_copies:
                return
            selected_df = stack.enter_context(chosen_files(files_df, latest_df))
            selected_df = (
                selected_df.dropDuplicates(FILE_KEY) if max_copies > 1 else selected_df
            )
            merge_id = self.ledger.version()
            outdated_df = latest_df.filter("known")
            self.ledger.append(
                _build_ledger_entries(latest_df, merge_id),
                merge=merge_id,
                unfinished=self._unfinished_merges(),
            )
            writers = (
                (
                    partial(table.revise, outdated=outdated_df)
                    if has_existing_matches
                    else table.append
                )
                for table in self.facts
            )
            run_concurrently(
                self.spark,
                *(
                    partial(write, name(df), merge=merge_id)
                    for write, df in zip(
                        writers, _build_fact_rows(selected_df, explode_boards)
                    )
                ),
                partial(
                    self.add_rarities,
                    name(build_rarity_rows(selected_df, explode_boards)),
                    merge=merge_id,
                ),
            )

    def add_rarities(self, rarity_df: DataFrame, **metadata) -> None:
        """Merge (champion, rarity) pairs into the rarity table, keeping the latest `last_seen` for each."""
        grouped_pairs = (
            self.rarity.read()
            .unionByName(rarity_df)
            .groupBy("unit_name", "unit_rarity")
        )
        self.rarity.overwrite(
            grouped_pairs.agg(F.max("last_seen").alias("last_seen")),
            of_one_day=False,
            **metadata,
        )

    def delete_before(self, cutoff_date: date) -> None:
        """Delete the fact rows and ledger entries of files uploaded before `cutoff_date`."""
        run_concurrently(
            self.spark,
            *(
                partial(table.delete_where, F.col("ingest_date") < cutoff_date)
                for table in self.facts
            ),
        )
        self.ledger.delete_where(F.col("uploaded_at") < start_of_day(cutoff_date))

    def stacked(self) -> DataFrame:
        """Union the four tables, with the table name in `target` and array columns renamed to `names` and `styles`."""
        column_mapping = {
            "unit_items": "names",
            "trait_names": "names",
            "augments": "names",
            "trait_styles": "styles",
        }
        columns = (
            "target",
            "match_id",
            "placement",
            "unit_name",
            "unit_tier",
            "unit_rarity",
            "names",
            "styles",
        )
        tagged_dfs = (
            table.read().withColumn("target", F.lit(name))
            for name, table in self.tables.items()
        )
        renamed_dfs = (df.withColumnsRenamed(column_mapping) for df in tagged_dfs)
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
        ).select(*columns)

    def _append(
        self, files_df: DataFrame, explode_boards: Transform, rewrite_dates: list[date]
    ) -> None:
        def write(table: MergeOnReadTable, df: DataFrame) -> None:
            if rewrite_dates:
                table.rewrite(
                    df,
                    ["match_id", "file_name"],
                    files_df,
                    F.col("ingest_date").isin(rewrite_dates),
                )
            else:
                table.append(df)

        self.ledger.append(_build_ledger_entries(files_df))
        run_concurrently(
            self.spark,
            *(
                partial(write, *target)
                for target in zip(
                    self.facts, _build_fact_rows(files_df, explode_boards)
                )
            ),
        )

    def _winners(self, files_df: DataFrame, again: bool) -> DataFrame:
        """Return the files to merge, with their row count (`copies`) and whether the ledger has the match (`known`)."""
        file_counts_df = files_df.groupBy(*FILE_KEY).agg(F.count("*").alias("copies"))
        latest_df = file_counts_df.groupBy("match_id").agg(
            F.max(F.struct(*FILE_ORDER, "copies")).alias("file")
        )
        latest_df = latest_df.select("match_id", "file.*")
        is_merged = self._merged()
        loaded_version = F.when(
            F.col("merge").isNull() | is_merged,
            F.struct(*FILE_ORDER, is_merged.alias("is_merged")),
        )
        ledger_by_match = (
            self.ledger.read().join(latest_df, "match_id", "semi").groupBy("match_id")
        )
        joined_df = latest_df.join(
            ledger_by_match.agg(
                F.max(loaded_version).alias("loaded"), F.lit(True).alias("known")
            ),
            "match_id",
            "left",
        )
        incoming_version = F.struct(*FILE_ORDER, F.lit(True).alias("is_merged"))
        should_merge = (
            incoming_version >= F.col("loaded")
            if again
            else incoming_version > F.col("loaded")
        )
        return joined_df.filter(F.col("loaded").isNull() | should_merge).drop("loaded")

    def _merged(self) -> Column:
        """Return a predicate that is true for ledger entries from a completed merge."""
        return F.col("merge").isNotNull() & ~F.col("merge").isin(
            self._unfinished_merges()
        )

    def _unfinished_merges(self) -> list[int]:
        metadata = self.ledger.notes()
        was_interrupted = "merge" in metadata and any(
            t.notes().get("merge") != metadata["merge"] for t in self.storage.values()
        )
        return (
            metadata.get("unfinished", []) + [metadata.get("merge")] * was_interrupted
        )


def build_rarity_rows(
    files_df: DataFrame, explode_boards: Transform = flatten.boards
) -> DataFrame:
    """Return one row per (champion, rarity) pair in the files, with the date it was last seen."""
    units_df = flatten.units(
        explode_boards(_prune_participant_fields(files_df, "units")), "ingest_date"
    )
    grouped_pairs = units_df.groupBy(
        F.col("character_id").alias("unit_name"), F.col("rarity").alias("unit_rarity")
    )
    return grouped_pairs.agg(F.max("ingest_date").alias("last_seen"))


def _build_fact_rows(files_df: DataFrame, explode_boards: Transform) -> list[DataFrame]:
    def build_boards(field: str) -> DataFrame:
        return explode_boards(
            _prune_participant_fields(files_df, field).hint("rebalance", "ingest_date")
        )

    return [
        flatten.unit_rows(
            build_boards("units"), "unit_position", *PROVENANCE_SCHEMA.names
        ),
        flatten.trait_rows(build_boards("traits"), *PROVENANCE_SCHEMA.names),
        flatten.augment_rows(build_boards("augments"), *PROVENANCE_SCHEMA.names),
    ]


def _prune_participant_fields(files_df: DataFrame, field: str) -> DataFrame:
    """Prune participants to `placement` and the given field so that no other nested fields are scanned."""
    participants = F.arrays_zip(
        "participants.placement", f"participants.{field}"
    ).alias("participants")
    return files_df.select(
        "match_id",
        "file_name",
        utc_date("uploaded_at").alias("ingest_date"),
        participants,
    )


def _build_ledger_entries(files_df: DataFrame, merge: int | None = None) -> DataFrame:
    return files_df.select(
        *FILE_KEY,
        _file_day_or_empty().alias("day"),
        F.lit(merge).cast("long").alias("merge"),
    )


def _file_day_or_empty() -> Column:
    return F.coalesce(extract_date_code(), F.lit(""))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.names)
