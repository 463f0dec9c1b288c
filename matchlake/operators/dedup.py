"""Deduplication of rows and match files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.sources.sizes import is_broadcastable, with_hash_join_hint
from matchlake.sources.workspace import stage, staged

# Files for the same match are ordered by upload time, then by name.
FILE_ORDER = ("uploaded_at", "file_name")


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the keys and the given columns (all by default) of the latest row in each group.

    Uses an aggregate rather than a window so that each task deduplicates its rows before the shuffle. Even a
    heavily skewed key shuffles only one row per task.
    """
    value_columns = columns or [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def latest_files(files: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per match with the given columns of its latest file. Files must be unique by name and time.

    The few superseded files are identified from three narrow columns and staged. As long as they are small enough
    to broadcast, the documents are neither sorted nor shuffled.
    """
    latest = (
        files.groupBy("match_id")
        .agg(F.max(F.struct(*FILE_ORDER)).alias("file"))
        .select("file.*")
    )
    superseded = stage(
        files.select(*FILE_ORDER).join(latest, list(FILE_ORDER), "anti"),
        "superseded_files",
    )
    return files.join(superseded, list(FILE_ORDER), "anti").select("match_id", *columns)


@contextmanager
def chosen_files(files: DataFrame, wanted: DataFrame) -> Iterator[DataFrame]:
    """Yield the files listed in `wanted` by match id, upload time and name, for repeated reads within the context.

    Most files are usually selected, so the excluded keys are broadcast and no documents are shuffled. If there are
    too many to broadcast, the documents go through a single hash join and are staged.
    """
    keys = ["match_id", *FILE_ORDER]
    with staged(
        files.select(keys).join(wanted, keys, "anti"), "unwanted_files"
    ) as excluded_keys:
        if is_broadcastable(excluded_keys):
            yield files.dropna(subset=keys).join(excluded_keys, keys, "anti")
        else:
            with staged(
                files.join(with_hash_join_hint(wanted), keys, "semi"), "chosen_files"
            ) as selected_files:
                yield selected_files
