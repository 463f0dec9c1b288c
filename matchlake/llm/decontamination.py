"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Items and documents are split into token windows, in both literal and templated form, and the windows are joined on
their hash. Matches between a document and an item at the same relative offset form one alignment. An alignment is
consistent if each value in the item always maps to the same replacement, as in a reparameterised question;
inconsistent alignments are discarded. A bounded-size Bloom filter drops almost all corpus windows before the join,
so the benchmark can be any size and the corpus text is never shuffled.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    RangeHasher,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from matchlake.llm.batches import (
    ColumnBatch,
    select_id_and_text,
    to_list_array,
    map_chunks,
    text_or_empty,
    with_row_struct,
)
from matchlake.llm.key_filter import KeyFilter, build_key_filter
from matchlake.llm.scratch import ScratchStorage
from matchlake.llm.spans import variant
from matchlake.llm.templates import Tokens, tokenize_literal_and_template
from matchlake.sources.workspace import stage

_WINDOW_SCHEMA = "id long, variant long, templated boolean, size long, start long, width long, key long, slots array<long>"


class OverlapConfig(NamedTuple):
    """Leak thresholds: matching windows of `window` tokens must cover `covered` of an item's tokens, or all of them.

    An item shorter than one window must match in full. Items with fewer than `shortest` tokens are ignored, since
    they would match ordinary text by chance.
    """

    window: int = 8
    covered: int = 13
    shortest: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document text and leaked `benchmark` item (`item_id`, `text`).

    The output columns are `doc_id`, the text's `variant`, `item_id`, `coverage` (the fraction of the item matched)
    and `reparameterised` (whether the best match changes a value). Null and empty texts never match on either side,
    null ids are treated like any other id, and duplicate rows count once.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long").alias("id"), text_or_empty().alias("text")
    ).distinct()
    texts_df = select_id_and_text(docs).select(
        F.col("doc_id").alias("id"), "text", variant()
    )
    with ScratchStorage(docs.sparkSession, "decontamination") as scratch:
        item_windows_df = scratch.keep(
            map_chunks(
                items_df.select("*", variant()),
                lambda chunk: _item_windows(chunk, config),
                _WINDOW_SCHEMA,
            )
        )
        key_filter = build_key_filter(item_windows_df)
        widths = {
            config.window,
            *item_windows_df.agg(F.collect_set("width")).first()[0],
        }
        doc_windows_df = map_chunks(
            texts_df,
            lambda chunk: _text_windows(chunk, widths, key_filter),
            _WINDOW_SCHEMA,
        )
        return stage(_match_windows(doc_windows_df, item_windows_df, config), "leaks")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage leak's columns (or nulls) for every row.

    Text is never truncated, and ties are broken by the lowest item id. Other columns are ignored. An empty benchmark
    marks every row as uncontaminated, and empty input returns an empty DataFrame.
    """
    top_leak = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("fullest")
    leaks_df = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id", "variant")
        .agg(F.count("*").alias("items"), top_leak)
    )
    keyed_df = select_id_and_text(docs).select("doc_id", variant())
    return _join_leaks(keyed_df, leaks_df.hint("rebalance"), "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.zeroifnull("items").alias("n_items"),
        *(f"fullest.{name}" for name in ("item_id", "coverage", "reparameterised")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    keyed_df = with_row_struct(docs).select("doc_id", variant(), "row")
    return _join_leaks(keyed_df, find_leaks(docs, benchmark, config), "anti").select(
        "row.*"
    )


def _join_leaks(df: DataFrame, leaks_df: DataFrame, how: str) -> DataFrame:
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (
        F.col("variant") == F.col("leaking_variant")
    )
    return df.join(
        leaks_df.withColumnsRenamed(
            {"doc_id": "leaking_id", "variant": "leaking_variant"}
        ),
        join_condition,
        how,
    )


def _match_windows(
    doc_windows_df: DataFrame, item_windows_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    item_windows_df = item_windows_df.withColumnsRenamed(
        {name: f"item_{name}" for name in ("id", "variant", "size", "start", "slots")}
    )
    matches_df = doc_windows_df.withColumnRenamed("id", "doc_id").join(
        item_windows_df, ["key", "templated", "width"]
    )
    pair_cols = "doc_id", "variant", "item_id", "item_variant"
    alignments_df = matches_df.groupBy(
        *pair_cols, "templated", "item_size", F.col("start") - F.col("item_start")
    ).agg(
        _collect_union(
            F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
        ).alias("tokens"),
        _collect_union(F.arrays_zip("item_slots", "slots")).alias("fillings"),
    )
    consistent_df = alignments_df.filter(
        F.size("fillings") == F.size(F.array_distinct("fillings.item_slots"))
    )
    has_changed_value = F.exists(
        "fillings", lambda slot_pair: slot_pair["item_slots"] != slot_pair["slots"]
    )
    coverage_df = consistent_df.groupBy(*pair_cols, "templated", "item_size").agg(
        F.size(_collect_union(F.col("tokens"))).alias("covered"),
        F.bool_or(has_changed_value).alias("reparameterised"),
    )
    leaks_df = coverage_df.filter(
        F.col("covered") >= F.least("item_size", F.lit(config.covered))
    )
    leaks_df = leaks_df.withColumn("coverage", F.col("covered") / F.col("item_size"))
    best_df = leaks_df.groupBy(*pair_cols).agg(
        F.min(F.struct(-F.col("coverage"), "reparameterised", "coverage")).alias("best")
    )
    return best_df.select(
        "doc_id", "variant", "item_id", "best.coverage", "best.reparameterised"
    )


def _collect_union(array_col: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. The result is bounded by the length of one text."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _item_windows(chunk: pa.RecordBatch, config: OverlapConfig) -> ColumnBatch:
    tables = []
    for templated, tokens in enumerate(tokenize_literal_and_template(chunk["text"])):
        sizes = np.bincount(tokens.owners, minlength=len(chunk))
        starts, stops = _window_bounds(
            sizes, np.clip(sizes, min(config.shortest, config.window), config.window)
        )
        tables.append(
            _build_window_table(
                chunk, tokens, templated, *_compute_window_keys(tokens, starts, stops)
            )
        )
    return _concat_tables(tables)


def _text_windows(
    chunk: pa.RecordBatch, widths: Iterable[int], key_filter: KeyFilter
) -> ColumnBatch:
    tables = []
    for templated, tokens in enumerate(tokenize_literal_and_template(chunk["text"])):
        sizes = np.bincount(tokens.owners, minlength=len(chunk))
        for width in widths:
            starts, stops, keys = _compute_window_keys(
                tokens, *_window_bounds(sizes, np.full(len(sizes), width))
            )
            hits = key_filter.may_hold(keys)
            tables.append(
                _build_window_table(
                    chunk, tokens, templated, starts[hits], stops[hits], keys[hits]
                )
            )
    return _concat_tables(tables)


def _compute_window_keys(
    tokens: Tokens, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts, stops and join keys.

    A window that is mostly placeholders would match any table of numbers. It therefore gets one key for each side
    with an anchor (a window with enough literal tokens) in the same text, hashed through the nearest anchor's far end.
    """
    slots_before = sizes_to_offsets(tokens.is_slot)
    hasher = RangeHasher(tokens.forms)
    is_anchor = 3 * (slots_before[stops] - slots_before[starts]) <= 2 * (stops - starts)
    anchor_windows = np.flatnonzero(is_anchor)
    slot_windows = np.flatnonzero(~is_anchor)
    next_anchor = np.searchsorted(anchor_windows, slot_windows)
    slot_windows = np.tile(slot_windows, 2)
    anchors = np.append(anchor_windows, -1)[np.append(next_anchor - 1, next_anchor)]
    has_anchor = (anchors >= 0) & (
        tokens.owners[starts[slot_windows]] == tokens.owners[starts[anchors]]
    )
    windows = np.append(anchor_windows, slot_windows[has_anchor])
    anchors = np.append(anchor_windows, anchors[has_anchor])
    keys = hasher(
        starts[np.minimum(windows, anchors)], stops[np.maximum(windows, anchors)]
    )
    return starts[windows], stops[windows], keys.view(np.int64)


def _window_bounds(
    sizes: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(sizes - widths + 1, 0)
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    return starts, starts + np.repeat(widths, counts)


def _build_window_table(
    chunk: pa.RecordBatch,
    tokens: Tokens,
    templated: int,
    starts: np.ndarray,
    stops: np.ndarray,
    keys: np.ndarray,
) -> pa.Table:
    rows = tokens.owners[starts]
    sizes = np.bincount(tokens.owners, minlength=len(chunk))
    token_indices = concat_ranges(starts, stops - starts)
    window_indices = sizes_to_parent_indices(stops - starts)
    is_slot = tokens.is_slot[token_indices]
    columns = {
        "templated": np.full(len(rows), bool(templated)),
        "size": sizes[rows],
        "start": starts - sizes_to_offsets(sizes)[rows],
        "width": stops - starts,
        "key": keys,
        "slots": to_list_array(
            tokens.values[token_indices[is_slot]].view(np.int64),
            window_indices[is_slot],
            len(rows),
        ),
    }
    return pa.table(
        {name: chunk[name].take(rows) for name in ("id", "variant")} | columns
    )


def _concat_tables(tables: list[pa.Table]) -> ColumnBatch:
    table = pa.concat_tables(tables)
    return {name: table[name].combine_chunks() for name in table.column_names}
