"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Tokenize each text into word shingles. For each of several hash functions, group its passages into compact
   windows by min-hash.
2. Join each window to the first window in the corpus with the same min-hash, so a passage shared by a million
   documents produces a million links rather than all pairs.
3. Use an interval join to find where windows from enough hash functions overlap and point to the same source.
4. Verify those candidate passages against that source, shingle by shingle.

The first document with a given min-hash may contain only part of a passage, masking the document that contains all
of it. Passages that have enough previously seen min-hashes but were not confirmed in step 4 take two more steps:

5. Look up the whole passage to detect exact duplicates, and look up each shingle to prune the passage if too many
   are missing from earlier documents.
6. Apply prefix filtering: if up to k shingles may differ, every matching source contains one of the passage's k + 1
   rarest. Compare it with all distinct earlier segments that contain one of those, in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    RangeHasher,
    distinct_counts,
    merge_intervals,
    merge_intervals_by,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sort_rows,
)
from matchlake.llm.batches import (
    ColumnBatch,
    select_id_and_text,
    to_list_array,
    map_batched_groups,
    map_chunks,
    to_struct_array,
    with_row_struct,
)
from matchlake.llm.compact_windows import compact_windows
from matchlake.llm.key_filter import KeyFilter, build_key_filter, semi_join_on_doc_id
from matchlake.llm.parcels import map_with_firsts
from matchlake.llm.scratch import ScratchStorage
from matchlake.llm.spans import remove_spans, collect_spans, variant
from matchlake.llm.words import Shingles, Words
from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import checkpoint

_SPAN_SCHEMA = "doc_id long, variant long, start long, stop long"
_PROBE_SCHEMA = f"{_SPAN_SCHEMA}, key long, text string, settled array<struct<first: long, last: long>>"
_UNCONFIRMED_SCHEMA = "doc_id long, variant long, text string, edges array<long>, spans array<struct<start: long, stop: long>>"
_SHARED_KEY_SCHEMA = "doc_id long, keys array<long>, holders array<long>"
_CANDIDATE_SCHEMA = "doc_id long, source long, start long, stop long, source_start long, source_stop long, edges array<long>"

# Maximum number of shingle lookup passes. Each pass frees its shuffle files before the next begins.
_MAX_PASSES = 4

# Low estimate of bytes per word, used only to size the window buckets.
_BYTES_PER_WORD = 5

# Size of each side of a tile, and a fixed overhead per segment that bounds the number of rows in a tile.
_TILE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 1000

# Columns that identify a tile. With few targets, comparing all of them at once is faster than pruning.
_TILE_KEYS = "key", "row", "column"
_SMALL_TILE_TARGETS = 16

# First and last word indices (inclusive) of runs of consecutive words.
Runs = tuple[np.ndarray, np.ndarray]


class PassageConfig(NamedTuple):
    """Similarity and candidate generation settings for passage deduplication.

    Two passages of `words` words are similar if the Jaccard similarity of their shingle multisets reaches `threshold`.
    They become candidates for verification if their min-hashes match for at least `enough` of the `hashes` functions.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    enough: int = 2

    @property
    def tokens(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        return ceil(2 * self.tokens * self.threshold / (1 + self.threshold) - 1e-9)


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` half-open character spans for every row.

    Passages are compared with the input texts of documents with smaller ids, ignoring case and punctuation, so the
    earliest occurrence is always kept. A removed run starts and ends with words found in its source, and is at least
    one passage long. Rows that share an id are not compared with each other, and rows with a null id are neither
    deduplicated nor used as sources. Null text is treated as empty, long texts are never truncated, and empty input
    produces empty output.
    """
    deduped_df = _with_deduplicated_text(
        with_row_struct(select_id_and_text(docs)), config
    )
    return deduped_df.select("doc_id", F.col("cut.kept").alias("text"), "cut.removed")


def drop_repeated_passages(
    docs: DataFrame,
    config: PassageConfig = PassageConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove duplicate passages from `text` and write the new character count to `length_column`, if given.

    Rows that lose all their words are dropped, and rows without duplicates are unchanged. Other columns may have any name.
    """
    is_unchanged = F.size("cut.removed") == 0
    updated_row = F.col("row").withField("text", F.col("cut.kept"))
    if length_column:
        updated_row = updated_row.withField(
            length_column,
            F.length("cut.kept").cast(docs.schema[length_column].dataType),
        )
    retained_df = _with_deduplicated_text(with_row_struct(docs), config).filter(
        is_unchanged | F.col("cut.kept").rlike(r"[\p{L}\p{N}]")
    )
    return retained_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _with_deduplicated_text(df: DataFrame, config: PassageConfig) -> DataFrame:
    texts = df.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    with ScratchStorage(df.sparkSession, "passage-dedup") as scratch:
        duplicate_spans = checkpoint(
            collect_spans(
                _find_duplicate_spans(texts, config, scratch).distinct(),
                "doc_id",
                "variant",
            )
        )
    joined_df = skew_join(
        df.select("doc_id", variant(), "row"),
        duplicate_spans,
        ["doc_id", "variant"],
        "left",
    )
    deduped_col = remove_spans(
        F.col("row.text").cast("string"), F.col("spans"), "string"
    )
    # The generator stops Catalyst from evaluating the span removal twice when the result is filtered.
    return joined_df.withColumn("cut", F.explode_outer(F.array(deduped_col)))


def _find_duplicate_spans(
    texts: DataFrame, config: PassageConfig, scratch: ScratchStorage
) -> DataFrame:
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    minhash_matches = scratch.keep(_generate_candidates(texts, estimated_words, config))
    candidates = minhash_matches.filter("edges IS NULL")
    start_ranges = minhash_matches.filter("edges IS NOT NULL").select("doc_id", "edges")
    candidate_texts = scratch.keep(
        _extract_candidate_texts(texts, candidates, start_ranges)
    )
    verified = scratch.keep(
        map_chunks(
            _pair_candidate_texts(candidate_texts),
            lambda chunk: _verify_candidates(chunk, config),
            _SPAN_SCHEMA,
        )
    )

    unconfirmed = candidate_texts.filter(F.col("edges").isNotNull()).drop("candidate")
    unconfirmed = skew_join(
        unconfirmed,
        collect_spans(verified, "doc_id", "variant"),
        ["doc_id", "variant"],
        "left",
    )
    unconfirmed = scratch.keep(
        map_chunks(
            unconfirmed,
            lambda chunk: _with_lookup_keys(chunk, config),
            f"{_UNCONFIRMED_SCHEMA}, sought array<long>",
        )
    )
    scratch.drop(minhash_matches, candidate_texts)
    shared_keys = _find_shared_keys(
        texts,
        estimated_words,
        config,
        build_key_filter(unconfirmed.select(F.explode("sought").alias("key"))),
        scratch,
    )
    enriched_df = unconfirmed.drop("sought").join(
        _merge_shared_keys(shared_keys), "doc_id"
    )
    probes = scratch.keep(
        map_chunks(
            enriched_df,
            lambda chunk: _find_exact_matches_and_probes(chunk, config),
            _PROBE_SCHEMA,
        )
    )
    scratch.drop(unconfirmed)

    exact_matches = probes.filter("key IS NULL").select(verified.columns)
    probes = probes.filter("key IS NOT NULL")
    tiles = _assign_tiles(
        probes, scratch.keep(_build_targets(texts, shared_keys, probes, config))
    )
    near_matches = scratch.keep(
        map_batched_groups(
            tiles, _TILE_KEYS, lambda batch: _compare_tiles(batch, config), _SPAN_SCHEMA
        )
    )
    return verified.union(exact_matches).union(near_matches)


def _extract_candidate_texts(
    texts: DataFrame, candidates: DataFrame, start_ranges: DataFrame
) -> DataFrame:
    """Fetch the text of both sides of each `candidate`, and of the documents with `edges`, in a single join."""
    query = F.struct("doc_id", "start", "stop")
    source = F.struct("source", "source_start", "source_stop").cast(
        "struct<doc_id: long, start: long, stop: long>"
    )
    sides = candidates.select(
        F.struct("doc_id", "source", "start").alias("candidate"),
        F.inline(F.array(query, source)),
    )
    joined_df = texts.join(
        sides.unionByName(start_ranges, allowMissingColumns=True), "doc_id"
    )
    start = F.col("start").cast("int")
    stop = F.col("stop").cast("int")
    segment_text = F.coalesce(F.col("text").substr(start + 1, stop - start), "text")
    return joined_df.select(
        "doc_id", variant(), "candidate", "edges", segment_text.alias("text")
    )


def _pair_candidate_texts(candidate_texts: DataFrame) -> DataFrame:
    """Pair each candidate's `own` and `source` text. Multiple pairs occur only if different texts share an id."""
    sides = candidate_texts.dropna(subset="candidate").select(
        "candidate.*", F.col("doc_id").alias("quoted"), "variant", "text"
    )
    is_query = F.col("quoted") == F.col("doc_id")
    grouped_df = sides.groupBy("doc_id", "source", "start").agg(
        F.collect_set(
            F.when(is_query, F.struct("variant", F.col("text").alias("own")))
        ).alias("owns"),
        F.collect_set(F.when(~is_query, F.col("text"))).alias("sources"),
    )
    return grouped_df.select(
        "doc_id", "start", F.inline("owns"), F.explode("sources").alias("source")
    )


def _generate_candidates(
    texts: DataFrame, estimated_words: float, config: PassageConfig
) -> DataFrame:
    """Return the candidates to verify and, in separate rows, each document's `edges`.

    Each window whose min-hash occurs in an earlier document is linked to the first such window as its source. A
    window's passages start in the character range [`start`, `until`), and the last one ends at `stop`.
    """

    def link_windows(
        windows: np.ndarray, first_windows: np.ndarray, _: np.ndarray
    ) -> ColumnBatch:
        (_, doc_id, start, length, until), (
            _,
            source,
            source_start,
            source_length,
            _,
        ) = (windows, first_windows)
        links = {
            "doc_id": doc_id,
            "start": start,
            "until": start + until,
            "stop": start + length,
            "source": source,
        }
        links |= {
            "source_start": source_start,
            "source_stop": source_start + source_length,
        }
        valid_indices = np.flatnonzero(source < doc_id)
        links = {name: values.take(valid_indices) for name, values in links.items()}
        return _union_by_name(
            _find_candidate_segments(links, config.enough),
            _find_candidate_start_ranges(links, config.enough),
        )

    estimated_windows = estimated_words * config.hashes * 2 / (config.tokens + 1)
    return map_with_firsts(
        texts,
        lambda chunk: _build_window_records(chunk, config),
        estimated_windows,
        link_windows,
        _CANDIDATE_SCHEMA,
    )


def _build_window_records(chunk: pa.RecordBatch, config: PassageConfig) -> np.ndarray:
    """Build compact window records, merging adjacent windows with equal hashes. `until` and `stop` are relative to `start`."""
    words = Words(chunk["text"])
    tokens = words.shingles(config.shingle_words)
    sizes = np.bincount(tokens.owners, minlength=len(chunk))
    doc_ids = chunk["doc_id"].to_numpy()
    records = []
    for seed in mix64(np.arange(config.hashes)):
        hashes = mix64(tokens.hashes ^ seed)
        starts, centres, stops = compact_windows(hashes, sizes, config.tokens)
        is_group_start = run_start_mask(tokens.owners[centres], hashes[centres])
        firsts = tokens.firsts[
            np.maximum(starts, centres - config.tokens + 1)[is_group_start]
        ]
        lasts = tokens.firsts[
            np.minimum(centres, stops - config.tokens)[np.roll(is_group_start, -1)]
        ]
        start, stop = words.span(firsts, lasts + config.words - 1)
        until = words.starts[lasts + 1] - words.starts[firsts]
        keys = mix64(hashes[centres[is_group_start]]).view(np.int64)
        records.append(
            np.stack([keys, doc_ids[words.owners[firsts]], start, stop - start, until])
        )
    return np.hstack(records)


def _sweep_window_endpoints(
    links: ColumnBatch, *keys: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the link index, position and number of active windows at each window endpoint, in sorted order."""
    positions = np.append(links["start"], links["until"])
    num_links = len(links["start"])
    order, is_group_start = sort_rows(
        [*(np.tile(links[key], 2) for key in keys), positions]
    )
    active_counts = np.cumsum(np.where(order < num_links, 1, -1))[
        np.roll(is_group_start, -1)
    ]
    return (
        np.where(order < num_links, order, order - num_links),
        positions[order],
        active_counts[np.cumsum(is_group_start) - 1],
    )


def _find_candidate_segments(links: ColumnBatch, min_matches: int) -> ColumnBatch:
    """Merge overlapping windows per source, keeping segments where at least `min_matches` hashes agree on a passage."""
    link_indices, _, active_counts = _sweep_window_endpoints(links, "doc_id", "source")
    segment_starts = np.flatnonzero(np.roll(active_counts, 1) == 0)
    is_candidate = np.maximum.reduceat(active_counts, segment_starts) >= min_matches
    reducers = dict.fromkeys(("doc_id", "source", "start", "source_start"), np.minimum)
    reducers |= dict.fromkeys(("stop", "source_stop"), np.maximum)
    return {
        name: reducer.reduceat(links[name].take(link_indices), segment_starts)[
            is_candidate
        ]
        for name, reducer in reducers.items()
    }


def _find_candidate_start_ranges(links: ColumnBatch, min_matches: int) -> ColumnBatch:
    """Return each document's `edges`, which bound the starts of passages with at least `min_matches` previously seen min-hashes."""
    link_indices, positions, active_counts = _sweep_window_endpoints(links, "doc_id")
    is_boundary = (active_counts >= min_matches) != (
        np.roll(active_counts, 1) >= min_matches
    )
    return _group_by_document(
        links["doc_id"][link_indices[is_boundary]], edges=positions[is_boundary]
    )


def _group_by_document(doc_ids: np.ndarray, **columns: np.ndarray) -> ColumnBatch:
    """Collect each column into one list per document. `doc_ids` must be sorted."""
    is_group_start = run_start_mask(doc_ids)
    rows = np.cumsum(is_group_start) - 1
    return {"doc_id": doc_ids[is_group_start]} | {
        name: to_list_array(values, rows, is_group_start.sum())
        for name, values in columns.items()
    }


def _union_by_name(*parts: ColumnBatch) -> ColumnBatch:
    """Union batches by column name, filling missing columns with null."""
    table = pa.concat_tables(map(pa.table, parts), promote_options="default")
    return {name: table[name].combine_chunks() for name in table.column_names}


def _verify_candidates(chunk: pa.RecordBatch, config: PassageConfig) -> ColumnBatch:
    """Return the spans of each `own` segment whose passages are similar to one in its `source` segment."""
    is_exact_match = pc.equal(chunk["own"], chunk["source"])
    exact_matches = chunk.filter(is_exact_match)
    words = Words(exact_matches["own"])
    long_enough = words.counts >= config.words
    full_runs = (
        words.first_words[:-1][long_enough],
        words.first_words[1:][long_enough] - 1,
    )
    return _union_by_name(
        _to_document_spans(exact_matches, words, *full_runs),
        _verify_by_alignment(chunk.filter(pc.invert(is_exact_match)), config),
    )


def _verify_by_alignment(chunk: pa.RecordBatch, config: PassageConfig) -> ColumnBatch:
    """Verify segments that differ from their source, aligning each passage on its first, last and middle shared shingle."""
    words, length = Words(chunk["own"]), config.tokens
    query = words.shingles(config.shingle_words)
    source = Words(chunk["source"]).shingles(config.shingle_words)
    query_keys, source_keys = (
        tokens.hashes + GOLDEN_RATIO_64 * tokens.owners.view(np.uint64)
        for tokens in (query, source)
    )
    source_positions = (
        pc.index_in(query_keys, value_set=pa.array(source_keys))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(source_positions >= 0)
    match_prefix_sums = sizes_to_offsets(source_positions >= 0)
    source_offsets = sizes_to_offsets(np.bincount(source.owners, minlength=len(chunk)))

    starts = np.flatnonzero(
        match_prefix_sums[length:] - match_prefix_sums[:-length] >= config.min_common
    )
    rows = query.owners[starts]
    starts = starts[
        (rows == query.owners[starts + length - 1])
        & (np.diff(source_offsets)[rows] >= length)
    ]
    rows = query.owners[starts]
    firsts = match_prefix_sums[starts]
    lasts = match_prefix_sums[starts + length] - 1
    is_similar = np.zeros(len(starts), bool)
    for anchors in (matched[firsts], matched[lasts], matched[(firsts + lasts) // 2]):
        aligned_starts = np.clip(
            source_positions[anchors] - (anchors - starts),
            source_offsets[rows],
            source_offsets[rows + 1] - length,
        )
        overlaps = _count_common_tokens(
            query.hashes,
            starts[~is_similar],
            source.hashes,
            aligned_starts[~is_similar],
            length,
        )
        is_similar[~is_similar] = overlaps >= config.min_common

    matched_runs = (
        query.firsts[matched[firsts[is_similar]]],
        query.firsts[matched[lasts[is_similar]]] + config.shingle_words - 1,
    )
    return _to_document_spans(chunk, words, *_filter_long_runs(matched_runs, config))


def _count_common_tokens(
    query: np.ndarray,
    query_starts: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the multiset intersection size of each pair of passages at `query_starts` and `source_starts`."""
    overlaps = np.full(len(query_starts), length)
    differing = np.flatnonzero(
        RangeHasher(query)(query_starts, query_starts + length)
        != RangeHasher(source)(source_starts, source_starts + length)
    )
    for start in range(0, len(differing), 4096):
        batch = differing[start : start + 4096]
        bags = [
            sliding_window_view(tokens, length)[starts[batch]]
            for tokens, starts in ((query, query_starts), (source, source_starts))
        ]
        merged = np.sort(np.hstack([_multisets_to_sets(bag) for bag in bags]), axis=1)
        overlaps[batch] = np.count_nonzero(merged[:, 1:] == merged[:, :-1], axis=1)
    return overlaps


def _multisets_to_sets(bags: np.ndarray) -> np.ndarray:
    """Convert each row to a set by adding each token's zero-based occurrence index to its hash."""
    bags = np.sort(bags, axis=1)
    rows_with_duplicates = np.flatnonzero((bags[:, 1:] == bags[:, :-1]).any(axis=1))
    positions = np.arange(bags.shape[1], dtype=np.uint64)
    is_group_start = (
        np.diff(bags[rows_with_duplicates], axis=1, prepend=np.uint64(0)) != 0
    )
    bags[rows_with_duplicates] += positions - np.maximum.accumulate(
        positions * is_group_start, axis=1
    )
    return bags


def _find_unconfirmed_passages(
    chunk: pa.RecordBatch, words: Words, config: PassageConfig
) -> tuple[np.ndarray, Runs]:
    """Return the first word indices of unverified passages that start between `edges`, and the verified `spans` as runs."""

    def to_chunk_offsets(lists: pa.Array, values: pa.Array) -> np.ndarray:
        rows = _list_parent_indices(lists)
        return np.minimum(
            words.text_starts[rows] + values.to_numpy(), words.text_starts[rows + 1] - 1
        )

    edges = np.searchsorted(
        words.starts, to_chunk_offsets(chunk["edges"], chunk["edges"].flatten())
    )
    limits = (
        words.first_words[_list_parent_indices(chunk["edges"])[::2] + 1]
        - config.words
        + 1
    )
    starts = concat_ranges(
        edges[::2], np.maximum(np.minimum(edges[1::2], limits) - edges[::2], 0)
    )
    spans = chunk["spans"]
    span_starts, span_stops = merge_intervals(
        *(to_chunk_offsets(spans, endpoints) for endpoints in spans.flatten().flatten())
    )
    verified = (
        np.searchsorted(words.starts, span_starts),
        np.searchsorted(words.stops, span_stops, "right") - 1,
    )
    return (
        starts[~_is_contained((starts, starts + config.words - 1), verified)],
        verified,
    )


def _with_lookup_keys(chunk: pa.RecordBatch, config: PassageConfig) -> ColumnBatch:
    """Return the rows with unconfirmed passages, adding those passages' shingle hashes as `sought`."""
    words = Words(chunk["text"])
    positions = _token_positions(
        _find_unconfirmed_passages(chunk, words, config)[0], config
    )
    keys = RangeHasher(words.hashes)(positions, positions + config.shingle_words).view(
        np.int64
    )
    rows, lookup_keys = _group_by_document(
        words.owners[positions], sought=keys
    ).values()
    return {name: chunk[name].take(rows) for name in chunk.column_names} | {
        "sought": lookup_keys
    }


def _find_shared_keys(
    texts: DataFrame,
    estimated_words: float,
    config: PassageConfig,
    key_filter: KeyFilter,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return each document's `keys` that pass the filter and occur more than once in the corpus.

    `holders` is each key's document frequency, or 0 if no earlier document contains it. A more saturated filter lets
    more false positives through, so the shuffle is then split into several passes.
    """
    num_passes = max(ceil(key_filter.false_share() * _MAX_PASSES), 1)

    def collect_frequencies(
        records: np.ndarray, first_records: np.ndarray, counts: np.ndarray
    ) -> ColumnBatch:
        (keys, doc_ids), order = records, np.argsort(records[1])
        return _group_by_document(
            doc_ids[order],
            keys=keys[order],
            holders=(counts * (first_records[1] < doc_ids))[order],
        )

    def build_pass_records(pass_index: int, chunk: pa.RecordBatch) -> np.ndarray:
        records = _build_shingle_records(chunk, config, key_filter)
        return records.compress(records[0] % num_passes == pass_index, axis=1)

    pass_dfs = (
        map_with_firsts(
            texts,
            partial(build_pass_records, pass_index),
            estimated_words / 2,
            collect_frequencies,
            _SHARED_KEY_SCHEMA,
        )
        for pass_index in range(num_passes)
    )
    return reduce(DataFrame.union, map(scratch.keep, pass_dfs))


def _build_shingle_records(
    chunk: pa.RecordBatch, config: PassageConfig, key_filter: KeyFilter
) -> np.ndarray:
    """Build each text's distinct (hash, id) records for shingles that pass the filter and passages whose shingles all do."""
    words, records = Words(chunk["text"]), []
    hasher = RangeHasher(words.hashes)
    shingle_starts = np.flatnonzero(
        key_filter.may_hold(hasher.windows(config.shingle_words).view(np.int64))
    )
    lasts = shingle_starts[config.tokens - 1 :]
    passage_starts = lasts[
        lasts - shingle_starts[: len(lasts)] == config.tokens - 1
    ] - (config.tokens - 1)
    for starts, width in (
        (passage_starts, config.words),
        (shingle_starts, config.shingle_words),
    ):
        starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
        rows = words.owners[starts]
        hashes = hasher(starts, starts + width)
        distinct_indices = distinct_counts(rows, hashes)[0]
        records.append(
            np.stack(
                [
                    hashes[distinct_indices].view(np.int64),
                    chunk["doc_id"].to_numpy()[rows[distinct_indices]],
                ]
            )
        )
    return np.hstack(records)


def _merge_shared_keys(shared_keys: DataFrame) -> DataFrame:
    """Merge the `keys` and `holders` from all passes into one row per document."""
    grouped_df = shared_keys.groupBy("doc_id").agg(
        F.collect_list(F.struct("keys", "holders")).alias("parts")
    )
    return grouped_df.select(
        "doc_id",
        *(F.flatten(f"parts.{name}").alias(name) for name in ("keys", "holders")),
    )


def _find_exact_matches_and_probes(
    chunk: pa.RecordBatch, config: PassageConfig
) -> ColumnBatch:
    """Return exact duplicate spans (null `key`) and probe segments around the rarest shingles of unresolved passages.

    A passage is unresolved if a source containing all its previously seen shingles (`holders` > 0) would add to the
    runs already confirmed in `settled`.
    """
    words = Words(chunk["text"])
    (starts, settled), hasher = _find_unconfirmed_passages(
        chunk, words, config
    ), RangeHasher(words.hashes)
    keys, counts = (chunk[name].flatten().to_numpy() for name in ("keys", "holders"))
    salted_keys = pa.array(
        _salt_hashes_by_row(keys, _list_parent_indices(chunk["keys"]))
    )

    def get_doc_freqs(firsts: np.ndarray, width: int) -> np.ndarray:
        key_indices = pc.index_in(
            _salt_hashes_by_row(hasher(firsts, firsts + width), words.owners[firsts]),
            value_set=salted_keys,
        )
        return np.append(counts, 0)[key_indices.fill_null(-1).to_numpy()]

    exact_starts = starts[get_doc_freqs(starts, config.words) > 0]
    exact_runs = merge_intervals(exact_starts, exact_starts + config.words - 1)
    settled = _merge_runs(settled, exact_runs)
    positions = _token_positions(starts, config)
    doc_freqs = np.zeros_like(words.starts)
    doc_freqs[positions] = get_doc_freqs(positions, config.shingle_words)
    starts, viable_runs = _filter_viable_passages(doc_freqs > 0, starts, config)
    starts = starts[
        _is_contained(
            viable_runs, _filter_long_runs(_merge_runs(viable_runs, settled), config)
        )
        & ~_is_contained(viable_runs, settled)
    ]

    token_indices = starts[:, None] + np.arange(config.tokens)
    ranked = np.sort(doc_freqs[token_indices] * len(doc_freqs) + token_indices, axis=1)
    rarest = np.unique(
        ranked[:, : config.tokens - config.min_common + 1] % len(doc_freqs)
    )
    (firsts, lasts), probes = _extract_context_segments(
        chunk, words, rarest[doc_freqs[rarest] > 0], config
    )
    low = np.searchsorted(settled[1], firsts)
    high = np.searchsorted(settled[0], lasts, "right")
    overlapping = concat_ranges(low, high - low)
    rows = sizes_to_parent_indices(high - low)
    runs = to_struct_array(
        first=settled[0][overlapping] - firsts[rows],
        last=settled[1][overlapping] - firsts[rows],
    )
    return _union_by_name(
        probes | {"settled": to_list_array(runs, rows, len(firsts))},
        _to_spans(chunk, words, *exact_runs),
    )


def _extract_context_segments(
    chunk: pa.RecordBatch, words: Words, positions: np.ndarray, config: PassageConfig
) -> tuple[Runs, dict]:
    """Return the word range, span and `text` of the segment around each shingle in `positions`.

    A segment covers the passages that contain the shingle and the passages that overlap those. Nearby occurrences of
    a shingle share one segment of bounded length.
    """
    keys = RangeHasher(words.hashes)(positions, positions + config.shingle_words).view(
        np.int64
    )
    margin = 2 * config.words
    order = np.argsort(keys, kind="stable")
    keys, positions, rows = (
        keys[order],
        positions[order],
        words.owners[positions[order]],
    )
    is_group_start = run_start_mask(
        keys, rows, (positions - words.first_words[rows]) // margin
    )
    firsts = np.maximum(positions - margin, words.first_words[rows])[is_group_start]
    lasts = np.minimum(positions + margin, words.first_words[rows + 1] - 1)[
        np.roll(is_group_start, -1)
    ]
    bounds = zip(words.starts[firsts], words.stops[lasts], strict=True)
    texts = pa.array(
        (
            words.codes[start:stop].tobytes().decode("utf-32-le")
            for start, stop in bounds
        ),
        pa.string(),
    )
    return (firsts, lasts), _to_spans(chunk, words, firsts, lasts) | {
        "key": keys[is_group_start],
        "text": texts,
    }


def _build_targets(
    texts: DataFrame, shared_keys: DataFrame, probes: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return each distinct segment around a probed `key`, with its smallest id, from documents before the key's last probe."""
    probe_filter = build_key_filter(probes)

    def filter_probed_keys(chunk: pa.RecordBatch) -> ColumnBatch:
        keys = chunk["keys"].flatten().to_numpy()
        is_match = probe_filter.may_hold(keys)
        return {
            "key": keys[is_match],
            "doc_id": chunk["doc_id"].take(
                _list_parent_indices(chunk["keys"])[is_match]
            ),
        }

    target_keys = map_chunks(
        shared_keys.select("doc_id", "keys"),
        filter_probed_keys,
        "key long, doc_id long",
    )
    target_keys = skew_join(
        target_keys, probes.groupBy("key").agg(F.max("doc_id").alias("last")), "key"
    )
    target_keys = (
        target_keys.filter(F.col("doc_id") < F.col("last"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )

    def extract_target_segments(chunk: pa.RecordBatch) -> ColumnBatch:
        words = Words(chunk["text"])
        tokens = words.shingles(config.shingle_words)
        keys = pa.array(
            _salt_hashes_by_row(
                chunk["keys"].flatten().to_numpy(), _list_parent_indices(chunk["keys"])
            )
        )
        is_match = np.asarray(
            pc.is_in(_salt_hashes_by_row(tokens.hashes, tokens.owners), value_set=keys)
        )
        return _extract_context_segments(chunk, words, tokens.firsts[is_match], config)[
            1
        ]

    target_docs = (
        semi_join_on_doc_id(texts, target_keys)
        .join(target_keys, "doc_id")
        .select("*", variant())
    )
    segments = map_chunks(
        target_docs, extract_target_segments, "key long, text string, doc_id long"
    )
    return segments.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id"))


def _assign_tiles(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Hash-partition each key's probes into rows and targets into columns, replicating them so every pair shares one tile."""
    sides = probes.unionByName(targets, allowMissingColumns=True).withColumn(
        "probing", F.col("start").isNotNull()
    )
    is_probe = F.col("probing")
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    bucket_counts = (
        F.ceil(F.sum(F.when(side, row_bytes)) / _TILE_BYTES)
        for side in (is_probe, ~is_probe)
    )
    sized_df = skew_join(
        sides,
        sides.groupBy("key")
        .agg(*bucket_counts)
        .toDF("key", "probes", "targets")
        .dropna(),
        "key",
    )

    def assign_buckets(is_partitioned_side: Column, count_column: str) -> Column:
        hash_bucket = F.array(
            F.pmod(F.xxhash64("doc_id", "start", "text"), F.col(count_column))
        )
        return F.explode(
            F.when(is_partitioned_side, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return sized_df.withColumn("row", assign_buckets(is_probe, "probes")).withColumn(
        "column", assign_buckets(~is_probe, "targets")
    )


def _compare_tiles(tiles: pa.Table, config: PassageConfig) -> ColumnBatch:
    """Find the duplicate spans in many tiles, batching those with few targets and no segment that repeats a shingle."""
    is_tile_start = run_start_mask(*(tiles[name].to_numpy() for name in _TILE_KEYS))
    words = Words(tiles["text"])
    tile_ids = np.cumsum(is_tile_start) - 1
    tokens = words.shingles(config.shingle_words)
    is_probe = tiles["probing"].to_numpy()
    doc_ids = tiles["doc_id"].to_numpy()
    targets, (distinct_indices, counts) = np.flatnonzero(~is_probe), distinct_counts(
        tokens.owners, tokens.hashes
    )
    target_counts = np.bincount(tile_ids[targets], minlength=tile_ids[-1] + 1)
    is_batchable = target_counts <= _SMALL_TILE_TARGETS
    is_batchable[tile_ids[tokens.owners[distinct_indices[counts > 1]]]] = False

    probes = np.flatnonzero(is_probe & is_batchable[tile_ids])
    target_indices = concat_ranges(
        sizes_to_offsets(target_counts)[tile_ids[probes]],
        target_counts[tile_ids[probes]],
    )
    pairs = np.stack(
        [probes.repeat(target_counts[tile_ids[probes]]), targets[target_indices]]
    )
    pairs = pairs[
        :,
        (doc_ids[pairs[1]] < doc_ids[pairs[0]])
        & (words.counts[pairs[1]] >= config.words),
    ]
    blocks = np.array_split(pairs, pairs.shape[1] // 512 + 1, axis=1)
    runs = merge_intervals(
        *np.hstack(
            [_find_similar_runs_batched(tokens, *block, config) for block in blocks]
        )
    )
    tile_offsets = np.append(np.flatnonzero(is_tile_start), len(is_tile_start))
    unbatched_spans = (
        _compare_tile(tiles[tile_offsets[tile] : tile_offsets[tile + 1]], config)
        for tile in np.flatnonzero(~is_batchable)
    )
    return _union_by_name(_to_document_spans(tiles, words, *runs), *unbatched_spans)


def _find_similar_runs_batched(
    tokens: Shingles,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    config: PassageConfig,
) -> np.ndarray:
    """Vectorized `_find_similar_runs` for many segment pairs. No segment may contain duplicate shingles.

    Each shingle then has at most one source position, and a passage is similar if enough of those fit in one passage.
    """
    length = config.tokens
    min_common = config.min_common
    query_offsets = np.searchsorted(tokens.owners, query_rows)
    sizes = np.searchsorted(tokens.owners, query_rows, "right") - query_offsets
    token_indices = concat_ranges(query_offsets, sizes)
    pair_ids = sizes_to_parent_indices(sizes)
    salted_keys = pa.array(_salt_hashes_by_row(tokens.hashes, tokens.owners))
    source_positions = (
        pc.index_in(
            _salt_hashes_by_row(tokens.hashes[token_indices], source_rows[pair_ids]),
            value_set=salted_keys,
        )
        .fill_null(-1)
        .to_numpy()
    )
    starts, viable_runs = _filter_viable_passages(
        source_positions >= 0,
        concat_ranges(sizes_to_offsets(sizes)[:-1], np.maximum(sizes - length + 1, 0)),
        config,
    )
    sorted_positions = np.sort(
        source_positions[starts[:, None] + np.arange(length)], axis=1
    )
    lowest = sorted_positions[:, : length - min_common + 1]
    highest = sorted_positions[:, min_common - 1 :]
    is_similar = ((lowest >= 0) & (highest - lowest < length)).any(axis=1)
    firsts, lasts = (endpoints[is_similar] for endpoints in viable_runs)
    first_words = tokens.firsts[token_indices[firsts]]
    runs = np.stack(
        merge_intervals_by(pair_ids[firsts], first_words, first_words + lasts - firsts)[
            1:
        ]
    )
    return runs[:, runs[1] - runs[0] + 1 >= config.words]


def _compare_tile(tile: pa.Table, config: PassageConfig) -> ColumnBatch:
    """Compare a tile's probes with targets from earlier documents to find spans beyond those already confirmed."""
    probes = tile.filter(tile["probing"])
    targets = tile.filter(pc.invert(tile["probing"])).sort_by("doc_id")
    words = Words(probes["text"])
    probe_tokens, target_tokens = (
        side.shingles(config.shingle_words) for side in (words, Words(targets["text"]))
    )
    shared_hashes = pa.array(np.intersect1d(probe_tokens.hashes, target_tokens.hashes))
    probe_codes, target_codes = (
        pc.index_in(side.hashes, value_set=shared_hashes).fill_null(-1).to_numpy()
        for side in (probe_tokens, target_tokens)
    )
    sources = np.split(
        target_tokens.hashes,
        np.searchsorted(target_tokens.owners, np.arange(1, len(targets))),
    )
    token_counts = np.zeros(
        (len(shared_hashes) + 1, len(targets)),
        np.min_scalar_type(max(map(len, sources))),
    )
    np.add.at(token_counts, (target_codes, target_tokens.owners), target_codes >= 0)
    offsets = np.searchsorted(probe_tokens.owners, np.arange(len(probes) + 1))
    matched_runs = [np.zeros((2, 0), np.int64)]
    for row, num_earlier in enumerate(
        np.searchsorted(targets["doc_id"].to_numpy(), probes["doc_id"].to_numpy())
    ):
        token_slice = slice(offsets[row], offsets[row + 1])
        settled = tuple(
            endpoints.to_numpy()
            for endpoints in probes["settled"][row].values.flatten()
        )
        runs = _iter_new_runs(
            probe_tokens.hashes[token_slice],
            settled,
            sources,
            token_counts[probe_codes[token_slice], :num_earlier].T,
            config,
        )
        matched_runs += [np.stack(run) + words.first_words[row] for run in runs]
    return _to_document_spans(probes, words, *merge_intervals(*np.hstack(matched_runs)))


def _iter_new_runs(
    query: np.ndarray,
    settled: Runs,
    sources: list[np.ndarray],
    token_counts: np.ndarray,
    config: PassageConfig,
) -> Iterator[Runs]:
    """Yield the runs of `query` that duplicate a source. `token_counts` has a row per source and a column per query token.

    The counts give an upper bound on the runs a source can match. A source is skipped only if all of those are already
    confirmed in `settled`.
    """
    stride = len(query) + config.shingle_words
    num_processed = 0

    def compute_run_bounds(counts: np.ndarray) -> tuple[np.ndarray, Runs]:
        rows, starts = np.nonzero(
            _count_bag_overlaps(query, counts, config.tokens) >= config.min_common
        )
        padded = np.hstack(
            [counts > 0, np.zeros((len(counts), config.shingle_words), bool)]
        ).ravel()
        firsts, lasts = _filter_long_runs(
            _filter_viable_passages(padded, rows * stride + starts, config)[1], config
        )
        return firsts // stride, (firsts % stride, lasts % stride)

    while num_processed < len(token_counts):
        if (
            num_processed
            and _is_contained(
                compute_run_bounds(
                    token_counts[num_processed:].max(axis=0, keepdims=True)
                )[1],
                settled,
            ).all()
        ):
            return
        block = token_counts[num_processed : 8 * (num_processed + 1)]
        (rows, bounds), is_pending = compute_run_bounds(block), np.ones(
            len(block), bool
        )
        while (
            is_candidate := is_pending[rows] & ~_is_contained(bounds, settled)
        ).any():
            best_row = rows[np.argmax(is_candidate * (bounds[1] - bounds[0] + 1))]
            runs = _find_similar_runs(query, sources[num_processed + best_row], config)
            settled, is_pending[best_row] = _merge_runs(settled, runs), False
            yield runs
        num_processed += len(block)


def _find_similar_runs(
    query: np.ndarray, source: np.ndarray, config: PassageConfig
) -> Runs:
    """Return the runs of `query` whose passages are similar to one in `source`, at any alignment."""
    match_matrix = source[:, None] == query
    length = config.tokens
    prefix_sums = np.zeros((len(source) + 1, len(query)), np.int32)
    np.cumsum(match_matrix, axis=0, out=prefix_sums[1:])
    source_starts = _filter_viable_passages(
        match_matrix.any(axis=1), np.arange(len(source) - length + 1), config
    )[0]
    overlaps = _count_bag_overlaps(
        query, prefix_sums[source_starts + length] - prefix_sums[source_starts], length
    )
    similar_starts = np.flatnonzero((overlaps >= config.min_common).any(axis=0))
    return _filter_long_runs(
        _filter_viable_passages(match_matrix.any(axis=0), similar_starts, config)[1],
        config,
    )


def _count_bag_overlaps(
    query: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the multiset intersection size of each bag and each passage. A row of `counts` holds one bag's token counts.

    A token counts toward a passage that contains it if it has fewer earlier occurrences there than its count in the bag.
    """
    order = np.argsort(query, kind="stable")
    positions = np.arange(len(query))
    stride = len(query) + 1
    cutoff_ranks = np.argsort(order) - counts
    cutoff_positions = np.where(
        cutoff_ranks >= np.searchsorted(query[order], query),
        order.take(cutoff_ranks, mode="clip"),
        -1,
    )
    range_starts = np.maximum(cutoff_positions, positions - length) + (
        np.arange(len(counts))[:, None] * stride + 1
    )
    starts = positions[: max(stride - length, 0)]
    range_start_counts = np.bincount(
        range_starts.ravel(), minlength=len(counts) * stride
    ).reshape(-1, stride)
    return range_start_counts[:, : len(starts)].cumsum(axis=1) - starts


def _filter_viable_passages(
    is_shared: np.ndarray, starts: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, Runs]:
    """Return the starts of passages with enough shared shingles to match, and their runs from first to last shared shingle."""
    positions = np.flatnonzero(is_shared)
    prefix_sums = sizes_to_offsets(is_shared)
    starts = starts[
        prefix_sums[starts + config.tokens] - prefix_sums[starts] >= config.min_common
    ]
    return starts, (
        positions[prefix_sums[starts]],
        positions[prefix_sums[starts + config.tokens] - 1] + config.shingle_words - 1,
    )


def _token_positions(starts: np.ndarray, config: PassageConfig) -> np.ndarray:
    firsts, stops = merge_intervals(starts, starts + config.tokens)
    return concat_ranges(firsts, stops - firsts)


def _filter_long_runs(runs: Runs, config: PassageConfig) -> Runs:
    firsts, lasts = merge_intervals(*runs)
    long_enough = lasts - firsts + 1 >= config.words
    return firsts[long_enough], lasts[long_enough]


def _merge_runs(left: Runs, right: Runs) -> Runs:
    return merge_intervals(np.append(left[0], right[0]), np.append(left[1], right[1]))


def _is_contained(runs: Runs, merged: Runs) -> np.ndarray:
    return (
        np.append(-1, merged[1])[np.searchsorted(merged[0], runs[0], "right")]
        >= runs[1]
    )


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return sizes_to_parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy())


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so they only match within the same row."""
    return hashes.view(np.uint64) + GOLDEN_RATIO_64 * rows.view(np.uint64)


def _to_spans(
    chunk: pa.RecordBatch, words: Words, firsts: np.ndarray, lasts: np.ndarray
) -> dict[str, object]:
    rows, (starts, stops) = words.owners[firsts], words.span(firsts, lasts)
    return {name: chunk[name].take(rows) for name in ("doc_id", "variant")} | {
        "start": starts,
        "stop": stops,
    }


def _to_document_spans(
    segments: pa.Table, words: Words, firsts: np.ndarray, lasts: np.ndarray
) -> dict[str, object]:
    """Like `_to_spans`, but add each segment's `start` so offsets are relative to the full document."""
    spans = _to_spans(segments, words, firsts, lasts)
    segment_offsets = segments["start"].take(words.owners[firsts]).to_numpy()
    return spans | {
        "start": spans["start"] + segment_offsets,
        "stop": spans["stop"] + segment_offsets,
    }
