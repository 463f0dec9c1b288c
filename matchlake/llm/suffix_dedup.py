"""Exact substring deduplication using a distributed suffix array.

Suffixes with a common prefix are adjacent in the suffix array. Comparing the prefixes of adjacent suffixes
therefore splits the array into runs of equal substrings, and in each run only the earliest document keeps its
bytes. Sorting is implemented in `difference_cover`.

Two optimisations shrink the array without changing the result. First, identical texts are deduplicated. Second,
each substring of the minimum length is assigned an anchor, its n-gram with the smallest hash (winnowing). Equal
substrings have equal anchors, so a substring whose anchor occurs in no other document can't be a duplicate and is
excluded from the array.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    RangeHasher,
    merge_intervals_by,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sliding_minimum,
)
from matchlake.llm.batches import (
    CHUNK_SIZE,
    ColumnBatch,
    chunk_bounds,
    select_id_and_text,
    map_chunks,
)
from matchlake.llm.block_sort import (
    Block,
    BlockSort,
    Fields,
    SortResult,
    split_into_passes,
)
from matchlake.llm.difference_cover import SuffixSorter
from matchlake.llm.parcels import RECORDS_PER_BUCKET, pack, find_duplicate_keys, unpack
from matchlake.llm.scratch import ScratchStorage
from matchlake.llm.spans import remove_spans, merge_spans, collect_spans, variant
from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import checkpoint

_SEGMENT_SCHEMA = "doc_id long, variant long, start long, text binary, likeness long"
_BLOCK_SCHEMA = "text binary, segments binary, size long"
_SPAN_SCHEMA = "doc_id long, variant long, start long, stop long"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = RECORDS_PER_BUCKET
) -> DataFrame:
    """Remove every substring of length `min_bytes` that also occurs in a document with a smaller id.

    For every row, returns `doc_id`, `n_bytes`, the remaining UTF-8 bytes (`kept`) and the merged half-open byte spans
    (`removed`). Removal may split a multi-byte character. Substrings never cross document boundaries and are matched
    against the original input. Rows with the same id are not deduplicated against each other, and rows with a null id
    are left unchanged and never matched. Null text is treated as empty, long texts are not truncated, other columns
    are ignored, and empty input produces empty output. `block_bytes` controls task size and doesn't affect the result.
    """
    binary_docs = select_id_and_text(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    with ScratchStorage(docs.sparkSession, "suffix-dedup") as scratch:
        distinct_docs = binary_docs.filter(
            F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes)
        ).groupBy("text")
        distinct_docs = distinct_docs.agg(F.min("doc_id").alias("doc_id"))
        texts = scratch.keep(
            distinct_docs.select(
                "*", variant(), _digest(), F.length("text").alias("size")
            )
        )
        blocks = _build_candidate_blocks(texts, min_bytes, block_bytes, scratch)
        canonical_docs = scratch.keep(texts.drop("text"))
        scratch.drop(texts)
        duplicate_spans = docs.sparkSession.createDataFrame([], _SPAN_SCHEMA)
        if total_bytes := blocks.agg(F.sum("size")).first()[0]:
            bucket_size = 2 * block_bytes
            duplicate_spans = _find_duplicate_spans(
                split_into_passes(blocks, total_bytes / bucket_size, scratch),
                total_bytes,
                min_bytes,
                bucket_size,
                scratch,
            )
        spans_by_digest = canonical_docs.join(
            collect_spans(duplicate_spans, "doc_id", "variant"),
            ["doc_id", "variant"],
            "left",
        )
        spans_by_digest = checkpoint(
            spans_by_digest.select("digest", F.col("doc_id").alias("original"), "spans")
        )

    n_bytes = F.length("text").cast("long")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("stop"))
    )
    spans = F.when(F.col("doc_id") > F.col("original"), full_span).when(
        F.col("doc_id").isNotNull(), F.col("spans")
    )
    joined = skew_join(
        binary_docs.select("*", _digest()), spans_by_digest, "digest", "left"
    )
    deduplicated = joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        remove_spans(F.col("text"), spans, "binary").alias("cut"),
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*")


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _build_candidate_blocks(
    texts: DataFrame, min_bytes: int, block_bytes: int, scratch: ScratchStorage
) -> DataFrame:
    """Find the text segments whose anchors also occur in another document, and pack them into blocks.

    Similar segments are co-located in a block so that their common sort keys can be combined before each shuffle.
    """
    piece = max(min_bytes // 2, 1)
    estimated_anchor_count = (
        (texts.agg(F.sum("size")).first()[0] or 0) * 2 / (min_bytes - piece + 2)
    )
    fields = ("key", "doc_id", "start", "size")
    extract_anchors = partial(_compute_anchors, piece=piece, min_bytes=min_bytes)
    shared_anchors = find_duplicate_keys(
        texts.select("doc_id", "text"),
        extract_anchors,
        fields,
        estimated_anchor_count,
        across="doc_id",
    )
    anchors_by_doc = (
        shared_anchors.drop("key").repartition("doc_id").sortWithinPartitions("doc_id")
    )
    candidate_spans = scratch.keep(
        map_chunks(
            anchors_by_doc, _merge_anchor_spans, "doc_id long, start long, stop long"
        )
    )
    candidate_docs = texts.select("doc_id", "variant", "text").join(
        collect_spans(candidate_spans, "doc_id"), "doc_id"
    )
    segments = scratch.keep(
        map_chunks(
            candidate_docs,
            lambda chunk: _build_segments(chunk, piece, min_bytes, block_bytes),
            _SEGMENT_SCHEMA,
        )
    )
    sorted_segments = segments.orderBy("likeness", "doc_id").drop("likeness")
    blocks = map_chunks(
        sorted_segments,
        lambda chunk: _pack_blocks(chunk, block_bytes),
        _BLOCK_SCHEMA,
        32 * CHUNK_SIZE,
    )
    blocks = scratch.keep(blocks.withColumn("block", F.monotonically_increasing_id()))
    scratch.drop(candidate_spans, segments)
    return blocks


def _compute_anchors(chunk: pa.RecordBatch, piece: int, min_bytes: int) -> np.ndarray:
    """Return the anchor hash, document id, byte offset and size of each run of substrings with the same anchor."""
    texts = chunk["text"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    text_offsets = sizes_to_offsets(sizes)
    max_starts = np.cumsum(sizes) - min_bytes
    hashes = RangeHasher(np.frombuffer(b"".join(texts), np.uint8)).polynomials(piece)
    anchors = sliding_minimum(hashes, min_bytes - piece + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[text_offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    last_starts = np.minimum(
        np.append(starts[1:], len(anchors)) - 1, max_starts[row_indices]
    )
    keys = mix64(anchors[starts]).view(np.int64)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    return np.stack(
        [
            keys,
            doc_ids,
            starts - text_offsets[row_indices],
            last_starts - starts + min_bytes,
        ]
    ).compress(starts <= last_starts, axis=1)


def _merge_anchor_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    """Merge the byte spans of each document's shared anchors. Most overlap, so this greatly reduces the row count."""
    doc_ids, starts, sizes = (column.to_numpy() for column in chunk.columns)
    is_doc_start = run_start_mask(doc_ids)
    doc_indices, starts, stops = merge_intervals_by(
        np.cumsum(is_doc_start) - 1, starts, starts + sizes
    )
    return {
        "doc_id": doc_ids[is_doc_start][doc_indices],
        "start": starts,
        "stop": stops,
    }


def _build_segments(
    chunk: pa.RecordBatch, piece: int, min_bytes: int, block_bytes: int
) -> ColumnBatch:
    """Extract candidate segments, with their minimum anchor as `likeness`. Long spans yield overlapping segments."""
    texts = chunk["text"].to_pylist()
    row_indices = []
    segment_starts = []
    segments = []
    for row, span_start, span_stop in zip(
        *(field.tolist() for field in merge_spans(chunk["spans"])), strict=True
    ):
        stop = min(span_stop, len(texts[row]))
        for start in range(span_start, stop - min_bytes + 1, block_bytes):
            row_indices.append(row)
            segment_starts.append(start)
            segments.append(
                texts[row][start : min(start + block_bytes + min_bytes - 1, stop)]
            )
    sizes = np.array([len(segment) for segment in segments], np.int64)
    hashes = RangeHasher(np.frombuffer(b"".join(segments), np.uint8)).polynomials(piece)
    segment_hashes = hashes[
        concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - piece + 1)
    ]
    min_hashes = mix64(
        np.minimum.reduceat(segment_hashes, sizes_to_offsets(sizes - piece + 1)[:-1])
    ).view(np.int64)
    key_columns = {
        name: chunk[name].take(np.array(row_indices, np.int64))
        for name in ("doc_id", "variant")
    }
    return key_columns | {
        "start": segment_starts,
        "text": segments,
        "likeness": min_hashes,
    }


def _pack_blocks(chunk: pa.RecordBatch, block_bytes: int) -> ColumnBatch:
    """Concatenate segments into blocks, recording each segment's document id, variant, start offset and size."""
    segments = chunk["text"].to_pylist()
    metadata = np.array(
        [
            *(chunk[name] for name in ("doc_id", "variant", "start")),
            [len(segment) for segment in segments],
        ]
    )
    bounds = list(chunk_bounds(metadata[3], block_bytes))
    block_texts = [b"".join(segments[start:stop]) for start, stop in bounds]
    return {
        "text": block_texts,
        "segments": [pack(metadata[:, start:stop]) for start, stop in bounds],
        "size": [len(text) for text in block_texts],
    }


def _find_duplicate_spans(
    passes: list[DataFrame],
    total_bytes: int,
    min_bytes: int,
    bucket_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Sort the suffixes and return the spans of the prefixes that also occur in an earlier document.

    Each merge bucket is a contiguous range of the suffix array, so adjacent suffixes are compared locally. Suffixes
    tie if and only if their first `min_bytes` bytes are equal, so runs never cross buckets and hash collisions can't
    cause false matches.
    """

    def build_start_mask(block: Block) -> np.ndarray:
        substring_counts = unpack(block["segments"])[3] - min_bytes + 1
        run_lengths = np.column_stack(
            [substring_counts, np.full_like(substring_counts, min_bytes - 1)]
        )
        return np.repeat(
            np.tile([True, False], len(substring_counts)), run_lengths.ravel()
        )

    def locate_substrings(block: Block) -> tuple[list[np.ndarray], np.ndarray]:
        doc_ids, _, _, sizes = unpack(block["segments"])
        offsets = sizes_to_offsets(sizes)
        starts = []
        substring_doc_ids = []
        for residue in range(3):
            first_indices = (offsets[:-1] - residue + 2) // 3
            counts = (offsets[1:] - min_bytes - residue) // 3 + 1 - first_indices
            starts.append(concat_ranges(first_indices, counts) * 3 + residue)
            substring_doc_ids.append(np.repeat(doc_ids, counts))
        return starts, np.concatenate(substring_doc_ids)

    def find_min_doc_ids(records: np.ndarray) -> tuple[np.ndarray, list[int]]:
        return _min_doc_id_per_run(merge.smaller(records), records[-1]), []

    def compute_max_retained_ids(result: SortResult) -> np.ndarray:
        """Return the largest id that may keep each substring: the block minimum, minus 1 if another block's is lower."""
        return result.values() - result.answers

    def build_spans(
        block: Block, records: Fields, max_retained_ids: np.ndarray
    ) -> ColumnBatch:
        doc_ids, variants, segment_starts, sizes = unpack(block["segments"])
        offsets = sizes_to_offsets(sizes)
        is_duplicate = np.zeros(len(block["text"]), bool)
        is_duplicate[np.concatenate(locate_substrings(block)[0])] = (
            max_retained_ids < records[-1]
        )
        is_run_start = run_start_mask(is_duplicate)
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        starts, run_lengths = (
            values[is_duplicate[starts]]
            for values in (starts, np.diff(starts, append=len(is_run_start)))
        )
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        starts += (segment_starts - offsets[:-1])[segment_indices]
        stops = starts + run_lengths + min_bytes - 1
        return {
            "doc_id": doc_ids[segment_indices],
            "variant": variants[segment_indices],
            "start": starts,
            "stop": stops,
        }

    sorter = SuffixSorter(passes, scratch, bucket_size)
    merge = sorter.merge_texts(total_bytes, min_bytes, build_start_mask)
    sort_spec = merge.question(
        locate_substrings, np.minimum, find_min_doc_ids
    )._replace(shorten=np.less)
    block_sort = BlockSort(sorter.waves, sort_spec, total_bytes, bucket_size, scratch)
    return reduce(
        DataFrame.union,
        block_sort.deliver(compute_max_retained_ids, build_spans, _SPAN_SCHEMA),
    )


def _min_doc_id_per_run(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each suffix, return the minimum document id among all suffixes with the same prefix."""
    suffix_array = np.argsort(ranks, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(ranks.take(suffix_array)))
    run_min_ids = np.minimum.reduceat(doc_ids.take(suffix_array), run_starts)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        run_min_ids, np.diff(run_starts, append=len(ranks))
    )
    return min_doc_ids
