"""Helpers for collecting, merging and removing text spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import merge_intervals_by, sizes_to_parent_indices
from matchlake.llm.batches import chunked_udf, to_list_array, to_struct_array


def variant() -> Column:
    """Hash `text` to distinguish rows with the same id, so that a span is removed only from its source text."""
    return F.xxhash64("text").alias("variant")


def collect_spans(df: DataFrame, *keys: str) -> DataFrame:
    """Collect `start` and `stop` into a `spans` array. `keys` identify one text, whose length bounds the array size."""
    return df.groupBy(*keys).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )


def merge_spans(span_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans, and return their row indices, starts and stops in order."""
    row_indices = sizes_to_parent_indices(
        span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return merge_intervals_by(
        row_indices, *(field.to_numpy() for field in span_lists.flatten().flatten())
    )


def remove_spans(text: Column, spans: Column, data_type: str) -> Column:
    """Remove `spans` from `text`, returning a struct of the remaining text (`kept`) and merged spans (`removed`).

    `data_type` is "string" for character offsets or "binary" for byte offsets. Spans are half-open and may be
    unsorted or overlapping. A null span list is treated as empty.
    """

    def remove_from_chunk(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts, (row_indices, starts, stops) = texts.to_pylist(), merge_spans(
            span_lists
        )
        removed_spans = to_list_array(
            to_struct_array(start=starts, stop=stops), row_indices, len(texts)
        )
        offsets = removed_spans.offsets.to_pylist()
        starts = starts.tolist()
        stops = stops.tolist()
        for row in np.unique(row_indices).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            gaps = zip([0, *stops[row_slice]], [*starts[row_slice], None], strict=True)
            cleaned_texts[row] = cleaned_texts[row][:0].join(
                [cleaned_texts[row][start:stop] for start, stop in gaps]
            )
        return to_struct_array(
            kept=pa.array(cleaned_texts, texts.type), removed=removed_spans
        )

    return chunked_udf(
        remove_from_chunk,
        f"struct<kept: {data_type}, removed: array<struct<start: long, stop: long>>>",
    )(text, spans)
