"""Pack many small integer records into a single Spark binary value.

One row per record is too expensive for operators that emit a record for every few bytes of text. They shuffle parcels
instead: compressed blobs that each hold all of a chunk's records for one bucket. A table of records is an int64 array
of shape (fields, records).
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchlake.llm.arrays import mix64, sizes_to_offsets, run_start_mask, sort_rows
from matchlake.llm.batches import (
    CHUNK_SIZE,
    ColumnBatch,
    iter_chunks,
    map_chunks,
    map_groups,
)

RECORDS_PER_BUCKET = 1 << 19


def pack(table: np.ndarray) -> bytes:
    """Serialize a table into a single parcel."""
    return pack_slices(table, [0, table.shape[-1]])[0]


def unpack(parcel: bytes) -> np.ndarray:
    """Deserialize a single parcel into a table."""
    return unpack_all([parcel])[0]


def pack_slices(table: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Serialize the records between each pair of consecutive offsets into a parcel.

    A parcel is a header of field widths followed by the compressed payload. Bytes of equal significance are grouped
    into byte planes, which compress well because sorted or small integers share their high bytes.
    """
    table = np.ascontiguousarray(np.atleast_2d(table), "<i8")
    widths = [
        max(ceil(max_value.bit_length() / 8), 1)
        for max_value in table.view("<u8").max(axis=1, initial=0).tolist()
    ]
    value_bytes = table.view(np.uint8).reshape(*table.shape, 8)
    planes = np.array(
        [
            value_bytes[field, :, byte_index]
            for field, width in enumerate(widths)
            for byte_index in range(width)
        ]
    )
    header = bytes([len(widths), *widths])
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        header + compress(planes[:, start:stop].ravel())
        for start, stop in pairwise(offsets)
    ]


def unpack_all(parcels: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize parcels and return the concatenated table and the record count of each parcel."""
    num_fields = parcels[0][0]
    decompress = zstandard.ZstdDecompressor().decompress
    layouts = [_byte_plane_indices(parcel[1 : 1 + num_fields]) for parcel in parcels]
    payloads = [
        np.frombuffer(decompress(memoryview(parcel)[1 + num_fields :]), np.uint8)
        for parcel in parcels
    ]
    sizes = np.array(
        [
            len(payload) // len(layout)
            for payload, layout in zip(payloads, layouts, strict=True)
        ]
    )
    planes = np.zeros((8 * num_fields, sizes.sum()), np.uint8)
    for payload, layout, (start, stop) in zip(
        payloads, layouts, pairwise(sizes_to_offsets(sizes).tolist()), strict=True
    ):
        planes[layout, start:stop] = payload.reshape(len(layout), stop - start)
    value_bytes = np.zeros((num_fields, planes.shape[1], 8), np.uint8)
    for plane in np.unique(np.concatenate(layouts)).tolist():
        value_bytes[plane // 8, :, plane % 8] = planes[plane]
    return value_bytes.view("<i8")[:, :, 0], sizes


def pack_buckets(table: np.ndarray, bucket_sizes: np.ndarray) -> ColumnBatch:
    """Pack records sorted by bucket into `bucket` and `parcel` columns, given the record count of each bucket."""
    buckets = np.flatnonzero(bucket_sizes)
    return {
        "bucket": buckets,
        "parcel": pack_slices(table, sizes_to_offsets(bucket_sizes[buckets]).tolist()),
    }


def find_duplicate_keys(
    texts: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    fields: Sequence[str],
    expected: float,
    across: str | None = None,
) -> DataFrame:
    """Return one row for each record extracted from `texts` whose key occurs more than once.

    The key is the first field and must be a uniformly distributed hash. If `across` is set, a key counts as a
    duplicate only if its records differ in that field.

    Most keys are unique and are never materialized as rows. Records are partitioned by key into buckets sized for
    the `expected` record count. To avoid skew from hot keys, a key that is duplicated within a chunk is sent to its
    bucket only once, and its remaining records are salted across all buckets.
    """
    num_buckets = np.uint64(max(ceil(expected / RECORDS_PER_BUCKET), 1))

    def flag_duplicates(
        table: np.ndarray,
        key_order: np.ndarray,
        is_run_start: np.ndarray,
        is_known_duplicate: np.ndarray | bool,
    ) -> np.ndarray:
        if across is None:
            return _duplicate_mask(is_run_start) | is_known_duplicate
        run_ids = np.cumsum(is_run_start)
        is_duplicate_run = np.zeros(len(is_run_start) + 1, bool)
        is_duplicate_run[
            run_ids[
                run_start_mask(table[fields.index(across)].take(key_order))
                & ~is_run_start
                | is_known_duplicate
            ]
        ] = True
        return is_duplicate_run.take(run_ids)

    def partition_records(batch: pa.RecordBatch) -> ColumnBatch:
        table = np.concatenate(
            [records_of(chunk) for chunk in iter_chunks(batch, CHUNK_SIZE)], axis=1
        )
        key_order = np.argsort(table[0])
        hashes = table[0].take(key_order).view(np.uint64)
        is_run_start = run_start_mask(hashes)
        is_known_duplicate = flag_duplicates(table, key_order, is_run_start, False)
        salted_indices = np.flatnonzero(is_known_duplicate & ~is_run_start)
        hashes[salted_indices] = mix64(
            hashes[salted_indices]
            + mix64(table[1:, key_order[salted_indices]].sum(axis=0))
        )
        bucket_ids = ((hashes >> np.uint64(32)) * num_buckets >> np.uint64(32)).astype(
            np.int64
        )
        bucket_order = np.argsort(bucket_ids, kind="stable")
        flagged_records = np.vstack(
            [
                table.take(key_order[bucket_order], axis=1),
                is_known_duplicate[bucket_order],
            ]
        )
        return pack_buckets(flagged_records, np.bincount(bucket_ids))

    def select_duplicates(bucket: pa.Table) -> ColumnBatch:
        table, _ = unpack_all(bucket["parcel"].to_pylist())
        key_order = np.argsort(table[0])
        duplicate_indices = key_order[
            flag_duplicates(
                table,
                key_order,
                run_start_mask(table[0].take(key_order)),
                (table[-1] > 0).take(key_order),
            )
        ]
        return dict(
            zip(fields, table[:-1].take(duplicate_indices, axis=1), strict=True)
        )

    parcels = map_chunks(
        texts, partition_records, "bucket long, parcel binary", 12 * CHUNK_SIZE
    )
    return map_groups(
        parcels.groupBy("bucket"),
        select_duplicates,
        ", ".join(f"{field} long" for field in fields),
    )


def map_with_firsts(
    texts: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    expected: float,
    work: Callable[[np.ndarray, np.ndarray, np.ndarray], ColumnBatch],
    returns: str,
) -> DataFrame:
    """Apply `work` to the records whose key occurs more than once, producing rows with the schema `returns`.

    The key is the first field and must be a uniformly distributed hash. For each batch of whole texts, `work` receives
    the records with duplicate keys and, for each one, the smallest record in the corpus with that key and the key's
    total count. Intermediate records are never materialized as rows. Each batch sends one lookup request per key to
    that key's bucket and joins the response to its remaining records, so a hot key overloads neither a bucket nor a
    call to `work`.
    """
    num_buckets = max(ceil(expected / RECORDS_PER_BUCKET), 1)

    def build_requests(batch: pa.RecordBatch) -> ColumnBatch:
        table = np.concatenate(
            [records_of(chunk) for chunk in iter_chunks(batch, CHUNK_SIZE)], axis=1
        )
        order = sort_rows(table)[0]
        is_run_start = run_start_mask(table[0].take(order))
        requests = np.vstack(
            [
                table.take(order[is_run_start], axis=1),
                np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
            ]
        )
        packed = pack_buckets(
            requests, np.bincount(((requests[0] >> 32) + (1 << 31)) * num_buckets >> 32)
        )
        batch_id = (
            abs(hash((TaskContext.get().partitionId(), *table.sum(axis=1).tolist())))
            >> 1
        )
        parcels = [*packed["parcel"], pack(table.take(order[~is_run_start], axis=1))]
        return {
            "bucket": np.append(packed["bucket"], ~batch_id),
            "sender": [batch_id] * len(parcels),
            "parcel": parcels,
        }

    def build_responses(bucket: pa.Table) -> ColumnBatch:
        if bucket["bucket"][0].as_py() < 0:
            return {
                "sender": bucket["sender"],
                "waiting": [True] * len(bucket),
                "parcel": bucket["parcel"],
            }
        table, sizes = unpack_all(bucket["parcel"].to_pylist())
        order = sort_rows(table[:-1])[0]
        order = order[
            _duplicate_mask(run_start_mask(table[0].take(order)))
            | (table[-1] > 1).take(order)
        ]
        is_run_start = run_start_mask(table[0].take(order))
        key_counts = np.add.reduceat(
            table[-1].take(order), np.flatnonzero(is_run_start)
        )
        inverse_order = np.argsort(order)
        request_indices = order[inverse_order]
        run_ids = np.cumsum(is_run_start)[inverse_order] - 1
        responses = np.vstack(
            [
                table[:-1, request_indices],
                table[1:-1, order[is_run_start][run_ids]],
                key_counts[run_ids],
            ]
        )
        parcels = pack_slices(
            responses,
            np.searchsorted(request_indices, sizes_to_offsets(sizes)).tolist(),
        )
        return {
            "sender": bucket["sender"],
            "waiting": [False] * len(bucket),
            "parcel": parcels,
        }

    def process_responses(batch_parcels: pa.Table) -> ColumnBatch:
        is_pending = batch_parcels["waiting"].to_numpy()
        pending = unpack_all(batch_parcels["parcel"].filter(is_pending).to_pylist())[0]
        num_fields = len(pending)
        responses = unpack_all(
            [
                pack(np.zeros((2 * num_fields, 0))),
                *batch_parcels["parcel"].filter(~is_pending).to_pylist(),
            ]
        )[0]
        key_order = np.argsort(responses[0])
        response_indices = key_order[
            np.searchsorted(responses[0].take(key_order), pending[0])
        ]
        table = np.hstack(
            [
                responses,
                np.vstack(
                    [pending, responses[num_fields:].take(response_indices, axis=1)]
                ),
            ]
        )
        return work(
            table[:num_fields], np.vstack([table[0], table[num_fields:-1]]), table[-1]
        )

    requests_df = map_chunks(
        texts,
        build_requests,
        "bucket long, sender long, parcel binary",
        12 * CHUNK_SIZE,
    )
    responses_df = map_groups(
        requests_df.groupBy("bucket"),
        build_responses,
        "sender long, waiting boolean, parcel binary",
    )
    return map_groups(responses_df.groupBy("sender"), process_responses, returns)


def _duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


@cache
def _byte_plane_indices(widths: bytes) -> np.ndarray:
    return np.array(
        [
            8 * field + byte_index
            for field, width in enumerate(widths)
            for byte_index in range(width)
        ]
    )
