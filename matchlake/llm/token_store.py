"""ORC storage for token ids, supporting sequential scans for training and point lookups by document.

The files hold one row per document (`doc_id`, `n_tokens`, `ids`) and cover ascending `doc_id` ranges in file name
order. ORC run-length encodes the integers. Stripes can be read independently, so a file can be split across tasks,
and the row indexes and Bloom filters on `doc_id` let readers skip irrelevant stripes and row groups.
"""

import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm.arrays import sizes_to_offsets
from matchlake.llm.batches import chunked_udf, select_id_and_text, limit_batch_bytes
from matchlake.llm.vocabulary import PieceCache, split_into_pieces
from matchlake.sources.workspace import checkpoint

SCHEMA = "doc_id long, n_tokens long, ids array<int>"

_BATCH_BYTES = 3 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    eos_token_id: int,
    by_word: bool = False,
    stripe_bytes: int = 8 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Encode each row with `tokenizer` (see `read_tokenizer`), append `eos_token_id` and write to a new `path`.

    Null or empty text is encoded as just `eos_token_id`. Null ids sort first, and rows with the same id are all
    stored, ordered by text hash. Set `by_word` if the tokenizer drops whitespace and no token spans whitespace or
    joins a letter to a comma or full stop: word encodings are then cached per worker, with identical results.
    Long texts are not truncated, other columns are ignored, and empty input produces an empty store.
    """
    encode = chunked_udf(
        lambda texts: text_encoder(tokenizer, by_word)(texts),
        "array<int>",
        2 * _BATCH_BYTES,
    )
    # Sort before encoding, as text is smaller than its token ids. `origin` spreads duplicate rows across partitions.
    sort_keys = "doc_id", F.xxhash64("text")
    partitioned = select_id_and_text(
        docs, F.spark_partition_id().alias("origin")
    ).repartitionByRange(*sort_keys, "origin")
    encoded = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", F.array_append(encode("text"), eos_token_id).alias("ids")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with limit_batch_bytes(docs.sparkSession, _BATCH_BYTES):
        encoded.select(
            "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
        ).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored rows with their source `file` name. Filters on `doc_id` are pushed down to the ORC indexes."""
    return (
        spark.read.schema(SCHEMA)
        .orc(path)
        .withColumn("file", F.col("_metadata.file_name"))
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids_crc32` for every stored document, scanning the files once.

    `start` is the total token count of all preceding documents, with ties on `doc_id` broken by checksum. It is
    computed as a running sum within each file plus a running sum of the file totals, so no task processes all rows.
    """
    tokens = read_tokens(spark, path)
    with limit_batch_bytes(spark, _BATCH_BYTES):
        index = checkpoint(
            tokens.select(
                "file", "doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32")
            )
        )
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_offsets = file_totals.select(
        "file",
        _token_offset(Window.orderBy(F.length("file"), "file")).alias("file_start"),
    )
    local_offsets = index.withColumn(
        "start",
        _token_offset(Window.partitionBy("file").orderBy("doc_id", "ids_crc32")),
    )
    start = (F.col("file_start") + F.col("start")).alias("start")
    return local_offsets.join(file_offsets, "file").select(
        "doc_id", start, "n_tokens", "ids_crc32"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of token ids, serialised as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        bounds = pairwise(
            sizes_to_offsets(pc.list_value_length(id_lists).to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in bounds], pa.int64()
        )

    return chunked_udf(compute_checksums, "long")(ids)


def _token_offset(window: Window) -> Column:
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("n_tokens")


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes a chunk of texts. Each worker reuses it and its word cache across tasks."""
    hf_tokenizer = Tokenizer.from_str(tokenizer)

    def encode_text(text: str) -> list[int]:
        return hf_tokenizer.encode(text, add_special_tokens=False).ids

    def encode_by_document(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encode_text(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        return cache.concatenated_ids(*_pretokenize(texts))

    cache = PieceCache(lambda word: encode_text(word.decode()), max_bytes=32 << 20)
    return encode_by_word if by_word else encode_by_document


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before every space and newline, and between a lowercase ASCII letter and a comma or full stop."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:-1] |= (
        ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    return split_into_pieces(
        data, is_boundary, sizes_to_offsets(np.array([len(text) for text in encoded]))
    )
