"""Tests for BPE and the token store, using the `tokenizers` library as the reference."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import bpe, token_store
from matchlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from matchlake.llm.vocabulary import PieceCache, read_tokenizer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text,
    sentences,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"' s t re ll d S 1 ² . , ! ? = é e Σ İ 日 🙂 the <|endoftext|> <|startoftext|> <| |>".split(),
    " ",
    "  ",
    "\n",
]
TEXT_FRAGMENTS += ["\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "́", "̸", " ", "​", "\0"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (20, "It's  <|endoftext|>"),
    (20, "It's  <|endoftext|>"),
    (-5, "Ünï"),
]
ROWS += [(100 - i, sentences(i, i)) for i in range(40)] + [
    (30, sentences("long", 12_000))
]


@pytest.fixture(scope="module")
def byte_level():
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    return bpe.ByteBpe(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(byte_level, texts):
    encoder, reference = byte_level
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_splits_words_at_unmergeable_byte_pairs(byte_level):
    encoder, _ = byte_level
    assert (
        encoder.joinable[ord("t"), ord("h")]
        and not encoder.joinable[ord("q"), ord("Z")]
    )
    assert encoder.fragments(pa.array(["the IraqZone"]))[0].to_pylist() == [
        b"the",
        b" Iraq",
        b"Zone",
    ]


def test_document_encode_decode_round_trip(spark, byte_level):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    reference = byte_level[1]
    encoded = bpe.encode_documents(
        with_conflicting_columns(documents(spark, ROWS)), tokenizer_json
    )
    reference_rows = (
        (doc_id, text or "", reference.encode(text or "").ids) for doc_id, text in ROWS
    )
    expected = [(doc_id, ids, len(ids), text) for doc_id, text, ids in reference_rows]
    assert collect_sorted(
        encoded.withColumn("text", bpe.decode("ids", tokenizer_json))
    ) == collect_sorted(expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, byte_level):
    id_lists = [[8582], [15496, 60_000, 50_256], [], [127, 127, 102]]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 15496]]], "ids array<int>"
    )
    decoded = [
        text
        for (text,) in df.select(
            bpe.decode("ids", read_tokenizer(BYTE_TOKENIZER))
        ).collect()
    ]
    assert decoded == [
        byte_level[1].decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [], [15496]]
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(read_tokenizer(WORD_TOKENIZER))


def test_cache_returns_correct_ids_after_eviction():
    cache = PieceCache(list, max_bytes=300)
    for seed in range(5):
        pieces = make_text(seed % 2, 50).encode().split()
        ids = cache.concatenated_ids(pa.array(pieces), np.array([0, 20, 20, 50]))
        assert ids.to_pylist() == [
            list(b"".join(pieces[:20])),
            [],
            list(b"".join(pieces[20:])),
        ]


@pytest.fixture(scope="module")
def word_level():
    return read_tokenizer(WORD_TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(word_level, texts):
    per_word_ids, full_text_ids = (
        token_store.text_encoder(word_level, by_word)(pa.array(texts))
        for by_word in (True, False)
    )
    assert per_word_ids.to_pylist() == full_text_ids.to_pylist()


@pytest.mark.parametrize(
    "file, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_tokens_are_stored_and_indexed_in_doc_id_order(spark, out_dir, file, by_word):
    multi_file_session = spark.newSession()
    tokenizer_json = read_tokenizer(file)
    multi_file_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    token_store.write_tokens(
        with_conflicting_columns(documents(multi_file_session, ROWS)),
        out_dir,
        tokenizer_json,
        1,
        by_word,
    )

    reference = Tokenizer.from_str(tokenizer_json)
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in sorted_rows
    ]
    files = sorted(Path(out_dir).glob("*.orc"))
    stored = [
        (row["doc_id"], row["ids"])
        for path in files
        for row in orc.read_table(path).to_pylist()
    ]
    assert len(files) > 3 and stored == expected

    offsets = np.cumsum([0, *(len(ids) for _, ids in expected)]).tolist()
    expected_index = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    assert collect_sorted(token_store.token_index(spark, out_dir)) == collect_sorted(
        expected_index
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, out_dir, word_level
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    docs = session.range(0, 40_000, 2).select(
        F.col("id").alias("doc_id"), F.md5(F.bin("id")).alias("text")
    )
    token_store.write_tokens(docs, out_dir, word_level, 1, stripe_bytes=64 << 10)
    (path,) = Path(out_dir).glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (
        orc_file.nstripes > 2
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    assert (
        token_store.read_tokens(session, out_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .count()
        > 2
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = token_store.read_tokens(session, out_dir).filter(
            F.col("doc_id") == doc_id
        )
        matched_rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(20_500) == (1, 1000)
    # This missing ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(20_501) == (0, 0)
