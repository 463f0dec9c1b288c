"""Tests for suffix ranking and byte-level deduplication against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest

from matchlake.llm import difference_cover
from matchlake.llm.arrays import sort_rows
from matchlake.llm.difference_cover import SuffixSorter, get_suffix_ranks
from matchlake.llm.scratch import ScratchStorage
from matchlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    make_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in rows:
        spans = []
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        gaps = zip(
            [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), None]
        )
        yield doc_id, len(text), b"".join(
            text[start:stop] for start, stop in gaps
        ), spans


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result
    ]
    assert collect_sorted(actual) == collect_sorted(brute_force_dedup(rows, length))


@pytest.mark.parametrize("depth", [50, 1000])
def test_ranks_order_suffixes_across_blocks(spark, depth):
    rng = random.Random(depth)
    repeat = bytes(rng.choices(b"ab\0", k=200))
    texts = [
        repeat + b"x",
        b"\xff" + repeat + b"y" + repeat[:90],
        b"\0" * 70,
        b"abc" * 41,
        b"z",
    ]
    with ScratchStorage(spark, "test") as scratch:
        blocks = scratch.keep(
            spark.createDataFrame(
                list(enumerate(texts)), "block long, text binary"
            ).coalesce(2)
        )
        (ranked,) = SuffixSorter([blocks], scratch, bucket_records=150).rank_texts(
            sum(map(len, texts)), depth
        )
        ranked = ranked.collect()
    suffixes = [
        (rank, row.text[i:][:depth])
        for row in ranked
        for i, rank in enumerate(get_suffix_ranks(row.asDict()))
    ]
    sorted_prefixes = sorted(prefix for _, prefix in suffixes)
    assert all(sorted_prefixes[rank - 1] == prefix for rank, prefix in suffixes)


@pytest.mark.parametrize("rank_bits, words", [(20, 1), (47, 3)])
def test_merge_orders_suffixes_regardless_of_rank_bit_width(rank_bits, words):
    text = bytes(random.Random(0).choices(b"ab", k=600))
    depth = 7
    short_prefixes = [text[i:][: depth - 2] for i in range(len(text) + 2)]
    ranks = np.array(
        [sum(other < prefix for other in short_prefixes) for prefix in short_prefixes]
    )
    merge = difference_cover._plan_merge(
        difference_cover._build_text_level(len(text)), depth, lambda _: ranks, rank_bits
    )
    starts = [np.arange(residue, len(text), 3) for residue in range(3)]
    records = np.array([*merge.keys_of({"text": text}, starts), np.concatenate(starts)])
    order, group_starts = sort_rows(records[: merge.words])
    records = records[:, order[group_starts]]
    prefixes = [text[i:][:depth] for i in records[-1]]
    assert merge.words == words
    assert merge.smaller(records).tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_deduplicates_edge_case_rows_across_blocks_and_buckets(spark):
    story = make_text("story", 150)
    footer = make_text("footer", 9)
    rows = [
        (10, story),
        (4, replace_words(story, 30, 34, 99)),
        (11, story),
        (10, story),
        (None, story),
        (-3, story[400:449]),
    ]
    rows += [(20 + i, f"{make_text(i, 5)} {footer}") for i in range(60)]
    rows += [
        (90, "ab" * 400),
        (91, "ba" * 30),
        (92, make_text("own", 20) * 3),
        (93, "é" * 25),
        (94, "é" * 26),
    ]
    rows += [
        (95, make_text("a", 20)),
        (95, make_text("a", 20) + story[:70]),
        (None, make_text("b", 20)),
        (96, make_text("b", 20)),
    ]
    rows += [
        (97, make_text("c", 30)[:30]),
        (98, make_text("c", 30)[30:60]),
        (99, make_text("c", 30)[:60]),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS[:-1] * 2, 100))
    assert_matches_brute_force(spark, rows, 50, block_bytes=100)


@pytest.mark.parametrize("length", [1, 13])
def test_short_min_lengths_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(spark, rows, length, block_bytes=500)


@pytest.mark.parametrize("length", [50, 131])
def test_min_length_boundary_for_every_residue_pair(spark, length):
    rows = []
    for case, (size, source_offset, copy_offset) in enumerate(
        product((length - 1, length, length + 1), range(3), range(3))
    ):
        shared = "".join(random.Random(case).choices("abc\0", k=size))
        rows += [
            (case, f"{'<' * source_offset}{shared}>"),
            (100 + case, f"{'(' * copy_offset}{shared})"),
        ]
    rows += [(200 + i, "z" * i + "!" + "z" * (length - i - 1)) for i in range(length)]
    assert_matches_brute_force(spark, rows, length, block_bytes=1000)


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = make_text("long", 90_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text + "."), (2, "Again: " + long_text), (3, long_text[-60:])],
        50,
    )


def test_input_without_duplicates_is_unchanged(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, make_text(1, 30)), (2, None)], 50)
