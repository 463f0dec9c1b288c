"""Tests for compact windows and passage deduplication."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm import key_filter, passage_dedup
from matchlake.llm.arrays import mix64, sizes_to_offsets
from matchlake.llm.compact_windows import compact_windows
from matchlake.llm.passage_dedup import drop_repeated_passages, remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    make_text,
    with_conflicting_columns,
    words,
)


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(sequences, length):
    hashes = mix64(np.array(sum(sequences, []), int))
    sizes = np.array([len(sequence) for sequence in sequences])
    covered = []
    for start, centre, stop in zip(*compact_windows(hashes, sizes, length)):
        spans = [
            (a, b)
            for a in range(start, centre + 1)
            for b in range(max(centre + 1, a + length), stop + 1)
        ]
        assert spans and all(hashes[a:b].min() == hashes[centre] for a, b in spans)
        covered += spans
    bounds = zip(sizes_to_offsets(sizes), np.cumsum(sizes))
    assert sorted(covered) == [
        (a, b)
        for lo, hi in bounds
        for a in range(lo, hi)
        for b in range(a + length, hi + 1)
    ]


@given(
    st.lists(st.integers(0, 3), min_size=6, max_size=20),
    st.lists(st.integers(0, 4), max_size=9),
    st.integers(1, 6),
)
def test_bag_overlap_equals_multiset_intersection_size(tokens, bag, length):
    overlaps = passage_dedup._count_bag_overlaps(
        np.array(tokens), np.array([[bag.count(token) for token in tokens]]), length
    )
    passages = (
        Counter(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
    )
    assert overlaps.tolist() == [
        [(passage & Counter(bag)).total() for passage in passages]
    ]


def test_removes_only_exact_near_and_hidden_duplicates(spark):
    passage = make_text("passage", 80)
    hidden_words = words("hidden", 60)
    long_text = make_text("long", 40_000)
    before = make_text("before", 30)
    after = make_text("after", 30)
    cases = [
        (f"{make_text(0, 40)} {passage} {make_text(1, 40)}", None),
        (f"{before} {passage} {after}", f"{before}  {after}"),
        (
            f"🙂 {replace_words(passage, 40).title().replace('Ss', 'ß')}, {make_text(2, 9)}",
            f"🙂 , {make_text(2, 9)}",
        ),
        (" ".join(passage.split()[:30] + passage.split()[31:]), ""),
        (" ".join([*words(3, 20), *passage.split()[:49], *words(4, 20)]), None),
        (" ".join([*words(5, 20), *passage.split()[:50]]), make_text(5, 20) + " "),
        (" ".join([*words(6, 60), *hidden_words[:36], *words(7, 60)]), None),
        (" ".join([*words(8, 60), *hidden_words[24:], *words(9, 60)]), None),
        (" ".join(hidden_words), None),
        (" ".join(["again", *hidden_words]), "again "),
        (f"{make_text('own', 60)} {make_text('own', 60)}", None),
        ("spam " * 3000, None),
        ("ham " + "spam " * 70, "ham  "),
        (long_text, None),
        ("tail " + " ".join(long_text.split()[-55:]), "tail "),
    ]
    result = (
        remove_repeated_passages(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [tuple(span) for span in result[1].removed] == [
        (len(before) + 1, len(before) + 1 + len(passage))
    ]


@pytest.mark.parametrize("tile_bytes", [1 << 20, 2000])
def test_removes_near_duplicates_when_earlier_documents_quote_every_phrase(
    spark, monkeypatch, tile_bytes
):
    # The quotes and edited copies are synthetic test data.
    monkeypatch.setattr(passage_dedup, "_TILE_BYTES", tile_bytes)
    passage = words("quoted", 70)
    quotes = [
        " ".join([*words(i, 50), *passage[i : i + 20], *words(-i - 1, 50)])
        for i in range(0, 51, 5)
    ]
    originals = [
        *(" ".join(passage[i : i + 6] * 10) for i in range(65)),
        *quotes,
        " ".join(passage),
    ]
    copies = [
        f"mine{i} {replace_words(originals[-1], i)} too{i}" for i in range(24, 46, 3)
    ]
    result = (
        remove_repeated_passages(documents(spark, [*originals, *copies]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        *originals,
        *(f"mine{i}  too{i}" for i in range(24, 46, 3)),
    ]


def test_saturated_key_filter_uses_multiple_passes_and_finds_all_duplicates(
    spark, monkeypatch
):
    # The quotes and copies are synthetic test data.
    lookup_spy = mock.Mock(wraps=passage_dedup.map_with_firsts)
    monkeypatch.setattr(passage_dedup, "map_with_firsts", lookup_spy)
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    passage = words("quoted", 70)
    originals = [
        *(" ".join(passage[i : i + 6] * 10) for i in range(65)),
        " ".join(passage),
    ]
    copies = [f"exact {originals[-1]}", f"near {replace_words(originals[-1], 35)}"]
    result = (
        remove_repeated_passages(documents(spark, [*originals, *copies]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [*originals, "exact ", "near "]
    assert lookup_spy.call_count == 1 + passage_dedup._MAX_PASSES


def find_near_duplicate_positions(target: list[str], source: list[str]) -> set[int]:
    """Brute-force the word positions in runs of 50+ words whose passages share 41 of 46 shingles with a source passage."""
    target_shingles, source_shingles = (
        list(zip(*(text[i:] for i in range(5)))) for text in (target, source)
    )
    source_set, runs = set(source_shingles), []
    for start in range(len(target_shingles) - 45):
        shared, bag = [
            i for i in range(start, start + 46) if target_shingles[i] in source_set
        ], Counter(target_shingles[start : start + 46])
        overlaps = (
            (bag & Counter(source_shingles[i : i + 46])).total()
            for i in range(len(source_shingles) - 45)
        )
        if len(shared) >= 41 and any(count >= 41 for count in overlaps):
            run = set(range(shared[0], shared[-1] + 5))
            runs.append(run | runs.pop() if runs and run & runs[-1] else run)
    return {i for run in runs if len(run) >= 50 for i in run}


def test_matches_brute_force_on_texts_with_shared_passages(spark):
    rng = random.Random(3)
    word_pool = words("stock", 400)
    texts = []
    for doc_id in range(40):
        parts = (
            word_pool[start : start + rng.randint(20, 90)] + words(start, 3)
            for start in rng.sample(range(330), 2)
        )
        texts.append(
            replace_words(" ".join(sum(parts, [])), *rng.sample(range(150), doc_id % 2))
        )
    seen_passages, seen_bags, total_removed = set(), [], 0
    for text, row in zip(
        texts,
        remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect(),
    ):
        tokens = text.split()
        passages = [
            tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)
        ]
        doc_bags = [
            set(Counter(zip(*(p[i:] for i in range(5)))).elements()) for p in passages
        ]
        exact = {
            i + n
            for i, passage in enumerate(passages)
            if passage in seen_passages
            for n in range(50)
        }
        similar_starts = (
            i
            for i, bag in enumerate(doc_bags)
            if any(len(bag - other) <= 5 for other in seen_bags)
        )
        removable = {i + n for i in similar_starts for n in range(50)}
        removed = {
            n
            for a, b in row.removed
            for n in range(text[:a].count(" "), text[:b].count(" ") + 1)
        }
        near = {
            i
            for source in texts[: row.doc_id]
            for i in find_near_duplicate_positions(tokens, source.split())
        }
        assert exact | near <= removed <= removable
        seen_passages.update(passages)
        seen_bags += doc_bags
        total_removed += len(removed)
    assert total_removed > 1000


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    passage = make_text("passage", 60)
    other = make_text("other", 60)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, other),
        (20, passage),
        (20, passage),
        (None, passage),
        (21, other),
    ]
    rows = [
        *unchanged,
        (21, f"mine {passage}"),
        (22, f"{passage}."),
        (23, f"too {other}"),
        (23, f"too {other}"),
    ]

    def make_df(rows):
        return with_conflicting_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    result = drop_repeated_passages(make_df(rows), length_column="n_chars")
    assert result.dtypes == make_df(rows).dtypes
    assert collect_sorted(result) == collect_sorted(
        make_df([*unchanged, (21, "mine "), (23, "too "), (23, "too ")])
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
