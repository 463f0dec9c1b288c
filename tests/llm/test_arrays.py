"""Tests for the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm.arrays import (
    RangeHasher,
    merge_intervals,
    mix64,
    search_rows,
    sliding_minimum,
    sort_rows,
)
from matchlake.llm.batches import map_batched_groups
from matchlake.llm.key_filter import build_key_filter
from matchlake.llm.parcels import map_with_firsts, pack, find_duplicate_keys, unpack
from matchlake.llm.words import Words, lowercase_letters
from tests.llm.texts import documents, collect_sorted

SMALL_INTS = st.integers(0, 3)
EXTREME_INTS = st.sampled_from([-(2**63), -1, 0, 2**45, 2**63 - 1])


@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS, SMALL_INTS), min_size=1))
def test_sort_rows_orders_by_all_keys(rows):
    order, group_starts = sort_rows(np.array(rows).T)
    assert [rows[index] for index in order] == sorted(rows)
    assert [rows[index] for index in order[group_starts]] == sorted(set(rows))


@given(
    st.lists(st.tuples(EXTREME_INTS, EXTREME_INTS, SMALL_INTS), min_size=1),
    st.tuples(EXTREME_INTS, EXTREME_INTS, SMALL_INTS),
)
def test_sort_and_search_rows_handle_extreme_values(rows, target):
    keys = np.array(rows).T.copy()
    sorted_keys = keys[:, sort_rows(keys)[0]]
    assert list(map(tuple, sorted_keys.T.tolist())) == sorted(rows)
    positions = search_rows(sorted_keys, np.array([target, *rows]).T)
    assert positions.tolist() == [
        sum(row < query for row in rows) for query in [target, *rows]
    ]


@given(st.lists(st.integers(0, 50)), st.integers(1, 9))
def test_sliding_minimum_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_intervals_preserves_coverage_and_merges_adjacent_intervals(intervals):
    starts, sizes = np.array(intervals, int).reshape(-1, 2).T
    merged = merge_intervals(starts, starts + sizes)
    assert [p for a, b in zip(*merged) for p in range(a, b)] == sorted(
        {a + p for a, n in intervals for p in range(n)}
    )
    assert (merged[0][1:] > merged[1][:-1]).all()


@given(st.lists(SMALL_INTS, min_size=4))
def test_range_hashes_match_iff_ranges_are_equal(values):
    hashes = RangeHasher(np.array(values, np.uint8)).windows(4).tolist()
    windows = [tuple(values[start : start + 4]) for start in range(len(hashes))]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), SMALL_INTS), min_size=1))
def test_pack_unpack_round_trip(records):
    table = np.array(records).T
    assert (unpack(pack(table)) == table).all()


def test_tokenization_ignores_case_and_punctuation_and_respects_document_boundaries():
    words = Words(
        pa.array(["Él dijo—«hola»", None, "él DIJO, hola!", "él", "dijo hola"])
    )
    assert words.counts.tolist() == [3, 0, 3, 1, 2]
    shingles = words.shingles(3)
    assert (
        shingles.owners.tolist() == [0, 2] and shingles.hashes[0] == shingles.hashes[1]
    )
    assert lowercase_letters(["ÉL,\n 12 Dijo", "", "?"]) == [
        "él dijo".encode(),
        b"",
        b"",
    ]


def test_find_duplicate_keys_returns_only_duplicates_with_hot_key(spark):
    def extract_records(batch):
        keys = mix64(np.array([int(text) for text in batch["text"].to_pylist()]))
        return np.stack([keys.view(np.int64), batch["doc_id"].to_numpy()])

    keys = [0 if doc_id % 3 == 0 else doc_id % 2500 for doc_id in range(3000)]
    duplicates_df = find_duplicate_keys(
        documents(spark, map(str, keys)),
        extract_records,
        ["key", "doc_id"],
        expected=5e6,
    )
    assert collect_sorted(duplicates_df.select("doc_id")) == collect_sorted(
        (n,) for n, k in enumerate(keys) if keys.count(k) > 1
    )


def test_find_duplicate_keys_across_documents(spark):
    def extract_records(batch):
        pairs = np.array(
            [
                (int(key), row["doc_id"])
                for row in batch.to_pylist()
                for key in row["text"].split()
            ]
        ).T
        return np.stack([mix64(pairs[0]).view(np.int64), pairs[1], pairs[0]])

    docs_df = documents(spark, ["1 1 2 2 3", "2 4 4", "5 6", "6 6 6"])
    for num_partitions in (1, 4):
        duplicates_df = find_duplicate_keys(
            docs_df.repartition(num_partitions),
            extract_records,
            ["key", "doc_id", "plain"],
            5e6,
            across="doc_id",
        )
        assert sorted(row.plain for row in duplicates_df.collect()) == [
            2,
            2,
            2,
            6,
            6,
            6,
            6,
        ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(20_000)).view(np.int64)
    might_contain = build_key_filter(
        spark.createDataFrame(pa.table({"key": keys[:1000]}))
    ).may_hold(keys)
    assert might_contain[:1000].all() and might_contain.sum() < 1100


def test_map_with_firsts_finds_first_occurrence_across_batches_with_hot_key(spark):
    def extract_records(batch):
        keys = mix64(np.array([int(text) for text in batch["text"].to_pylist()]))
        return np.stack([keys.view(np.int64), batch["doc_id"].to_numpy()])

    def build_output(records, first_records, counts):
        return {"doc_id": records[1], "first": first_records[1], "holders": counts}

    keys = [0 if doc_id % 3 == 0 else doc_id % 2500 for doc_id in range(3000)]
    docs_df = documents(spark, map(str, keys)).repartition(5)
    result_df = map_with_firsts(
        docs_df,
        extract_records,
        5e6,
        build_output,
        "doc_id long, first long, holders long",
    )
    expected = [
        (doc_id, keys.index(key), keys.count(key))
        for doc_id, key in enumerate(keys)
        if keys.count(key) > 1
    ]
    assert sorted(result_df.collect()) == expected


def test_map_batched_groups_batches_multiple_groups_without_splitting_them(spark):
    def compute_group_sizes(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "size": counts, "groups": np.full(len(keys), len(keys))}

    input_df = spark.range(3000).selectExpr(
        "greatest(id div 3, 500) AS key", "repeat('x', 1000) AS text"
    )
    rows = sorted(
        map_batched_groups(
            input_df, ["key"], compute_group_sizes, "key long, size long, groups long"
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (500, 1503),
        *((key, 3) for key in range(501, 1000)),
    ]
    assert 10 < max(row.groups for row in rows) < 200
