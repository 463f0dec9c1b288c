"""Tests for ProbMinHash and near-duplicate clustering against reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import probminhash
from matchlake.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    make_text,
    with_conflicting_columns,
)


def weights(text, width=5):
    words = text.split()
    return {
        shingle: 1 + math.log(n)
        for shingle, n in Counter(
            zip(*(words[offset:] for offset in range(width)))
        ).items()
    }


def probability_jaccard(x, y):
    if not (shared := x.keys() & y.keys()):
        return 0.0
    weight_pairs = np.array([(x.get(j, 0), y.get(j, 0)) for j in x | y])
    return sum(1 / (weight_pairs / (x[i], y[i])).max(axis=1).sum() for i in shared)


def make_repetitive_texts():
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abc", weights=[9, 3, 1], k=rng.randint(6, 200)))
        for _ in range(12)
    ]


def test_similarity_upper_bound_and_estimate_are_consistent_with_probability_jaccard():
    texts = make_repetitive_texts()
    shingle_sets = probminhash.weighted_shingles(pa.array(texts), 5)
    bounds = probminhash.similarity_bounds(shingle_sets, shingle_sets)
    signatures = probminhash.compute_signatures(shingle_sets, 4096)
    for a, b in itertools.combinations(range(len(texts)), 2):
        expected = probability_jaccard(weights(texts[a]), weights(texts[b]))
        assert probminhash.similarity(
            shingle_sets.of(a), shingle_sets.of(b)
        ) == pytest.approx(expected)
        assert bounds[a, b] >= expected
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_early_stopping_does_not_change_signatures():
    shingle_sets = probminhash.weighted_shingles(
        pa.array([*make_repetitive_texts(), "one"]), 5
    )
    for doc_index, signature in enumerate(
        probminhash.compute_signatures(shingle_sets, 16)
    ):
        hashes, rates = shingle_sets.of(doc_index)
        gaps, registers = probminhash.arrivals(hashes, 0, 1000, 16)
        arrival_times = np.cumsum(gaps / rates, axis=0)
        earliest_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(16)
        ]
        assert (signature == hashes[earliest_indices]).all()


@pytest.mark.parametrize("tile_bytes", [15_000, 1 << 20])
def test_classes_match_connected_components_of_similar_pairs(spark, tile_bytes):
    rng = random.Random(2)
    base_text = make_text("base", 120)
    edit_chain = [make_text("chain", 150)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], 12 * step, 12 * step + 6))
    texts = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(60)
    ] + edit_chain
    texts += [
        f"{make_text('shared', 70)} {make_text(i // 2, 25)} end{i}" for i in range(30)
    ]
    rng.shuffle(texts)
    expected, shingle_weights = list(range(len(texts))), list(map(weights, texts))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            expected[a] != expected[b]
            and probability_jaccard(shingle_weights[a], shingle_weights[b])
            >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((expected[a], expected[b]))
            expected = [
                min_id if class_id == max_id else class_id for class_id in expected
            ]
    classes_df = near_duplicate_classes(documents(spark, texts), tile_bytes=tile_bytes)
    assert [row.class_id for row in classes_df.orderBy("doc_id").collect()] == expected
    assert 20 < len(set(expected)) < 80


def test_assigns_classes_to_edge_case_rows(spark):
    long_text = make_text("long", 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "Hello, world"),
        (11, "hello WORLD!"),
        (None, "hello world"),
        (12, "???"),
    ]
    rows += [
        (13, long_text),
        (14, replace_words(long_text, 59_990)),
        (15, long_text[:50_000]),
        (16, "twice"),
        (16, "twice"),
    ]
    classes_df = near_duplicate_classes(
        with_conflicting_columns(documents(spark, rows))
    )
    canonical_ids = {1: 0, 11: 10, 14: 13}
    assert collect_sorted(classes_df) == collect_sorted(
        (doc_id, canonical_ids.get(doc_id, doc_id), doc_id in canonical_ids)
        for doc_id, _ in rows
    )


def test_drop_near_duplicates_keeps_one_row_per_class_and_preserves_columns(spark):
    text = make_text("text", 100)
    expected_rows = [(1, text), (None, text), (None, text), (5, None), (7, "other")]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *expected_rows,
                (1, text),
                (2, text),
                (3, replace_words(text, 50)),
                (6, ""),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
