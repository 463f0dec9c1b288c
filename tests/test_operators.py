"""Tests that compare the generic operators with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import flatten, matrices
from matchlake.operators.asof import with_next_event
from matchlake.operators.bradley_terry import fit_strengths
from matchlake.operators.compositions import compositions
from matchlake.operators.graphs import connected_components, nearest_sources
from matchlake.operators.itemsets import frequent_sets
from matchlake.operators.kmeans import fit_k_means
from matchlake.operators.naming import with_display_names
from matchlake.operators.ranking import get_top_k_by_count
from matchlake.operators.repeats import repeat_rows
from matchlake.operators.similarity import find_similar_pairs
from matchlake.sources.catalogs import read_display_names
from matchlake.sources.inputs import read_input
from tests.comparing import assert_same_rows
from tests.made_up import at

CLUSTER_COLUMNS = ("composition", "cluster_id", "distance")
LINEUP_SCHEMA = "champions array<string>, placement int"


@pytest.fixture
def rng():
    return random.Random(3)


def test_flattened_participants_match_union_of_eight_projections(spark, awkward_dir):
    files_df = read_input(spark, awkward_dir, "match_files").select(
        "file_name", "participants"
    )
    slot_dfs = (
        files_df.select("file_name", F.lit(i), F.get("participants", i).alias("seat"))
        for i in range(8)
    )
    assert_same_rows(
        flatten.seats(files_df),
        reduce(DataFrame.union, slot_dfs).select("*", "seat.*").drop("seat"),
    )


def test_display_name_join_matches_inline_lookup(spark, awkward_dir):
    files_df = read_input(spark, awkward_dir, "match_files")
    names_df = read_display_names(spark, awkward_dir)
    assert_same_rows(
        with_display_names(files_df, names_df, inline_limit=2),
        with_display_names(files_df, names_df),
    )


def test_top_k_uses_dense_rank_and_excludes_small_samples(spark):
    counts = [("a", n) for n in (9, 9, 8, 7, 6)] + [("b", 4), ("b", 3)]
    ranked_df = get_top_k_by_count(
        spark.createDataFrame(counts, "key string, n int"), ["key"], "n"
    )
    assert_same_rows(
        ranked_df, [("a", 9, 1), ("a", 9, 1), ("a", 8, 2), ("a", 7, 3), ("b", 4, 1)]
    )


def test_repeat_rows_handles_counts_spanning_multiple_chunks(spark):
    counts_df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "key string, n int"
    )
    assert_same_rows(
        repeat_rows(counts_df, F.col("n"), run_length=4),
        [("a", 1)] + [("b", 4)] * 4 + [("c", 9)] * 9,
    )


@pytest.mark.parametrize("max_cells", [matrices.MAX_CELLS, 40])
def test_sum_pair_weights_matches_brute_force(spark, rng, monkeypatch, max_cells):
    monkeypatch.setattr(matrices, "MAX_CELLS", max_cells)
    rows = [
        (
            rng.choices("abcdefgh", k=i % 5),
            rng.choices("xyzé", k=i % 4),
            1,
            rng.randint(-5, 5),
        )
        for i in range(200)
    ]
    counts, sums = Counter(), Counter()
    for left, right, _, value in rows:
        for pair in product(left, right):
            counts[pair] += 1
            sums[pair] += value
    df = spark.createDataFrame(
        [*rows, (None, ["x"], 1, 1)],
        "a array<string>, b array<string>, n int, value int",
    )
    expected = [(*pair, counts[pair], sums[pair]) for pair in counts]
    assert_same_rows(matrices.sum_pair_weights(df, "a", "b", ["n", "value"]), expected)


@pytest.mark.parametrize("max_cells", [matrices.MAX_CELLS, 40])
def test_precedence_counts_match_brute_force(spark, rng, monkeypatch, max_cells):
    monkeypatch.setattr(matrices, "MAX_CELLS", max_cells)
    rankings = [
        [rng.choices("abcdefé", k=rng.randrange(4)) for _ in range(1 + i % 5)]
        for i in range(100)
    ] + [[["z"]]]
    pair_counts = Counter(
        pair
        for ranking in rankings
        for groups in combinations(ranking, 2)
        for pair in product(*groups)
    )
    expected = [(a, b, count) for (a, b), count in pair_counts.items() if a != b] + [
        (name, name, 0) for name in "abcdeféz"
    ]
    df = spark.createDataFrame(
        [(ranking,) for ranking in rankings], "lists array<array<string>>"
    )
    assert_same_rows(matrices.count_precedence_pairs(df, "lists"), expected)


def test_bootstrap_resamples_whole_groups_regardless_of_partitioning(spark):
    rows = [(f"m{i}", ["a"], value) for i in range(30) for value in (5 - i, 5 + i)]
    repartitioned_df = spark.createDataFrame(
        rows, "match string, names array<string>, value int"
    ).repartition(7)
    means_df = matrices.compute_bootstrap_means(
        repartitioned_df, "match", "names", "value", resamples=50
    )
    assert_same_rows(means_df, [("a", resample, 5.0) for resample in range(50)])


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 200) for n in range(201, 300)]
        + [(501, 500)]
    )
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_nearest_sources_returns_closest_source_and_hop_count(spark):
    groups = ["zb", "bc", "cd", "de", "ey", "qr"]
    memberships_df = spark.createDataFrame(
        [(g, node) for g in groups for node in g], "group string, node string"
    )
    result_df = nearest_sources(
        memberships_df, spark.createDataFrame([("z",), ("y",)], "node string")
    )
    expected = [
        ("z", 0, "z"),
        ("y", 0, "y"),
        ("b", 1, "z"),
        ("e", 1, "y"),
        ("c", 2, "z"),
        ("d", 2, "y"),
    ]
    assert_same_rows(result_df.select("node", "hops", "source"), expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 3)])
def test_similar_pairs_are_exact_for_small_and_oversized_sets(spark, rng, threshold):
    universe = [f"c{i:02d}" for i in range(60)]
    base_sets = [
        set(rng.sample(universe, size))
        for size in (3, 7, 8, 11, 12, 13, 15, 16, 18, 40)
    ]
    variants = (
        base_set - set(rng.sample(sorted(base_set), i % 3))
        | set(rng.sample(universe, i % 4))
        for base_set in base_sets
        for i in range(24)
    )
    sets = sorted({tuple(sorted(variant)) for variant in variants})
    expected = [
        (i, j, float(similarity))
        for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2)
        if (similarity := Fraction(len(a & b), len(a | b))) >= threshold
    ]
    df = spark.createDataFrame(
        [(i, list(members)) for i, members in enumerate(sets)],
        "id int, names array<string>",
    )
    assert_same_rows(
        find_similar_pairs(df, "id", "names", threshold).select(
            "a.id", "b.id", "similarity"
        ),
        expected,
    )


def test_frequent_itemsets_match_brute_force(spark, rng):
    transactions = [
        sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(60)
    ]
    rows = [(items, rng.randint(1, 3), rng.randint(-9, 9)) for items in transactions]
    weights, sums = Counter(), Counter()
    for items, weight, value in rows:
        for subset in (s for size in range(1, 8) for s in combinations(items, size)):
            weights[subset] += weight
            sums[subset] += value
    df = spark.createDataFrame(rows, "members array<string>, weight int, value int")
    expected = [
        (subset, weight, sums[subset])
        for subset, weight in weights.items()
        if weight >= 9
    ]
    assert_same_rows(frequent_sets(df, "members", ["weight", "value"], 9), expected)


def test_asof_join_finds_next_event_within_and_across_time_buckets(spark, rng):
    probes = [(rng.choice("abc"), at(0, rng.randrange(400) / 3600)) for _ in range(150)]
    events = [
        (rng.choice("ab"), at(0, rng.randrange(0, 350, 25) / 3600), i)
        for i in range(16)
    ]
    expected = [
        (
            key,
            time,
            min(((t, i) for k, t, i in events if k == key and t >= time), default=None),
        )
        for key, time in probes
    ]
    joined_df = with_next_event(
        spark.createDataFrame(probes, "key string, asked timestamp"),
        spark.createDataFrame(events, "key string, happened timestamp, id int"),
        *("key", "asked", "happened", "id"),
    )
    assert_same_rows(joined_df, expected)


def test_join_based_bradley_terry_matches_direct_solution(spark):
    games = [
        ("a", "b", 30, 10),
        ("b", "c", 25, 20),
        ("a", "c", 40, 15),
        ("c", "d", 12, 0),
    ]
    symmetric_games = games + [(b, a, losses, wins) for a, b, wins, losses in games]
    results_df = (
        spark.createDataFrame(
            symmetric_games, "name string, opponent string, wins int, losses int"
        )
        .coalesce(1)
        .cache()
    )
    names_df = spark.createDataFrame([(name,) for name in "abcde"], "name string")
    assert_same_rows(
        fit_strengths(names_df, results_df, direct_limit=2),
        fit_strengths(names_df, results_df),
        tolerance=1e-7,
    )


def test_join_based_kmeans_matches_in_task_kmeans(spark, rng):
    teams = [
        sorted({*core, *rng.sample("stuvwxyz", 2)})
        for core in ("abcd", "efgh", "ijkl")
        for _ in range(40)
    ]
    compositions_df = compositions(
        spark.createDataFrame([(team, 1) for team in teams], LINEUP_SCHEMA)
    )
    assert_same_rows(
        *(
            fit_k_means(compositions_df, 3, roster_limit=limit).select(*CLUSTER_COLUMNS)
            for limit in (2, 100)
        )
    )


def test_join_based_kmeans_handles_empty_clusters(spark):
    compositions_df = compositions(
        spark.createDataFrame([(["a"], 1), (["b", "c"], 1)], LINEUP_SCHEMA)
    )
    assert_same_rows(
        fit_k_means(compositions_df, 3, roster_limit=2).select(*CLUSTER_COLUMNS),
        [("a", 0, 0.0), ("b|c", 1, 0.0)],
    )
