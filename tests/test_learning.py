"""Tests that compare fitted models with brute-force results and evaluate predictions on held-out games."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from matchlake.functions.dates import start_of_day
from matchlake.jobs import discover_jobs, load_reference_sql
from matchlake.plans.learning.archetypes import (
    composition_density_clusters,
    composition_families,
)
from matchlake.plans.learning.classifier import top_four_classifier
from matchlake.plans.learning.effects import placement_effects_model
from matchlake.plans.learning.features import TEST_START_DATE
from matchlake.plans.learning.lineage import archetype_lineage
from matchlake.plans.learning.ratings import (
    champ_strength_ratings,
    player_skill_ratings,
)
from matchlake.plans.learning.recommender import (
    next_champ_recommender,
    recommend,
    train,
)
from matchlake.sources.tables import Table
from tests import brute_force
from tests.brute_force import drop_nulls, text_of
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import at, make_board, catalog, make_match_file, unit


def build_indicator_matrix(sets) -> tuple[list, np.ndarray]:
    names = sorted(set().union(*sets))
    return names, np.array(
        [[name in members for name in names] for members in sets], dtype=float
    )


def is_held_out(seat) -> bool:
    return seat["game_datetime"] is not None and seat["game_datetime"] >= start_of_day(
        TEST_START_DATE
    )


def test_champion_strengths_match_maximum_likelihood_estimate(spark, data_dir):
    lobbies, wins = defaultdict(list), Counter()
    for match_id, _, champions in sorted(brute_force.load_lineups(data_dir)):
        lobbies[match_id].append(champions)
    for lobby in lobbies.values():
        wins.update(
            pair
            for winners, losers in combinations(lobby, 2)
            for pair in product(winners, losers)
        )
    names = sorted(
        {
            name
            for lobby in lobbies.values()
            for champions in lobby
            for name in champions
        }
    )
    win_matrix = np.array([[wins[a, b] * (a != b) for b in names] for a in names])
    strength = np.ones(len(names))
    for _ in range(3000):
        strength = (win_matrix.sum(1) + 1) / (
            ((win_matrix + win_matrix.T) / np.add.outer(strength, strength)).sum(1)
            + 2 / (strength + 1)
        )
        strength *= (1 / (strength + 1)).sum() / (strength / (strength + 1)).sum()
    strength /= np.exp(np.log(strength).mean())
    expected = zip(
        names, win_matrix.sum(1).tolist(), win_matrix.sum(0).tolist(), strength.tolist()
    )
    assert_same_rows(champ_strength_ratings(spark, data_dir), expected)


def test_player_ratings_recompute_from_earliest_changed_date(spark, given, out_dir):
    def make_two_player_match(day, winner, loser):
        return make_match_file(
            f"{day}{winner}{loser}",
            make_board(1, puuid=winner),
            make_board(2, puuid=loser),
            day=day,
        )

    games = [
        make_two_player_match(0, "a", "b"),
        make_two_player_match(0, "c", "d"),
        make_two_player_match(1, "a", "c"),
        make_two_player_match(3, "b", "a"),
    ]
    standings_path = f"{out_dir}/standings"
    player_skill_ratings(spark, given(match_files=games), out_dir)
    early_files_df = (
        Table(spark, standings_path)
        .read(with_file=True)
        .filter(f"game_date < '{at(1).date()}'")
        .select("_file")
    )
    input_dir = given(
        match_files=[
            *games,
            make_two_player_match(2, "d", "a"),
            make_two_player_match(4, "a", "e"),
        ]
    )
    assert_same_rows(
        player_skill_ratings(spark, input_dir, out_dir),
        player_skill_ratings(spark, input_dir),
    )
    current_files_df = Table(spark, standings_path).read(with_file=True).select("_file")
    assert (
        set(collect_rows(early_files_df)) < set(collect_rows(current_files_df))
        and current_files_df.count() == 12
    )


def test_player_ratings_match_full_elo_replay(spark, data_dir):
    lobbies_by_day = defaultdict(lambda: defaultdict(dict))
    for board in brute_force.load_placed_boards(data_dir):
        if board["game_datetime"] is not None and board["puuid"] is not None:
            lobby = lobbies_by_day[board["game_datetime"].date()][board["match_id"]]
            lobby[board["puuid"]] = min(
                board["placement"], lobby.get(board["puuid"], math.inf)
            )
    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for day in sorted(lobbies_by_day):
        prior_ratings = ratings.copy()
        for lobby in (
            lobby for lobby in lobbies_by_day[day].values() if len(lobby) > 1
        ):
            game_counts.update(lobby.keys())
            for player, opponent in permutations(lobby, 2):
                score = (
                    0.5
                    if lobby[player] == lobby[opponent]
                    else lobby[player] < lobby[opponent]
                )
                expected_score = 1 / (
                    1 + 10 ** ((prior_ratings[opponent] - prior_ratings[player]) / 400)
                )
                ratings[player] += 32 / (len(lobby) - 1) * (score - expected_score)
    assert_same_rows(
        player_skill_ratings(spark, data_dir),
        [(p, game_counts[p], ratings[p]) for p in game_counts],
    )


def test_density_clusters_match_brute_force_dbscan(spark, data_dir, out_dir):
    placements = brute_force.placements_by_composition(data_dir)
    compositions = sorted(placements, key=text_of)
    weights, (_, features) = np.array(
        [len(placements[c]) for c in compositions]
    ), build_indicator_matrix(compositions)
    missing_counts = features.sum(1)[:, None] - features @ features.T
    adjacency = (missing_counts <= 1) & (missing_counts.T <= 1)
    is_core = (adjacency @ weights >= 5) & (
        200 * (adjacency @ weights) >= weights.sum()
    )
    noise_label = len(compositions)
    labels, prev_labels = np.where(is_core, np.arange(noise_label), noise_label), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency[:, is_core], labels[is_core], noise_label).min(
                axis=1, initial=noise_label
            ),
            labels,
        )

    cluster_placements = defaultdict(list)
    for champions, cluster in zip(compositions, labels):
        cluster_placements[cluster] += placements[champions]
    cluster_placements.pop(noise_label, None)
    cluster_stats = {
        c: (text_of(compositions[c]), np.mean(p), 100 * np.mean(np.array(p) < 5))
        for c, p in cluster_placements.items()
    }
    point_types = np.where(
        is_core, "core", np.where(labels < noise_label, "border", "noise")
    )
    expected = [
        (
            text_of(champions),
            weight,
            point_type,
            *cluster_stats.get(cluster, [None] * 3),
        )
        for champions, weight, point_type, cluster in zip(
            compositions, weights.tolist(), point_types.tolist(), labels
        )
    ]
    assert_same_rows(composition_density_clusters(spark, data_dir, out_dir), expected)
    assert Table(spark, f"{out_dir}/archetype_stats").read().count() == len(
        cluster_stats
    )


def test_kmeans_converges_and_improves_on_initial_centroids(spark, data_dir, out_dir):
    placements = brute_force.placements_by_composition(data_dir)
    compositions = sorted(placements, key=lambda c: (-len(placements[c]), text_of(c)))
    assignments = {
        row[0]: row[1:]
        for row in collect_rows(composition_families(spark, data_dir, out_dir))
    }
    weights, labels, distances = map(
        np.array, zip(*(assignments[text_of(c)] for c in compositions))
    )
    assert len(assignments) == len(compositions) and weights.tolist() == [
        len(placements[c]) for c in compositions
    ]
    assert set(labels) == set(range(12))

    names, features = build_indicator_matrix(compositions)
    centroids = np.array(
        [
            np.average(features[labels == i], axis=0, weights=weights[labels == i])
            for i in range(12)
        ]
    )
    fitted_distances, initial_distances = (
        ((features[:, None] - centres) ** 2).sum(2)
        for centres in (centroids, features[:12])
    )
    assert distances == pytest.approx(
        fitted_distances[np.arange(len(compositions)), labels], abs=1e-9
    )
    assert (
        weights[distances <= fitted_distances.min(1) + 1e-9].sum()
        >= 0.95 * weights.sum()
    )
    assert weights @ distances <= weights @ initial_distances.min(1)
    for profile in Table(spark, f"{out_dir}/composition_families").read().collect():
        assert [profile.mean_vector.get(name, 0) for name in names] == pytest.approx(
            centroids[profile.cluster_id]
        )


def test_each_composition_gets_own_cluster_when_fewer_than_k(spark, given):
    input_dir = given(
        units_played_all=[
            ("m", 1, "a", 1, []),
            ("m", 2, "b", 1, []),
            ("m", 3, "b", 1, []),
        ]
    )
    assert_same_rows(
        composition_families(spark, input_dir), [("b", 2, 0, 0.0), ("a", 1, 1, 0.0)]
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    boards = brute_force.load_placed_boards(data_dir)
    feature_sets = [
        {("intercept", "")}
        | {("champ", champion) for champion in board["champions"]}
        | {
            ("item", item)
            for board_unit in drop_nulls(board["units"])
            for item in drop_nulls(board_unit["item_names"])
        }
        | {("augment", augment) for augment in drop_nulls(board["augments"])}
        | {
            ("trait", t["name"])
            for t in drop_nulls(board["traits"])
            if t["name"] is not None and (t["style"] or 0) >= 1
        }
        for board in boards
    ]
    names, x = build_indicator_matrix(feature_sets)
    penalty = np.diag(
        [0.001 * len(boards) * (kind != "intercept") for kind, _ in names]
    )
    effects = np.linalg.solve(
        x.T @ x + penalty, x.T @ [board["placement"] for board in boards]
    )
    expected = [
        (*name, int(count), effect)
        for name, count, effect in zip(names, x.sum(0), effects.tolist())
    ]
    assert_same_rows(placement_effects_model(spark, data_dir), expected, tolerance=1e-6)


def test_constant_placement_yields_intercept_only_model(spark, given):
    input_dir = given(
        match_files=[make_match_file("m", make_board(3, "a"), make_board(3, "b"))]
    )
    expected = [
        ("champ", "a", 1, 0.0),
        ("champ", "b", 1, 0.0),
        ("intercept", "", 2, 3.0),
    ]
    assert_same_rows(placement_effects_model(spark, input_dir), expected)


def roc_area(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_classifier_outperforms_random_and_star_count_baselines(
    spark, sample_dir, out_dir
):
    boards = [
        board
        for board in brute_force.load_placed_boards(sample_dir)
        if is_held_out(board)
    ]
    predictions = {
        row[:2]: row[2:]
        for row in collect_rows(top_four_classifier(spark, sample_dir, out_dir))
    }
    labels, probabilities = map(
        np.array,
        zip(*(predictions[board["match_id"], board["slot"]] for board in boards)),
    )
    star_counts = np.array(
        [
            sum(board_unit["tier"] or 0 for board_unit in drop_nulls(board["units"]))
            for board in boards
        ]
    )
    log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
    assert len(predictions) == len(boards) > 500 and labels.tolist() == [
        board["placement"] < 5 for board in boards
    ]
    assert log_loss < math.log(2) and roc_area(probabilities, labels) > roc_area(
        star_counts, labels
    )

    metrics = Table(spark, f"{out_dir}/top_four_quality").read().first()
    assert (metrics.log_loss, metrics.roc_area) == pytest.approx(
        (log_loss, roc_area(probabilities, labels)), abs=1e-4
    )
    assert LogisticRegressionModel.load(metrics.model_path).numClasses == 2


def test_classifier_scores_edge_case_boards(spark, awkward_dir):
    boards = [
        board
        for board in brute_force.load_placed_boards(awkward_dir)
        if is_held_out(board)
    ]
    predictions = collect_rows(top_four_classifier(spark, awkward_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        (board["match_id"], board["slot"]) for board in boards
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


@pytest.mark.parametrize("training", [[], [make_board(8, "a")]])
def test_classifier_handles_empty_or_single_class_training_data(spark, given, training):
    files = [
        make_match_file("train", *training),
        make_match_file("test", make_board(1, "b"), game_datetime=at(9)),
    ]
    (row,) = top_four_classifier(spark, given(match_files=files)).collect()
    assert row.top_4 and 0 <= row.probability <= 0.5


def compute_suggestion_hit_rates(spark, data_dir, out_dir) -> tuple[float, float]:
    boards = [
        board
        for board in brute_force.boards(brute_force.latest_files(data_dir))
        if len(set(board["champions"])) > 1
    ]
    play_counts = Counter(
        champion
        for board in boards
        if not is_held_out(board)
        for champion in set(board["champions"])
    )
    by_popularity = sorted(
        play_counts, key=lambda champion: (-play_counts[champion], champion)
    )
    predictions = {
        row[:2]: row[2:]
        for row in collect_rows(next_champ_recommender(spark, data_dir, out_dir))
    }
    hits = []
    for board in filter(is_held_out, boards):
        target, suggestions = predictions.pop((board["match_id"], board["slot"]))
        candidates = [
            champion
            for champion in by_popularity
            if champion == target or champion not in board["champions"]
        ]
        assert target == board["champions"][-1]
        assert set(suggestions) <= set(candidates) and len(set(suggestions)) == len(
            suggestions
        ) == len(candidates[:3])
        hits.append((target in suggestions, target in candidates[:3]))
    assert not predictions
    return tuple(np.mean(hits, axis=0))


def test_recommender_outperforms_popularity_baseline_on_held_out_boards(
    spark, sample_dir, out_dir
):
    hit_rate, baseline = compute_suggestion_hit_rates(spark, sample_dir, out_dir)
    metrics = Table(spark, f"{out_dir}/recommender_quality").read().first()
    assert hit_rate >= baseline + 0.2
    assert (metrics.hit_rate, metrics.baseline_hit_rate) == pytest.approx(
        (hit_rate, baseline)
    )


def test_recommender_returns_valid_suggestions_for_edge_case_boards(
    spark, awkward_dir, out_dir
):
    compute_suggestion_hit_rates(spark, awkward_dir, out_dir)


def test_join_scoring_matches_broadcast_scoring(spark):
    teams = [list("abcd")] * 9 + [list("abe")] * 5 + [list("bcde")] * 2 + [list("ac")]
    model = train(
        spark.createDataFrame([(team,) for team in teams], "champions array<string>")
    )
    boards_df = spark.createDataFrame(
        [(list(team),) for team in ("a", "be", "cd", "abcd", "az")],
        "shown array<string>",
    )
    assert_same_rows(
        recommend(model, boards_df, roster_limit=2), recommend(model, boards_df)
    )


def test_join_scoring_matches_broadcast_scoring_on_sparse_data(spark):
    rng = random.Random(4)
    champions = [f"c{i:02d}" for i in range(40)]
    teams = (
        [rng.sample(champions, 2) for _ in range(60)]
        + [champions[:2]] * 30
        + [champions[2:8]] * 9
    )
    model = train(
        spark.createDataFrame(
            [(sorted(team),) for team in teams], "champions array<string>"
        )
    )
    rows = [
        (sorted(rng.sample([*champions, "unseen"], rng.randint(1, 6))),)
        for _ in range(120)
    ]
    boards_df = spark.createDataFrame(rows, "shown array<string>")
    assert_same_rows(
        recommend(model, boards_df, roster_limit=2), recommend(model, boards_df)
    )


@pytest.mark.parametrize(
    ("training", "suggestions"),
    [([], []), ([make_board(1, "b", "a"), make_board(2, "b", "c")], ["b", "a", "c"])],
)
def test_recommender_falls_back_to_popularity_for_unseen_champions(
    spark, given, training, suggestions
):
    files = [
        make_match_file("train", *training),
        make_match_file("test", make_board(1, "x", "y"), game_datetime=at(9)),
    ]
    assert_same_rows(
        next_champ_recommender(spark, given(match_files=files)),
        [("test", 0, "y", suggestions)],
    )


def test_lineage_tracks_archetype_changes_across_patches(spark, given):
    teams_by_patch = {
        "14.9": {
            "Stay": "abcd",
            "Drift": "efgh",
            "Whole": "ijklmn",
            "Left": "ABCD",
            "Right": "CDEF",
            "Gone": "wxyz",
        },
        "14.10": {
            "Stay": "abcd",
            "Drift": "efgo",
            "One": "ijkl",
            "Two": "klmn",
            "Both": "ABCDEF",
            "Fresh": "0123",
        },
    }

    def make_lobby(trait, team):
        return [
            make_board(1, unit(team[0], ["item"]), *team[1:], traits=[(trait, 2)])
        ] * 5

    files = [
        make_match_file(f"{version}{trait}", *make_lobby(trait, team), version=version)
        for version, teams in teams_by_patch.items()
        for trait, team in teams.items()
    ]
    lineage_df = archetype_lineage(
        spark,
        given(match_files=files, asset_catalogs=[catalog("champs", [("a", "Ada")])]),
    )
    expected = [
        ("Stay Ada", "continued", ["Stay Ada"], "Stay Ada since 14.9.1"),
        ("Drift e", "drifted", ["Drift e"], "Drift e since 14.9.1"),
        ("One i", "split", ["Whole i"], "Whole i since 14.9.1"),
        ("Two k", "split", ["Whole i"], "Whole i since 14.9.1"),
        ("Both A", "merged", ["Left A", "Right C"], "Left A since 14.9.1"),
        ("Fresh 0", "new", [], "Fresh 0 since 14.10.1"),
        ("Gone w", "vanished", ["Gone w"], "Gone w since 14.9.1"),
    ]
    assert_same_rows(
        lineage_df.filter("patch = '14.10.1'").select(
            "name", "event", "parents", "lineage"
        ),
        expected,
    )


def test_archetype_names_are_unique_within_a_patch(spark, data_dir):
    active = collect_rows(
        archetype_lineage(spark, data_dir)
        .filter("event <> 'vanished'")
        .select("patch", "name")
    )
    assert len(active) == len(set(active)) > 0


MAINTENANCE_JOBS = ("migrate_lake", "storage_reclaim")


@pytest.mark.parametrize(
    "name",
    [
        n
        for n, job in discover_jobs().items()
        if not load_reference_sql(job) and n not in MAINTENANCE_JOBS
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).isEmpty()
