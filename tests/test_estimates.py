"""Check that estimates are within their stated error bounds of the exact results."""

import math
import re
from collections import Counter, defaultdict

import pytest

from matchlake.plans.analytics import estimates
from matchlake.sources.tables import Table
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_board, make_match_file


def extract_patch(file):
    version_match = re.search(r"[0-9]+\.[0-9]+", file["game_version"] or "")
    return version_match and f"{version_match[0]}.1"


def test_approx_player_counts_are_within_tolerance(spark, data_dir):
    players = defaultdict(set)
    for board in brute_force.boards(brute_force.table(data_dir, "match_files")):
        for champion in board["champions"] if board["puuid"] is not None else ():
            for scope in (extract_patch(board) or "unknown", "all"):
                players[champion, scope].add(board["puuid"])
    estimated = collect_rows(estimates.approx_players_per_champ(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(players)
    for champion, scope, estimate in estimated:
        exact = len(players[champion, scope])
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_incremental_loads_merge_into_stored_sketches(spark, given, out_dir):
    for players in (["", "b"], ["b", "c"], ["b", "c"]):
        batch_dir = given(
            match_files=[
                make_match_file(
                    "m", *(make_board(1, "champ", puuid=puuid) for puuid in players)
                )
            ]
        )
        estimated = estimates.approx_players_per_champ(spark, batch_dir, out_dir)
    assert_same_rows(estimated, [("champ", "14.9.1", 3), ("champ", "all", 3)])


def test_game_length_quantile_rank_error_is_within_one_percent(spark, data_dir):
    lengths = defaultdict(list)
    for file in brute_force.latest_files(data_dir):
        if file["game_length"] is not None and not math.isnan(file["game_length"]):
            lengths[extract_patch(file), file["queue_id"]].append(file["game_length"])
    quantiles = collect_rows(estimates.approx_game_length_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(lengths, 6)
    for patch, queue, pct, game_count, length in quantiles:
        group = lengths[patch, queue]
        assert game_count == len(group) and length in group
        assert 100 * sum(other < length for other in group) <= (pct + 1) * game_count
        assert 100 * sum(other <= length for other in group) >= (pct - 1) * game_count


def assert_dominant_compositions(spark, data_dir):
    exact = {
        brute_force.text_of(c): len(p)
        for c, p in brute_force.placements_by_composition(data_dir).items()
    }
    total = sum(exact.values())
    estimated = collect_rows(estimates.approx_frequent_compositions(spark, data_dir))
    assert {
        name for name, board_count in exact.items() if board_count >= 0.005 * total
    } <= {row[0] for row in estimated}
    for name, board_count, total_boards in estimated:
        assert (
            exact[name] >= 0.004 * total
            and abs(board_count - exact[name]) <= 0.001 * total
            and total_boards == total
        )


def test_finds_frequent_compositions(spark, data_dir):
    assert_dominant_compositions(spark, data_dir)


def test_finds_frequent_compositions_when_long_tail_exceeds_sketch_capacity(
    spark, given
):
    names = [
        f"common{i % 1000}" if i % 100 == 0 else "hot" if i % 3 == 0 else f"rare{i}"
        for i in range(60_000)
    ]
    names[1::200] = ["borderline"] * 300
    assert_dominant_compositions(
        spark,
        given(units_played_all=[(f"m{i}", 1, n, 1, []) for i, n in enumerate(names)]),
    )


def test_preview_is_exact_for_roughly_ten_percent_match_sample(
    spark, sample_dir, out_dir
):
    preview = estimates.sampled_augment_preview(spark, sample_dir, out_dir)
    sampled_ids = {
        match_id
        for (match_id,) in collect_rows(
            Table(spark, f"{out_dir}/sampled_matches").read()
        )
    }
    rows = brute_force.table(sample_dir, "augments_played_all")
    placements = defaultdict(list)
    for row in rows:
        if row["match_id"] in sampled_ids and row["placement"] is not None:
            for augment in brute_force.drop_nulls(row["augments"]):
                placements[augment].append(row["placement"])
    assert len(sampled_ids) / len({row["match_id"] for row in rows}) == pytest.approx(
        0.1, abs=0.03
    )
    assert_same_rows(
        preview,
        [(augment, 10 * len(p), sum(p) / len(p)) for augment, p in placements.items()],
    )


def test_bootstrap_intervals_match_clustered_standard_error(spark, data_dir):
    placements_by_champion = defaultdict(lambda: defaultdict(list))
    for match_id, placement, champions in brute_force.load_lineups(data_dir):
        for champion in champions:
            placements_by_champion[champion][match_id].append(placement)
    intervals = collect_rows(estimates.bootstrap_placement_intervals(spark, data_dir))
    assert sorted(row[0] for row in intervals) == sorted(placements_by_champion)
    for champion, board_count, match_count, mean, low, high in intervals:
        placements = [
            place
            for match in placements_by_champion[champion].values()
            for place in match
        ]
        assert (board_count, match_count) == (
            len(placements),
            len(placements_by_champion[champion]),
        )
        assert mean == pytest.approx(sum(placements) / board_count)
        assert min(placements) <= low <= high <= max(placements)
        std_error = (
            math.hypot(
                *(
                    sum(match) - len(match) * mean
                    for match in placements_by_champion[champion].values()
                )
            )
            / board_count
        )
        if match_count >= 200:
            assert (low, high) == pytest.approx(
                (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error
            )
