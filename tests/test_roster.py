"""Test the polling roster against a sequential greedy set cover."""

from collections import Counter

from matchlake.operators import cover
from matchlake.operators.cover import greedy_cover
from matchlake.plans.collection.roster import polling_roster
from matchlake.sources.inputs import read_input
from matchlake.sources.workspace import IterationState
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import at


def load_match_histories(data_dir) -> dict[str, set[str]]:
    histories = run_sql(
        data_dir, "SELECT puuid, list(match_id) FROM match_listings GROUP BY puuid"
    )
    return {puuid: set(match_ids) for puuid, match_ids in collect_rows(histories)}


def sequential_greedy_cover(histories) -> list[str]:
    uncovered, selected = set().union(*histories.values()), []
    while uncovered:
        selected.append(
            min(
                histories, key=lambda puuid: (-len(histories[puuid] & uncovered), puuid)
            )
        )
        uncovered -= histories[selected[-1]]
    return selected


def test_parallel_greedy_cover_matches_sequential(spark, awkward_dir):
    pairs_df = (
        read_input(spark, awkward_dir, "match_listings")
        .select("puuid", "match_id")
        .distinct()
    )
    assert_same_rows(
        greedy_cover(pairs_df.toDF("set", "element")),
        list(zip(sequential_greedy_cover(load_match_histories(awkward_dir)))),
    )


def test_roster_covers_all_matches_without_redundant_players(spark, sample_dir):
    histories = load_match_histories(sample_dir)
    roster = collect_rows(polling_roster(spark, sample_dir))
    coverage = Counter(
        match_id for puuid, _, _ in roster for match_id in histories[puuid]
    )
    assert coverage.keys() == set().union(*histories.values()) and len(roster) <= len(
        sequential_greedy_cover(histories)
    )
    for puuid, match_count, exclusive_count in roster:
        assert (match_count, exclusive_count) == (
            len(histories[puuid]),
            sum(coverage[match_id] == 1 for match_id in histories[puuid]),
        ) and exclusive_count


def test_roster_prunes_player_made_redundant_by_later_selections(spark, given):
    histories = {"busy": "bcde", "left": "abc", "right": "def"}
    input_dir = given(
        match_listings=[
            (puuid, match_id, None, at(0))
            for puuid in histories
            for match_id in histories[puuid] * 2
        ]
    )
    assert_same_rows(
        polling_roster(spark, input_dir), [("left", 3, 3), ("right", 3, 3)]
    )


def test_overlapping_large_sets_resolve_without_rewriting_small_sets_each_iteration(
    spark, monkeypatch
):
    histories = {
        f"large{n}": {f"m{i}" for i in range(19 * n, 19 * n + 20)} for n in range(8)
    }
    histories |= {f"small{n}": {f"m{n}"} for n in range(1500)}
    saved_row_counts = []
    original_save = IterationState.save

    def save_and_count(state, df):
        df = original_save(state, df)
        saved_row_counts.append(df.count())
        return df

    monkeypatch.setattr(IterationState, "save", save_and_count)
    monkeypatch.setattr(cover, "FEW_PAIRS", 1400)
    pairs_df = spark.createDataFrame(
        [(puuid, match_id) for puuid in histories for match_id in histories[puuid]],
        ["set", "element"],
    )
    assert_same_rows(
        greedy_cover(pairs_df), list(zip(sequential_greedy_cover(histories)))
    )
    assert sum(row_count > 1000 for row_count in saved_row_counts) <= 4
