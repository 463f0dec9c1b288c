"""Test reports on a small synthetic dataset against hand-computed results."""

from itertools import combinations, permutations, product

import pytest

from matchlake.jobs import discover_jobs
from matchlake.plans.marts.cube import dashboard_cube
from tests.comparing import assert_same_rows
from tests.made_up import (
    at,
    make_board,
    catalog,
    make_fetch,
    make_match_file,
    unit,
    write_tables,
)

# Four warehouse matches have the same result: A, B, C and D place first; A, B and C place sixth. Z appears once.
WINNING_UNITS = [
    (1, "A", 2, ["Bell", "Axe", "Bell"]),
    *((1, name, 1, []) for name in "BCD"),
]
LOSING_UNITS = [(6, "A", 2, ["Empty Bag"]), *((6, name, 1, None) for name in "BCC")]
WAREHOUSE_TABLES = {
    "units_played_all": [
        (match_id, *row) for match_id in "mnop" for row in WINNING_UNITS + LOSING_UNITS
    ]
    + [("q", 3, "Z", 1, ["Axe"])],
    "traits_played_all": [
        (m, *row)
        for m in "mnop"
        for row in [(1, ["Fog"], [2]), (6, ["Fog", "Loam"], [1, 0])]
    ],
    "augments_played_all": [
        (m, *row) for m in "mnop" for row in [(1, ["Wager", "Quiet"]), (6, ["Wager"])]
    ],
    "unit_rarity": [(name, 0) for name in "ABCD"],
}
FIRST = (1.0, 100.0, 100.0)
EVEN = (3.5, 50.0, 50.0)
SIXTH = (6.0, 0.0, 0.0)

# The lake has one match on each of two patches, and an outdated copy of the first.
BELL = "AB_Item_Bell"
AXE = "AB5_Item_Axe"
OLD = "14.9.1"
NEW = "14.10.1"
VERSION = "Version 14.9.583.1"
STALE = "NA1_1-240330.parquet"
CURRENT = "NA1_1-240331.parquet"
OTHER = "WE2_2-240402.parquet"
PLAIN_ID_COUNTS = {
    "champs": {"a": 2, "b": 2, "c": 1, "x": 1},
    "traits": {"fog": 1},
    "augments": {"w": 1},
}
PLAIN_ID_ROWS = [
    (kind, name, count, name)
    for kind in PLAIN_ID_COUNTS
    for name, count in PLAIN_ID_COUNTS[kind].items()
]
LISTED_MATCH_IDS = [
    "NA1_1",
    "WE2_2",
    "fetched",
    "failed",
    *(f"waiting{i}" for i in range(18)),
]
LAKE_TABLES = {
    "match_files": [
        make_match_file("NA1_1", make_board(8, "x", puuid="p")),
        make_match_file(
            "NA1_1",
            make_board(
                1,
                unit("a", [BELL], tier=2, rarity=1),
                "b",
                puuid="p",
                augments=["w"],
                traits=[("fog", 2)],
            ),
            make_board(5, "a", puuid="q"),
            day=1,
        ),
        make_match_file(
            "WE2_2",
            make_board(2, unit("b", [AXE], 3, 6), puuid="q"),
            make_board(4, "c", puuid="r"),
            day=3,
            version=NEW,
        ),
    ],
    "asset_catalogs": [
        catalog("champs", [("a", "Ada"), ("b", "Bo")]),
        catalog("items", [(BELL, "Zephyr")]),
        catalog("traits", [("fog", "Fog")]),
        catalog("augments", [("w", "Wager")]),
        catalog("items", [(AXE, "Axe")], NEW),
    ],
    "ladder_entries": [
        (at(day).date(), "NA1", league, player, 1, 1, 1)
        for day, league, player in [
            (0, "master", "s"),
            (0, "challenger", "t"),
            (2, "challenger", "s"),
        ]
    ],
    "version_lists": [(at(day).date(), ["14.9.2"]) for day in (1, 3)],
    "summoners": [("s", "NA1", "p"), ("t", "NA1", "r")],
    "match_listings": [
        ("p", match_id, at(0, hour), at(1))
        for hour, match_id in enumerate(LISTED_MATCH_IDS)
    ],
    "match_fetches": [
        make_fetch(
            1,
            make_match_file(
                "fetched", make_board(3, unit("a", [BELL, None], tier=2, rarity=4))
            ),
        ),
        (2, "failed", at(1), 500, None),
    ],
}

EXPECTED = {
    "augment_pick_order_stats": [
        ("Wager", 1, 8, 100.0, *EVEN),
        ("Quiet", 2, 4, 100.0, *FIRST),
    ],
    "augment_rate_confidence": [
        ("Wager", 8, 50.0, 21.5212, 78.4788, "unclear"),
        ("Quiet", 4, 100.0, 51.01, 100.0, "strong"),
    ],
    "augment_trait_synergy": [
        ("Wager", "Fog", 8, 3.5, 50.0, 3.5),
        ("Quiet", "Fog", 4, 1.0, 100.0, 3.5),
    ],
    "champ_best_augments": [
        *((name, 1, "Quiet", 4, 1.0) for name in "ABCD"),
        *((name, 2, "Wager", 8, 3.5) for name in "ABC"),
        ("D", 2, "Wager", 4, 1.0),
    ],
    "champ_matchups": [
        *((*pair, 8, 4, 50.0) for pair in permutations("ABC", 2)),
        *(("D", name, 4, 4, 100.0) for name in "ABC"),
        *((name, "D", 4, 0, 0.0) for name in "ABC"),
    ],
    "champ_pair_synergy": [
        *((*pair, 8, 9 / 8, *EVEN) for pair in combinations("ABC", 2)),
        *((name, "D", 4, 9 / 8, *FIRST) for name in "ABC"),
    ],
    "composition_stats": [
        ("A|B|C|D", 4, 4, 400 / 9, *FIRST),
        ("A|B|C", 3, 4, 400 / 9, *SIXTH),
    ],
    "frequent_champ_sets": [
        *(
            ("|".join(names), len(names), 8, 3.5, False)
            for names in ("AB", "AC", "BC", "ABC")
        ),
        *(
            ("|".join(names), len(names), 4, 1.0, False)
            for names in ("AD", "BD", "CD", "ABD", "ACD", "BCD")
        ),
        ("A|B|C|D", 4, 4, 1.0, True),
    ],
    "similar_compositions": [("A|B|C", "A|B|C|D", 0.75, 6.0, 1.0)],
    "champ_item_builds": [("A", "Axe|Bell|Bell", 1, 4, *FIRST)],
    "champ_item_effect": [
        ("A", 2, item, 4, 4, 1.0, 6.0, -5.0) for item in ("Axe", "Bell")
    ],
    "item_stats": [("Bell", *FIRST, 8), ("Axe", 1.4, 100.0, 80.0, 5)],
    "uncosted_champions": [("Z", 1, 1, 1)],
    "board_value_by_placement": [
        (patch, placement, 1, float(value), value, value)
        for patch, placement, value in [
            (OLD, 1, 2 * 3 + 1),
            (OLD, 5, 1),
            (NEW, 2, 5 * 9),
            (NEW, 4, 1),
        ]
    ],
    "trait_archetype_stats": [
        (OLD, "fog", "a", 1, *FIRST),
        (OLD, None, "a", 1, 5.0, 0.0, 0.0),
        (NEW, None, "b", 1, 2.0, 100.0, 0.0),
        (NEW, None, "c", 1, 4.0, 100.0, 0.0),
    ],
    "item_type_stats": [
        ("Support Item", 1, 1.0, 100.0),
        ("Radiant Item", 1, 2.0, 100.0),
    ],
    "player_stats": [
        ("p", 1, *FIRST, at(0, 12), "a", 1),
        ("q", 2, 3.5, 50.0, 0.0, at(2, 12), "a", 1),
        ("r", 1, 4.0, 100.0, 0.0, at(2, 12), "c", 1),
    ],
    "daily_champ_trend": [
        (at(0).date(), "a", 2, 100.0, 3.0, 2, 100.0, 3.0),
        (at(0).date(), "b", 1, 50.0, 1.0, 1, 50.0, 1.0),
        (at(2).date(), "b", 1, 50.0, 2.0, 2, 50.0, 1.5),
        (at(2).date(), "c", 1, 50.0, 4.0, 1, 25.0, 4.0),
    ],
    "patch_over_patch_shift": [
        (OLD, "a", None, 2, 100.0, 3.0, None, None),
        (OLD, "b", None, 1, 50.0, 1.0, None, None),
        (NEW, "b", OLD, 1, 50.0, 2.0, 0.0, 1.0),
        (NEW, "c", OLD, 1, 50.0, 4.0, 50.0, None),
    ],
    "name_enrich": [
        ("NA1_1", 0, 1, ["Wager"], ["Fog"], ["Ada", "Bo"], [["Zephyr"], []]),
        ("NA1_1", 1, 5, [], [], ["Ada"], [[]]),
        ("WE2_2", 0, 2, [], [], ["Bo"], [[AXE]]),
        ("WE2_2", 1, 4, [], [], ["c"], [[]]),
    ],
    "name_enrich_by_patch": [
        (OLD, BELL, "en_US", "13.24.1", "Zephyr", 1),
        (NEW, AXE, "en_US", NEW, "Axe", 1),
    ],
    "unmapped_asset_ids": [
        ("champs", "x", 1, 1, at(0, 0.5), False),
        ("champs", "c", 1, 1, at(3, 0.5), False),
        ("items", AXE, 1, 1, at(3, 0.5), True),
    ],
    "match_crawl_depth": [("p", 0, "p"), ("q", 1, "p"), ("r", 2, "p")],
    "ladder_roster_changes": [
        ("NA1", "s", at(0).date(), None, "master", "entered"),
        ("NA1", "t", at(0).date(), None, "challenger", "entered"),
        ("NA1", "s", at(2).date(), "master", "challenger", "promoted"),
        ("NA1", "t", at(2).date(), "challenger", None, "left"),
    ],
    "discovery_coverage": [(at(0).date(), 22, 1, 1, 1, 1, 18)],
    "first_pull_match_discovery": [
        (match_id, at(0, hour), 1)
        for hour, match_id in enumerate(LISTED_MATCH_IDS)
        if hour >= 2
    ],
    "raw_json_units": [(1, 0, 0, "fetched", 1100, OLD, 3, "a", 4, 2, [BELL, None])],
    "json_flatten": [(1, "fetched", at(-1, 12), 2000.5, VERSION, 1100, 1)],
    "day_window": [(at(1).date(), 1_711_756_800, 1_711_843_199, 22, 22)],
    "ladder_cutoffs": [
        (at(day).date(), "NA1", league, 1, 1.0, 1, 1, 1, change)
        for day, league, change in [
            (0, "master", None),
            (0, "challenger", None),
            (2, "challenger", 0),
        ]
    ],
    "conflicting_copies": [("NA1_1", 2, 2, CURRENT, 3, CURRENT, 3)],
    "patch_of_match": [
        (STALE, "NA1_1", VERSION, OLD),
        (CURRENT, "NA1_1", VERSION, OLD),
        (OTHER, "WE2_2", NEW, NEW),
    ],
    "ranked_patch_filter": [(CURRENT, "NA1_1", at(1).date(), OLD, "14.9.2")],
    "lake_unit_rarity": [("x", 0), ("a", 1), ("a", 0), ("b", 0), ("b", 6), ("c", 0)],
    "nested_field_extract": [
        (STALE, "NA1_1", ["p"], [8], [["x"]]),
        (CURRENT, "NA1_1", ["p", "q"], [1, 5], [["a", "b"], ["a"]]),
        (OTHER, "WE2_2", ["q", "r"], [2, 4], [["b"], ["c"]]),
    ],
    "slot_access": [
        (STALE, "NA1_1", None, None),
        (CURRENT, "NA1_1", None, None),
        (OTHER, "WE2_2", None, None),
    ],
    "strip_prefix": [
        *PLAIN_ID_ROWS,
        ("items", BELL, 1, "Bell"),
        ("items", AXE, 1, "Axe"),
    ],
    "title_case": [*PLAIN_ID_ROWS, ("items", BELL, 1, BELL), ("items", AXE, 1, AXE)],
    "item_classify": [
        ("13.24.1", BELL, "Zephyr", "Support Item", 1),
        (NEW, AXE, "Axe", "Radiant Item", 1),
    ],
    "lookup_flatten": [
        ("13.24.1", "en_US", "champs", "a", "Ada", 2),
        ("13.24.1", "en_US", "champs", "b", "Bo", 2),
        ("13.24.1", "en_US", "items", BELL, "Zephyr", 1),
        ("13.24.1", "en_US", "traits", "fog", "Fog", 1),
        ("13.24.1", "en_US", "augments", "w", "Wager", 1),
        (NEW, "en_US", "items", AXE, "Axe", 1),
    ],
    "trait_offsets": [
        (m, *row)
        for m in "mnop"
        for row in [(1, 0, "Fog", 2), (6, 0, "Fog", 1), (6, 1, "Loam", 0)]
    ],
    "champion_rename": [
        ("A", "A", 8),
        ("B", "B", 8),
        ("C", "C", 12),
        ("D", "D", 4),
        ("Z", "Z", 1),
    ],
    "warehouse_reconciliation": [
        ("NA1_1", at(1).date(), 2, 0, "absent"),
        ("WE2_2", at(3).date(), 2, 0, "absent"),
    ],
    "augment_pair_synergy": [("Quiet", "Wager", 4, 1.0, *FIRST)],
    "item_pair_synergy": [("Axe", "Bell", 4, 1.0, *FIRST)],
    "champ_tier_list": [
        (OLD, "b", 1, 1.0, (1 + 700 / 3) / 101, 1, "S"),
        (OLD, "a", 2, 3.0, (6 + 700 / 3) / 102, 2, "B"),
        (NEW, "b", 1, 2.0, 302 / 101, 1, "S"),
        (NEW, "c", 1, 4.0, 304 / 101, 2, "B"),
    ],
}

# Two players meet on consecutive days. The loser of the first match switches champions and wins the rematch.
REMATCH_FILES = [
    make_match_file(
        "one",
        make_board(1, "a", puuid="p", traits=[("fog", 1)]),
        make_board(8, "a", puuid="q", traits=[("loam", 1)]),
    ),
    make_match_file(
        "two",
        make_board(6, "a", puuid="p", traits=[("fog", 1)]),
        make_board(2, "b", puuid="q"),
        day=1,
    ),
]
REMATCH_EXPECTED = {
    "next_game_results": [
        (1, 1, 1, 100.0, 6.0, 0.0),
        (8, 1, 1, 100.0, 2.0, 100.0),
        *((placement, 1, 0, 0.0, None, None) for placement in (2, 6)),
    ],
    "trait_matchups": [("fog", "loam", 1, 1, 100.0), ("loam", "fog", 1, 0, 0.0)],
    "trait_breakpoints": [
        ("fog", 2, 2, *EVEN, None),
        ("loam", 2, 1, 8.0, 0.0, 0.0, None),
    ],
    "meta_diversity": [
        (at(-1).date(), 2, 1, 1.0, 100.0, None),
        (at(0).date(), 2, 2, 2.0, 50.0, 50.0),
    ],
    "daily_event_stats": [
        (at(0).date(), "one", "stored", 1, 1, 12.5),
        (at(1).date(), "two", "stored", 1, 1, 12.5),
    ],
}


@pytest.fixture(scope="module")
def games(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("games"), **WAREHOUSE_TABLES, **LAKE_TABLES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, games, name):
    assert_same_rows(
        discover_jobs()[name](spark, games), EXPECTED[name], tolerance=1e-5
    )


@pytest.mark.parametrize("name", REMATCH_EXPECTED)
def test_report_returns_expected_rows_for_rematch(spark, given, name):
    assert_same_rows(
        discover_jobs()[name](spark, given(match_files=REMATCH_FILES)),
        REMATCH_EXPECTED[name],
    )


def test_rule_report_returns_violation_counts_and_first_match_id(spark, given):
    input_dir = given(
        units_played_all=[
            ("a", 1, "A", 3, ["Axe"] * 3),
            ("b", 0, None, 4, None),
            ("c", None, "AB10_Velmora", 1, ["Axe"] * 4),
            ("d", 8, "A", None, []),
        ],
        traits_played_all=[("a", 1, ["Fog"], [4]), ("b", 9, ["Fog", None], [5])],
        augments_played_all=[
            ("a", 1, ["Wager", "Wager"]),
            ("b", 2, ["Wager", "Quiet", "Rusty", None]),
        ],
    )
    expected = [
        ("units_played_all", "bad_placement", 2, 50.0, "b"),
        ("units_played_all", "missing_name", 1, 25.0, "b"),
        ("units_played_all", "raw_id", 1, 25.0, "c"),
        ("units_played_all", "bad_tier", 2, 50.0, "b"),
        ("units_played_all", "too_many_items", 1, 25.0, "c"),
        ("traits_played_all", "bad_placement", 1, 50.0, "b"),
        ("traits_played_all", "missing_name", 1, 50.0, "b"),
        ("traits_played_all", "bad_style", 1, 50.0, "b"),
        ("traits_played_all", "unequal_lists", 1, 50.0, "b"),
        ("augments_played_all", "bad_placement", 0, 0.0, None),
        ("augments_played_all", "missing_name", 1, 50.0, "b"),
        ("augments_played_all", "repeated_augment", 1, 50.0, "a"),
        ("augments_played_all", "too_many_augments", 1, 50.0, "b"),
    ]
    assert_same_rows(
        discover_jobs()["warehouse_rule_report"](spark, input_dir), expected
    )


def test_cube_includes_all_subtotals_for_champion(spark, games):
    by_tier = [("2", 1, *FIRST), ("1", 1, 5.0, 0.0, 0.0), (None, 2, 3.0, 50.0, 50.0)]
    expected = [
        ("a", patch, region, *row)
        for patch, region, row in product([OLD, None], ["NA1", None], by_tier)
    ]
    assert_same_rows(
        dashboard_cube(spark, games).filter("character_id = 'a'"), expected
    )
