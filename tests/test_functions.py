from datetime import date

import pytest
from pyspark.sql import functions as F

from matchlake.functions import arrays, dates, identifiers, labels, versions
from tests.made_up import at

X, Y = "x", "y"


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over columns x (and y) against (*inputs, expected) cases."""

    def assert_expression(schema, expression, cases):
        df = spark.createDataFrame([case[:-1] for case in cases], schema).coalesce(1)
        assert [value for (value,) in df.select(expression).collect()] == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_extract_patch_uses_major_and_minor_version(check):
    cases = [
        ("x64 Version 14.9.583.1", "14.9.1"),
        ("14.10", "14.10.1"),
        ("none", None),
        ("١٤.٩", None),
        (None, None),
    ]
    check("x string", versions.extract_patch(X), cases)


def test_versions_sort_numerically_then_lexicographically(spark):
    ascending = [
        "9.24.1",
        "14.09.1",
        "14.9.1",
        "14.9.2",
        "14.10.1",
        "1" + "0" * 45 + ".1.1",
    ]
    df = spark.createDataFrame(
        [(version,) for version in reversed(ascending)], "x string"
    )
    assert [
        version for (version,) in df.orderBy(versions.version_sort_key(X)).collect()
    ] == ascending


def test_is_release_requires_three_numeric_components(check):
    cases = [("14.9.1", True), ("14.9", False), ("14.9.1\n", False), ("v1.2.3", False)]
    check("x string", versions.is_release(X), cases)


def test_champion_cost_maps_rarity_codes(check):
    check(
        "x int",
        labels.champion_cost(F.col(X)),
        list(zip([0, 1, 2, 3, 4, 5, 6, None], [1, 2, 3, 3, 4, 5, 5, None])),
    )


def test_champion_name_corrects_only_exact_matches(check):
    cases = [
        ("Akali", "K/DA Akali"),
        ("TrueDamage", "True Damage Akali"),
        ("akali", "akali"),
        (None, None),
    ]
    check("x string", labels.champion_name(X), cases)


def test_style_codes_map_to_labels_and_suffixes(check):
    expected_labels = ["No style", "Bronze", "Silver", "Gold", "Prismatic", "-", "-"]
    check(
        "x int",
        labels.style_label(F.col(X)),
        list(zip([0, 1, 2, 3, 4, 5, None], expected_labels)),
    )
    cases = [
        ("Fog", 0, "Fog0"),
        ("Fog", 4, "Fog4"),
        ("Fog", 5, "Fog"),
        ("Fog", None, "Fog"),
        (None, 1, None),
    ]
    check("x string, y int", labels.trait_with_style(F.col(X), F.col(Y)), cases)


def test_item_type_prefers_support_names_over_id_prefixes(check):
    cases = [
        ("AB_Item_x", "Zephyr", "Support Item"),
        ("AB_Item_x", "zephyr", "Normal Item"),
        ("AB9_Item", None, "Ornn Item"),
        ("AB10_Item_y", "Cap", "Emblem"),
        ("AB_Items_x", "Cap", "Other"),
        (None, None, "Other"),
    ]
    check("x string, y string", labels.item_type(F.col(X), F.col(Y)), cases)


def test_readable_id_strips_prefix_and_splits_words(check):
    cases = [
        ("AB5_Item_WovenMk2bAnvil", "Woven Mk 2b Anvil"),
        ("AB7_Augment_EarlyWager2", "Augment_Early Wager 2"),
        ("AB_AB_Set10Item", "AB_Set 10Item"),
        ("ab10_mote", "ab 10_mote"),
        (None, None),
    ]
    check("x string", identifiers.readable_id(F.col(X)), cases)


def test_parses_date_code_and_match_id_from_file_name(check):
    cases = [
        ("a-240401.parquet", "240401"),
        ("a-240401.parquet.tmp", None),
        ("a-1240401.parquet", None),
    ]
    check("x string", identifiers.extract_date_code(X), cases)
    check(
        "x string",
        identifiers.named_match_id(X),
        [("a-b-240401.parquet", "a-b"), ("plain", "plain"), ("-x", "")],
    )


def test_zip_shortest_truncates_to_shorter_array(check):
    cases = [
        (["a", None, "c"], [1, 2], [("a", 1), (None, 2)]),
        (None, [1], None),
        ([], [1], []),
    ]
    check("x array<string>, y array<int>", arrays.zip_shortest(X, Y), cases)


def test_null_arrays_are_treated_as_empty(check):
    check(
        "x array<array<int>>",
        arrays.nested_length(X),
        [([[1, None], None, [2]], 3), (None, 0)],
    )
    check(
        "x array<int>",
        arrays.distinct_values(X),
        [([2, None, 2, 1], [2, 1]), (None, [])],
    )
    check(
        "x array<int>",
        arrays.has_duplicates(X),
        [([1, None, None], False), ([1, 1], True), (None, False)],
    )


def test_dates_use_utc_regardless_of_session_time_zone(spark, check):
    first_day = date(2024, 3, 30)
    second_day = date(2024, 3, 31)
    end_of_day = at(0, 24 - 0.5 / 3600)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        check(
            "x timestamp",
            dates.utc_date(X),
            [(at(0), first_day), (end_of_day, first_day), (at(1), second_day)],
        )
        check(
            "x timestamp",
            dates.is_on_dates(X, [first_day]),
            [(at(0), True), (end_of_day, True), (at(1), False)],
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
