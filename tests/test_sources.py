from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from matchlake.plans.collection.fetches import json_field_drift
from matchlake.sources.answers import parse_responses
from matchlake.sources.catalogs import explode_catalog_entries
from matchlake.sources.inputs import get_match_file_schema, read_input
from matchlake.sources.workspace import IterationState, get_shared_root, staged
from tests.comparing import assert_same_rows
from tests.made_up import at

VALID_JSON = (
    '{"metadata": {"match_id": "M"}, "info": {"queue_id": 1100, "game_length": 7}}'
)

# Synthetic response bodies that are intentionally malformed.
MALFORMED_PAYLOADS = [
    VALID_JSON[:-1],
    VALID_JSON + " trailing",
    VALID_JSON + "}",
    VALID_JSON + "]",
    f"{VALID_JSON},{VALID_JSON}",
    f"[{VALID_JSON}]",
    VALID_JSON.replace('"', "'"),
    VALID_JSON.replace("7", "NaN"),
    VALID_JSON.replace("7", "7,"),
    VALID_JSON.replace("7", "07"),
    VALID_JSON.replace('"M"', '"M\n"'),
    VALID_JSON.replace('"M"', "null"),
    VALID_JSON + '],"x":[',
    VALID_JSON + ',{}],"x":[{}',
    VALID_JSON + ',{"_reached":true}]',
    '{}],"values":[' + VALID_JSON,
    "<html>",
    "null",
    "",
    None,
]


def parse_bodies(spark, given, bodies, status=200):
    input_dir = given(
        match_fetches=[(i, "M", at(0), status, body) for i, body in enumerate(bodies)]
    )
    return (
        parse_responses(read_input(spark, input_dir, "match_fetches"))
        .orderBy("fetch_id")
        .collect()
    )


def test_only_single_well_formed_json_object_is_parsed(spark, given):
    responses = parse_bodies(
        spark, given, [VALID_JSON, f" \n{VALID_JSON}\n", *MALFORMED_PAYLOADS]
    )
    assert [response.failure for response in responses] == [None, None] + [
        "unreadable"
    ] * len(MALFORMED_PAYLOADS)


def test_type_mismatch_nulls_only_affected_field(spark, given):
    (response,) = parse_bodies(
        spark, given, [VALID_JSON.replace("1100", '{"id": 1100}')]
    )
    assert (response.failure, response.queue_id, response.game_length) == (
        None,
        None,
        7.0,
    )


def test_out_of_range_game_datetime_is_null(spark, given):
    (response,) = parse_bodies(
        spark,
        given,
        [VALID_JSON.replace('"queue_id": 1100', f'"game_datetime": {2**62}')],
    )
    assert (response.failure, response.game_datetime) == (None, None)


@pytest.mark.parametrize(
    ("status", "failure"),
    [(429, "retryable"), (403, "forbidden"), (503, "error"), (None, "error")],
)
def test_error_response_body_is_not_parsed_as_match(spark, given, status, failure):
    (response,) = parse_bodies(spark, given, [VALID_JSON], status)
    assert (response.failure, response.match_id) == (failure, None)


def test_field_drift_distinguishes_strings_from_other_json_types(spark, given):
    literals_by_type = {
        "string": [
            '"10"',
            '"-"',
            '"true"',
            r'"tru\u0065"',
            '"{"',
            '"[1]"',
            '""',
            '"~"',
            r'"a\":"',
            r'"\\"',
            '"null"',
        ],
        "integer": ["10", "-0", "1" * 40],
        "decimal": ["2150.0", "1e3", "1E999", "-0.5"],
        "boolean": ["true", "false"],
        "array": ['["1", {"2": "3"}]'],
        "object": ['{"10": "10"}'],
        "null": ["null"],
    }
    fields = {
        f"{i} {json_type}": (json_type, literal)
        for json_type, literals in literals_by_type.items()
        for i, literal in enumerate(literals)
    }
    body = (
        '{"info": {'
        + ",\n".join(f'"{key}" : {literal}' for key, (_, literal) in fields.items())
        + "}}"
    )
    drift_df = json_field_drift(
        spark, given(match_fetches=[(1, "M", at(0), 200, body)])
    )
    assert_same_rows(
        drift_df.select("field_name", "json_type"),
        [(key, json_type) for key, (json_type, _) in fields.items()],
    )


def test_malformed_catalog_entry_does_not_affect_other_entries(spark, given):
    body = '{"data": {"a": 5, "b": null, "c": [1], "d": {"id": "x", "name": "\\u00c9"}, "e": {"id": "y"}}}'
    catalogs_df = read_input(
        spark,
        given(asset_catalogs=[("1.1.1", "en_US", "items", body)]),
        "asset_catalogs",
    )
    assert_same_rows(
        explode_catalog_entries(catalogs_df).select("id", "name"),
        [(None, None)] * 3 + [("x", "É"), ("y", None)],
    )


def test_pruned_schema_keeps_only_requested_leaf_fields():
    participants_type = get_match_file_schema("placement", "units.tier")[
        "participants"
    ].dataType
    assert (
        participants_type.simpleString()
        == "array<struct<placement:int,units:array<struct<tier:int>>>>"
    )


def test_staged_data_is_deleted_on_context_exit(spark):
    with staged(spark.range(3), "numbers") as staged_df:
        assert_same_rows(staged_df, [(0,), (1,), (2,)])
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState("numbers")
    df = spark.range(2)
    checkpoint_dirs = []
    for _ in range(3):
        df = state.save(df.select((df.id + 1).alias("id")))
        checkpoint_dirs.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert_same_rows(df, [(3,), (4,)])
    assert [checkpoint_dir.exists() for checkpoint_dir in checkpoint_dirs] == [
        False,
        False,
        True,
    ]


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_root_is_read_from_session_config():
    assert (
        get_shared_root(make_mock_session("yarn", "hdfs://names/shared/"))
        == "hdfs://names/shared"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(make_mock_session("yarn", None))
