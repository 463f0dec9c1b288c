"""Explicit schemas, used instead of schema inference to prevent type drift between files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def participants(item_field: str) -> ArrayType:
    """Build the array type for match participants. The name of the unit items field varies by source."""
    unit_schema = nullable_struct(
        character_id=STRING, **{item_field: STRING_ARRAY}, rarity=INT, tier=INT
    )
    return ArrayType(
        nullable_struct(
            puuid=STRING,
            placement=INT,
            gold_left=INT,
            last_round=INT,
            augments=STRING_ARRAY,
            traits=ArrayType(nullable_struct(name=STRING, num_units=INT, style=INT)),
            units=ArrayType(unit_schema),
        )
    )


MATCH_DOCUMENT_SCHEMA = nullable_struct(
    metadata=nullable_struct(match_id=STRING),
    info=nullable_struct(
        game_datetime=LONG,
        game_length=DOUBLE,
        game_version=STRING,
        queue_id=INT,
        participants=participants("itemNames"),
    ),
)

MATCH_FILE_SCHEMA = nullable_struct(
    file_name=STRING,
    uploaded_at=TIMESTAMP,
    match_id=STRING,
    game_datetime=TIMESTAMP,
    game_length=DOUBLE,
    game_version=STRING,
    queue_id=INT,
    participants=participants("item_names"),
)

INPUT_SCHEMAS = {
    "ladder_entries": nullable_struct(
        snapshot_date=DATE,
        region_code=STRING,
        league=STRING,
        summoner_id=STRING,
        league_points=INT,
        wins=INT,
        losses=INT,
    ),
    "summoners": nullable_struct(summoner_id=STRING, region_code=STRING, puuid=STRING),
    "match_listings": nullable_struct(
        puuid=STRING, match_id=STRING, started_at=TIMESTAMP, listed_at=TIMESTAMP
    ),
    "match_fetches": nullable_struct(
        fetch_id=LONG,
        match_id=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "match_files": MATCH_FILE_SCHEMA,
    "match_files_later": MATCH_FILE_SCHEMA,
    "units_played_all": nullable_struct(
        match_id=STRING,
        placement=INT,
        unit_name=STRING,
        unit_tier=INT,
        unit_items=STRING_ARRAY,
    ),
    "traits_played_all": nullable_struct(
        match_id=STRING,
        placement=INT,
        trait_names=STRING_ARRAY,
        trait_styles=ArrayType(INT),
    ),
    "augments_played_all": nullable_struct(
        match_id=STRING, placement=INT, augments=STRING_ARRAY
    ),
    "unit_rarity": nullable_struct(unit_name=STRING, unit_rarity=INT),
    "version_lists": nullable_struct(run_date=DATE, versions=STRING_ARRAY),
    "asset_catalogs": nullable_struct(
        catalog_version=STRING, locale=STRING, endpoint=STRING, body=STRING
    ),
}


def prune_schema(data_type: DataType, paths: list[str]) -> DataType:
    """Prune a nested type to the given dotted field paths, descending into array elements."""
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return nullable_struct(
        **{
            name: prune_schema(data_type[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )
