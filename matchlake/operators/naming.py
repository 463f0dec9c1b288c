"""Extract asset ids from nested match documents and replace them with display names.

Both operations apply to whichever id fields are present in the read schema.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from matchlake.functions.arrays import flatten_null_safe
from matchlake.operators import flatten
from matchlake.operators.skew import skew_join

# Maps each participant id field to the catalog endpoint that provides its display names.
ID_FIELDS = {
    "units.character_id": "champs",
    "units.item_names": "items",
    "traits.name": "traits",
    "augments": "augments",
}

# Maps each warehouse id column to its catalog endpoint.
ID_COLUMNS = {
    "unit_name": "champs",
    "unit_items": "items",
    "trait_names": "traits",
    "augments": "augments",
}

# Maximum number of names to inline in the query plan. Larger catalogs are joined.
MAX_INLINE_NAMES = 20_000

# Spark map lookups are linear scans, so inlined names are hashed into this many small maps.
NUM_BUCKETS = 256

NameResolver = Callable[[str, Column], Column]


def explode_asset_ids(matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-null asset `id` on any board, with its catalog `endpoint`."""
    fields = [
        field
        for field in _iter_leaf_paths(matches.schema["participants"].dataType)
        if field in ID_FIELDS
    ]
    entries = (
        (
            F.lit(ID_FIELDS[f]),
            flatten_null_safe(f) if f == "units.item_names" else F.col(f),
        )
        for f in fields
    )
    by_endpoint = F.explode(F.create_map(*chain.from_iterable(entries))).alias(
        "endpoint", "ids"
    )
    id_arrays = flatten.boards(matches).select(*passthrough_cols, by_endpoint)
    return id_arrays.select(
        *passthrough_cols, "endpoint", F.explode("ids").alias("id")
    ).filter(F.col("id").isNotNull())


def with_display_names(
    matches: DataFrame, names: DataFrame, inline_limit: int = MAX_INLINE_NAMES
) -> DataFrame:
    """Replace ids in `participants` with display names, preserving array order, duplicates and unmatched ids.

    `names` has one row per (endpoint, id). Catalogs of up to `inline_limit` rows are inlined in the query plan
    to avoid a shuffle. Otherwise, each match is joined to only the names it references.
    """
    data_type = matches.schema["participants"].dataType
    name_rows = names.select("endpoint", "id", "name", _hash_bucket(F.col("id"))).take(
        inline_limit + 1
    )
    if len(name_rows) <= inline_limit:
        return matches.withColumn(
            "participants",
            _named(F.col("participants"), data_type, _build_inline_resolver(name_rows)),
        )

    referenced_names = (
        explode_asset_ids(matches, "match_id")
        .distinct()
        .join(names, ["endpoint", "id"])
    )
    entries = F.collect_list(F.struct(F.array("endpoint", "id"), "name"))
    names_by_match = referenced_names.groupBy("match_id").agg(
        F.map_from_entries(entries).alias("_names")
    )

    def resolve_name(endpoint: str, asset_id: Column) -> Column:
        return F.try_element_at("_names", F.array(F.lit(endpoint), asset_id))

    joined = skew_join(matches, names_by_match, "match_id", "left")
    return joined.withColumn(
        "participants", _named(F.col("participants"), data_type, resolve_name)
    ).select(*matches.columns)


def build_display_name_transform(
    names: DataFrame, inline_limit: int = MAX_INLINE_NAMES
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that maps a flat table's ID_COLUMNS to display names, using joins above `inline_limit`."""
    name_rows = names.select("endpoint", "id", "name", _hash_bucket(F.col("id"))).take(
        inline_limit + 1
    )

    def resolve_inline(df: DataFrame, column: str) -> DataFrame:
        def resolve_name(asset_id: Column) -> Column:
            return F.coalesce(
                _build_inline_resolver(name_rows)(ID_COLUMNS[column], asset_id),
                asset_id,
            )

        is_array = isinstance(df.schema[column].dataType, ArrayType)
        return df.withColumn(
            column,
            (
                F.transform(column, resolve_name)
                if is_array
                else resolve_name(F.col(column))
            ),
        )

    def resolve_with_join(df: DataFrame, column: str) -> DataFrame:
        lookup = names.filter(F.col("endpoint") == ID_COLUMNS[column]).select(
            "id", "name"
        )
        if isinstance(df.schema[column].dataType, ArrayType):
            elements = (
                df.select(column)
                .distinct()
                .select(column, F.posexplode(column).alias("place", "id"))
            )
            sorted_entries = F.sort_array(
                F.collect_list(
                    F.struct("place", F.coalesce("name", "id").alias("name"))
                )
            )
            lookup = (
                elements.join(lookup, "id", "left")
                .groupBy(column)
                .agg(sorted_entries["name"])
            )
        joined = skew_join(df, lookup.toDF(column, "_named"), column, "left")
        return joined.withColumn(column, F.coalesce("_named", column)).select(
            *df.columns
        )

    resolve_column = (
        resolve_inline if len(name_rows) <= inline_limit else resolve_with_join
    )
    return lambda df: reduce(
        resolve_column, [column for column in df.columns if column in ID_COLUMNS], df
    )


def _hash_bucket(asset_id: Column) -> Column:
    return F.pmod(F.hash(asset_id), F.lit(NUM_BUCKETS))


def _build_inline_resolver(name_rows: list[Row]) -> NameResolver:
    def resolve_name(endpoint: str, asset_id: Column) -> Column:
        buckets = [{} for _ in range(NUM_BUCKETS)]
        for row_endpoint, catalog_id, display_name, bucket in name_rows:
            if row_endpoint == endpoint:
                buckets[bucket][catalog_id] = display_name
        lookup = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
        return F.try_element_at(F.get(lookup, _hash_bucket(asset_id)), asset_id)

    return resolve_name


def _iter_leaf_paths(data_type: DataType, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Yield the dotted path of each leaf field in a nested type."""
    if isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(field.dataType, (*path, field.name))
    else:
        yield ".".join(path)


def _named(
    value: Column,
    data_type: DataType,
    resolve_name: NameResolver,
    path: tuple[str, ...] = (),
) -> Column:
    """Recursively rebuild a nested column, replacing its ids with display names."""
    if ID_FIELDS.keys().isdisjoint(_iter_leaf_paths(data_type, path)):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _named(element, data_type.elementType, resolve_name, path),
        )
    if isinstance(data_type, StructType):
        fields = (
            _named(value[f.name], f.dataType, resolve_name, (*path, f.name)).alias(
                f.name
            )
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.coalesce(resolve_name(ID_FIELDS[".".join(path)], value), value)
