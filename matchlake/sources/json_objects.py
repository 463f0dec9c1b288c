"""Strict parsing of JSON string columns.

On its own, `from_json` accepts trailing text after the closing brace and doesn't distinguish a type mismatch
from a truncated document. These helpers parse only well-formed objects and set fields with mismatched
types to null.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchlake.sources.schemas import BOOLEAN, STRING, nullable_struct

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keys of the envelope that wraps the input for parsing. They are random so that input can't close or reopen it.
VALUES, END = (f"{key}_{secrets.token_hex(8)}" for key in ("values", "end"))
END_MARKER = f'{{"{END}":true}}'

# The prefix that `mark_ambiguous_strings` adds to string values.
STRING_MARKER = "~"


def is_json_object(json_col: str) -> Column:
    """Return whether a column contains exactly one well-formed JSON object.

    The input is wrapped in an array and followed by a sentinel, which the parser only reaches if the input is valid.
    """
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f",{END_MARKER}]"))
    values = F.from_json(
        wrapped_json, f"array<struct<{END}:boolean>>", STRICT_JSON_OPTIONS
    )
    return F.to_json(values, {"ignoreNullFields": "true"}).eqNullSafe(
        f"[{{}},{END_MARKER}]"
    )


def with_json_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null if the input isn't a well-formed JSON object.

    Valid documents are parsed exactly once. The `explode` prevents Catalyst from inlining the parse into
    every downstream filter, and only records that fail the first parse are parsed again.
    """
    envelope_schema = nullable_struct(
        **{
            VALUES: ArrayType(StructType([*schema, *nullable_struct(**{END: BOOLEAN})]))
        },
        objection=STRING,
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{VALUES}":['), json_col, F.lit(f",{END_MARKER}]}}")
    )
    parsed_envelope = F.from_json(
        wrapped_json,
        envelope_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "objection"},
    )
    values = F.col("_parsed")[VALUES]
    is_valid = (
        F.col("_parsed.objection").isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[END]
    )
    fallback = F.when(
        is_json_object(json_col), F.from_json(json_col, schema, STRICT_JSON_OPTIONS)
    )
    value = F.when(is_valid, F.get(values, 0).dropFields(END)).otherwise(fallback)
    return (
        df.withColumn("_parsed", F.explode(F.array(parsed_envelope)))
        .withColumn(output_col, value)
        .drop("_parsed")
    )


def mark_ambiguous_strings(json_col: str) -> Column:
    """Prefix JSON string values that could be mistaken for another type with `STRING_MARKER`.

    Without the marker, the string "10" and the number 10 are identical when read as strings. Each regex match
    skips keys and unambiguous strings up to the next ambiguous value, so most documents need few replacements.
    """
    content_pattern = r'(?:[^"\\]++|\\.)*+'
    skip_pattern = (
        rf'[^"]++|"(?![-0-9{{\[]|true"|false")[^"\\]*+"|"{content_pattern}"\s*+:'
    )
    return F.regexp_replace(
        json_col,
        rf'\G((?:{skip_pattern})*+)"({content_pattern})"',
        f'$1"{STRING_MARKER}$2"',
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value read as a string from the output of `mark_ambiguous_strings`."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(value.rlike(r'\A[-0-9"]'), "decimal")
        .otherwise("string")
    )
