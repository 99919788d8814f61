"""Strict JSON parsing and type conversion.

Spark's parsers and casts are permissive: they ignore text after the first JSON value, read ``true`` as 1 and
``2025-3`` as a date. These expressions return null instead, and none of them can raise, so a malformed body
never fails a job.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    json_array_length,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

from wattledger.functions.json_reader import (
    MAX_DEPTH,
    MAX_DIGITS,
    SOURCE_BACKSLASH,
    SOURCE_END,
    SOURCE_QUOTE,
    SOURCE_START,
    read_variant,
)
from wattledger.functions.measures import DECIMAL
from wattledger.sources.shipping import register_pickle_by_value

_PARSER_MAX_DEPTH = 1_000

# Input that Spark would parse lossily: numbers with an exponent or too many digits, and escaped surrogates.
_LOSSY_NUMBER_PATTERN = (
    rf"\d(?:[eE][+-]?\d++\s*+(?:[,\]}}]|\z)|[\d.]{{{MAX_DIGITS - 1}}})"
)
_ESCAPED_SURROGATE = r"\\u(?i:d[89a-f])"

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_MANTISSA_PATTERN = r"\s*[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"

# The pattern that a string must match before it is cast to each type.
_PATTERNS_BY_TYPE = {
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r"T\d{2}:\d{2}:\d{2}(\.\d{1,7})?(Z|[+-]\d{2}(:?\d{2})?)",
    "int": r"\s*[+-]?\d+\s*",
    DECIMAL: _MANTISSA_PATTERN + r"\s*",
}
READABLE_TYPES = ("string", *_PATTERNS_BY_TYPE)


def with_json(df: DataFrame, selected_keys: Iterable[str] = ()) -> DataFrame:
    """Parse ``content`` into a ``json`` column for :func:`json_part`; null for invalid JSON or duplicate keys.

    Top-level fields not in ``selected_keys`` may keep only their JSON type. Typical documents are parsed once, in
    the JVM. The rest fall back to :mod:`wattledger.functions.json_reader`, so Spark's parser limits do not affect
    validation.

    To detect trailing content, the document is wrapped in an array with its own hash as a sentinel second element.
    Any trailing content either makes the array invalid or displaces the hash.
    """
    selected_keys, arrow_type = frozenset(selected_keys), to_arrow_type(VariantType())

    def parse_fallback(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                read_variant(text, selected_keys) if text else None
                for text in batch.to_pylist()
            ],
            arrow_type,
        )

    register_pickle_by_value()
    text = col("content")
    sentinel = col("_seal")
    parsed = col("json")
    is_jvm_safe = (
        ~text.rlike(_LOSSY_NUMBER_PATTERN)
        & ~(text.contains("\\u") & text.rlike(_ESCAPED_SURROGATE))
        & _is_within_max_depth(text)
    )
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    is_parsed = try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(sentinel)
    fallback = arrow_udf(parse_fallback, VariantType())(when(~is_parsed, text))
    return (
        df.withColumn("_seal", xxhash64(text))
        .withColumn("json", when(is_jvm_safe, try_parse_json(wrapped)))
        .select(*df.columns, when(is_parsed, parsed).otherwise(fallback).alias("json"))
    )


def _is_within_max_depth(text: Column) -> Column:
    """Check that nesting is at most ``MAX_DEPTH`` by parsing the text inside arrays that use up the remaining depth.

    Parsing is skipped if there are too few brackets to exceed the limit. An object that directly follows a sibling
    adds no depth.
    """

    def count_occurrences(substring: str) -> Column:
        return (octet_length(text) - octet_length(replace(text, lit(substring)))) / len(
            substring
        )

    depth_upper_bound = (
        count_occurrences("[") + count_occurrences("{") - count_occurrences("},{")
    )
    padding_depth = _PARSER_MAX_DEPTH - MAX_DEPTH
    wrapped = concat(
        repeat(lit("["), padding_depth), text, repeat(lit("]"), padding_depth)
    )
    return (depth_upper_bound <= MAX_DEPTH) | json_array_length(wrapped).isNotNull()


def json_part(data_type: str = "variant", key: str | None = None) -> Column:
    """Extract the value parsed by :func:`with_json`, or one of its fields; null if the cast to ``data_type`` fails."""
    return try_variant_get(
        "json", "$[0]" if key is None else f"$[0]['{key}']", data_type
    )


def source_text(text: Column) -> Column:
    """Decode the sentinel markers in a string, restoring the source text of values a variant could not represent."""
    unwrapped = regexp_replace(text, f'"?{SOURCE_START}|{SOURCE_END}"?', "")
    restored = replace(
        replace(unwrapped, lit(SOURCE_QUOTE), lit('"')),
        lit(SOURCE_BACKSLASH),
        lit("\\"),
    )
    return when(text.contains(SOURCE_START), restored).otherwise(text)


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null if absent."""
    spark_type = schema_of_variant(value)
    # Detect containers with a shallow cast to avoid inferring their full nested schema.
    return (
        when(value.try_cast("struct<any:binary>").isNotNull(), "object")
        .when(value.try_cast("array<binary>").isNotNull(), "array")
        .when(json_string(value).isNotNull(), "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(value.isNotNull(), "number")
    )


def read_as(text: Column, data_type: str) -> Column:
    """Cast the text of a JSON value to ``data_type``; null if it is malformed or overflows the type.

    Decimals round half away from zero and timestamps are truncated to microseconds.
    """
    if data_type == "string":
        return source_text(text)
    parsed = when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
    )
    return (
        parsed.otherwise(_parse_decimal_fallback(text))
        if data_type == DECIMAL
        else parsed
    )


def _parse_decimal_fallback(text: Column) -> Column:
    """Parse a decimal that is in scientific notation or wrapped in sentinel markers.

    Rounding 1e-999999999 would stall an executor, so extreme exponents short-circuit to zero or null before the cast.
    """
    pattern = rf"\A(?:{SOURCE_START})?({_MANTISSA_PATTERN}(?:[eE]([+-]?\d++))?)\s*(?:{SOURCE_END})?\z"
    number = regexp_extract(text, pattern, 1)
    exponent = regexp_extract(text, pattern, 2).try_cast("double")
    max_exponent = length(text) + MAX_DIGITS
    rounds_to_zero = (exponent < -max_exponent) | (
        exponent.isNotNull() & ~text.rlike(r"\A[^eE]*[1-9]")
    )
    return (
        when(rounds_to_zero, "0")
        .when(exponent > max_exponent, None)
        .otherwise(number)
        .try_cast(DECIMAL)
    )


def json_number(value: Column, data_type: str = DECIMAL) -> Column:
    """Cast a variant to ``data_type`` (``DECIMAL`` or ``double``); null unless it is a JSON number that fits the type.

    Casting via its JSON text keeps the quotes on a quoted number, and prevents ``true`` from being coerced to 1.
    """
    text = value.try_cast("string")
    fallback = (
        _parse_decimal_fallback(text)
        if data_type == DECIMAL
        else source_text(text).try_cast(data_type)
    )
    return coalesce(
        to_json(value).try_cast(data_type),
        when(text.startswith(SOURCE_START), fallback),
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    text = value.try_cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(SOURCE_START), text
    )
