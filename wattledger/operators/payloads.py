"""Validate and flatten response bodies.

Bodies of all feeds are parsed in a single pass and validated row by row. Nothing here shuffles,
and a body is accepted or rejected before it is exploded into period rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    inline,
    lit,
    map_entries,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from wattledger.feeds import STANDARD_FEEDS, AreaMap, Feed, Field
from wattledger.functions.json_values import json_number, json_part, read_as, with_json
from wattledger.functions.logic import all_of, any_of
from wattledger.functions.measures import DECIMAL

# Error codes, in order of precedence.
UNKNOWN_PARSER = "unknown_parser"
INVALID_JSON = "invalid_json"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
DUPLICATE_KEY = "duplicate_key"

# During validation, each nesting level keeps its raw values alongside the parsed ones.
# A non-null raw value that parses to null is a validation error.
_RAW_COLUMN = "_sent"


def parse_bodies(
    bodies: DataFrame,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and validate each row's ``content`` against the feed identified by its ``parser_fn``.

    Adds ``feed``, ``error`` (null if accepted), ``row_count`` (null if rejected), the feeds' header columns,
    and one array of periods per feed, named after its period table, for :func:`explode_periods`. Rejected bodies
    keep any values that could be parsed. ``extra_fields`` adds top-level keys as columns of the given types.
    """
    steps, output_columns = _build_parsing_steps(
        tuple(feeds), bodies.sparkSession.sparkContext
    )
    extra_fields = extra_fields or {}
    keys = [
        key
        for feed in feeds
        for key in (feed.period_list, *(field.key for field in feed.header))
    ]
    parsed_df = with_json(bodies, [*keys, *extra_fields])
    for step in steps:
        parsed_df = parsed_df.withColumns(step)
    result = struct(
        *output_columns,
        *(
            json_part(data_type, key).alias(key)
            for key, data_type in extra_fields.items()
        ),
    )
    # The generator stops Catalyst from pushing down a caller's filter, which would validate every body again.
    return parsed_df.select(*bodies.columns, inline(array(result)))


def explode_periods(
    parsed_df: DataFrame, periods_column: str, keep_columns: Iterable[str]
) -> DataFrame:
    """Explode an array of periods into one row per period and area entry, with a 1-based ``period_no``."""
    keep_columns = list(keep_columns)
    df = parsed_df.select(
        *keep_columns, posexplode(periods_column).alias("_place", "_period")
    )
    df = df.select(*keep_columns, (col("_place") + 1).alias("period_no"), "_period.*")
    for field in parsed_df.schema[periods_column].dataType.elementType:
        if isinstance(field.dataType, ArrayType):
            df = df.select("*", inline(field.name)).drop(field.name)
    return df


@lru_cache(maxsize=16)
def _build_parsing_steps(
    feeds: tuple[Feed, ...], _context: SparkContext
) -> tuple[list[dict[str, Column]], list[Column]]:
    """Build the sequence of parsing projections and the output columns.

    Separate projections compute each expensive value once, however often the next step uses it. Building them
    takes about a second and a stream needs them on every trigger, so they are cached per SparkContext.
    """
    documents = {feed: col(f"_as_{feed.name}") for feed in feeds}
    error = when(
        ~col("parser_fn").isin([feed.parser for feed in feeds]), UNKNOWN_PARSER
    )
    error = error.when(col("json").isNull(), INVALID_JSON)
    for feed, document in documents.items():
        error = error.when(
            col("parser_fn") == feed.parser, _validation_error(feed, document)
        )
    steps = [
        {f"_as_{feed.name}": _extract_raw_body(feed) for feed in feeds},
        {f"_as_{feed.name}": _parse_body(feed, raw) for feed, raw in documents.items()},
        {"_error": error},
    ]

    def coalesce_feeds(value_fn: Callable[[Feed, Column], Column]) -> Column:
        return coalesce(
            *(
                when(doc.isNotNull(), value_fn(feed, doc))
                for feed, doc in documents.items()
            )
        )

    header_names = dict.fromkeys(name for feed in feeds for name in feed.header_columns)
    return steps, [
        coalesce_feeds(lambda feed, _: lit(feed.name)).alias("feed"),
        col("_error").alias("error"),
        when(col("_error").isNull(), coalesce_feeds(_row_count)).alias("row_count"),
        *(_header_value(name, documents).alias(name) for name in header_names),
        *(
            _extract_periods(feed, document).alias(feed.period_table_name)
            for feed, document in documents.items()
        ),
    ]


def _layout(string_keys: Iterable[str], variant_keys: Iterable[str] = ()) -> str:
    fields = [f"`{key}`:string" for key in string_keys] + [
        f"`{key}`:variant" for key in variant_keys
    ]
    return f"struct<{', '.join(fields)}>"


def _extract_raw_body(feed: Feed) -> Column:
    """Extract the feed's top-level fields as a struct; null for other feeds' bodies and for non-object JSON."""
    schema = _layout((field.key for field in feed.header), [feed.period_list])
    return when(col("parser_fn") == feed.parser, json_part(schema))


def _parse_fields(fields: Iterable[Field], raw: Column) -> list[Column]:
    return [
        read_as(raw[field.key], field.data_type).alias(field.column) for field in fields
    ]


def _parse_body(feed: Feed, raw: Column) -> Column:
    def parse_period(period: Column) -> Column:
        entries = [
            _parse_entries(area_map, period[area_map.key]).alias(area_map.key)
            for area_map in feed.area_maps
        ]
        return struct(
            *_parse_fields(feed.period_fields, period),
            *entries,
            period.alias(_RAW_COLUMN),
        )

    schema = _layout(
        (field.key for field in feed.period_fields),
        (area_map.key for area_map in feed.area_maps),
    )
    periods = transform(
        raw[feed.period_list].try_cast(f"array<{schema}>"), parse_period
    )
    document = struct(
        *_parse_fields(feed.header, raw),
        periods.alias(feed.period_list),
        raw.alias(_RAW_COLUMN),
    )
    return when(raw.isNotNull(), document)


def _parse_entries(area_map: AreaMap, raw: Column) -> Column:
    def parse_entry(entry: Column) -> Column:
        area = entry["key"].alias(area_map.area_column)
        value = entry["value"]
        if area_map.number:
            return struct(area, json_number(value).alias(area_map.number))
        fields = [
            read_as(value[key], DECIMAL).alias(name)
            for key, name in area_map.members.items()
        ]
        return struct(area, *fields, value.alias(_RAW_COLUMN))

    value_type = "variant" if area_map.number else _layout(area_map.members)
    return transform(
        map_entries(raw.try_cast(f"map<string, {value_type}>")), parse_entry
    )


def _has_failed_cast(
    record: Column, key_column_pairs: Iterable[tuple[str, str]]
) -> Column:
    """Check whether any JSON key has a non-null raw value but a null parsed column."""
    raw = record[_RAW_COLUMN]
    return any_of(
        record[column].isNull() & raw[key].isNotNull()
        for key, column in key_column_pairs
    )


def _has_invalid_field(record: Column, fields: Iterable[Field]) -> Column:
    return _has_failed_cast(
        record,
        ((field.key, field.column) for field in fields if field.data_type != "string"),
    )


def _has_missing_required(record: Column, fields: Iterable[Field]) -> Column:
    return any_of(record[field.column].isNull() for field in fields if field.required)


def _has_invalid_entry(area_map: AreaMap, period: Column) -> Column:
    if area_map.number:
        return exists(
            period[area_map.key], lambda entry: entry[area_map.number].isNull()
        )
    return exists(
        period[area_map.key],
        lambda entry: _has_failed_cast(entry, area_map.members.items()),
    )


def _periods_with_rows(feed: Feed, document: Column) -> Column:
    return F.filter(
        document[feed.period_list],
        lambda period: all_of(
            array_size(period[area_map.key]) > 0 for area_map in feed.area_maps
        ),
    )


def _has_duplicates(values: Column) -> Column:
    return array_size(array_distinct(values)) < array_size(values)


def _has_duplicate_key(feed: Feed, periods: Column) -> Column:
    has_duplicate_start = _has_duplicates(periods["delivery_start"])
    if feed.one_row_per_period:
        return has_duplicate_start | exists(
            periods,
            lambda period: any_of(
                array_size(period[area_map.key]) > 1 for area_map in feed.area_maps
            ),
        )

    def build_row_keys(period: Column) -> Column:
        # Use string keys, because array_distinct hashes strings but compares structs pairwise.
        start = unix_micros(period["delivery_start"]).cast("string")
        (area_map,) = feed.area_maps
        return transform(
            period[area_map.key][area_map.area_column],
            lambda area: concat_ws(" ", start, area),
        )

    return has_duplicate_start & _has_duplicates(
        flatten(transform(periods, build_row_keys))
    )


def _validation_error(feed: Feed, document: Column) -> Column:
    """Return the first error code that applies to well-formed JSON. Values in periods without rows are not checked."""
    area_map_pairs = [(area_map.key, area_map.key) for area_map in feed.area_maps]
    has_bad_shape = (
        document.isNull()
        | _has_failed_cast(document, [(feed.period_list, feed.period_list)])
        | exists(
            document[feed.period_list],
            lambda period: _has_failed_cast(period, area_map_pairs),
        )
    )
    periods = _periods_with_rows(feed, document)
    has_bad_value = _has_invalid_field(document, feed.header) | exists(
        periods,
        lambda period: _has_invalid_field(period, feed.period_fields)
        | any_of(_has_invalid_entry(area_map, period) for area_map in feed.area_maps),
    )
    has_missing_field = _has_missing_required(document, feed.header) | exists(
        periods, lambda period: _has_missing_required(period, feed.period_fields)
    )
    return (
        when(has_bad_shape, BAD_SHAPE)
        .when(has_bad_value, BAD_VALUE)
        .when(has_missing_field, MISSING_REQUIRED)
        .when(_has_duplicate_key(feed, periods), DUPLICATE_KEY)
    )


def _row_count(feed: Feed, document: Column) -> Column:
    """Count an accepted body's rows using its first area map. Any other area maps hold one entry per period."""
    entries = flatten(_periods_with_rows(feed, document)[feed.area_maps[0].key])
    return coalesce(array_size(entries), lit(0))


def _header_value(name: str, documents: dict[Feed, Column]) -> Column:
    values = []
    for feed, document in documents.items():
        for field in feed.header:
            if field.column == name:
                values.append(document[name])
                if field.default is not None:
                    values.append(when(document.isNotNull(), field.default))
    return coalesce(*values)


def _extract_periods(feed: Feed, document: Column) -> Column:
    """Return a body's parsed periods without their raw values."""

    def drop_raw_fields(period: Column) -> Column:
        cleaned = period.dropFields(_RAW_COLUMN)
        for area_map in feed.area_maps:
            if area_map.members:
                entries = transform(
                    period[area_map.key], lambda entry: entry.dropFields(_RAW_COLUMN)
                )
                cleaned = cleaned.withField(area_map.key, entries)
        return cleaned

    return transform(document[feed.period_list], drop_raw_fields)
