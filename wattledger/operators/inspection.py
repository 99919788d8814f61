"""Read-only inspection of response bodies, for debugging a feed before or after it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    min_by,
    octet_length,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wattledger.feeds import DELIVERY_DATE, MARKET, PRICE, VOLUME, Feed
from wattledger.functions.aggregates import exact_mean
from wattledger.functions.json_values import (
    json_kind,
    json_number,
    json_part,
    json_string,
    read_as,
    with_json,
)
from wattledger.functions.logic import all_of
from wattledger.operators.payloads import (
    BAD_SHAPE,
    DUPLICATE_KEY,
    INVALID_JSON,
    parse_bodies,
    explode_periods,
)
from wattledger.sources.scratch import materialize

# Published block prices are rounded to two decimal places, so they may be off by a rounding step.
BLOCK_TOLERANCE = 0.0101

_STATES_KEY = "areaStates"
_BLOCKS_KEY = "blockPriceAggregates"
_BLOCKS_SCHEMA = (
    "array<struct<blockName:string, deliveryStart:string, deliveryEnd:string, "
    "averagePricePerArea:map<string, struct<average:variant, min:variant, max:variant>>>>"
)


def describe_bodies(responses: DataFrame) -> DataFrame:
    """Return the body size and JSON type per response id, plus the market and delivery date for objects.

    These columns are projected before deduplication, so full bodies are never shuffled.
    """
    kind = col("kind")
    body_kind = (
        when(coalesce("content_bytes", lit(0)) == 0, "none")
        .when(kind.isNull(), "invalid")
        .when(kind.isin("object", "array"), kind)
        .otherwise("scalar")
    )
    return (
        with_json(responses, [MARKET.key, DELIVERY_DATE.key])
        .withColumns(
            {"content_bytes": octet_length("content"), "kind": json_kind(json_part())}
        )
        .select(
            "id",
            "status_code",
            col("content_bytes").cast("bigint"),
            body_kind.alias("body_kind"),
            json_string(json_part(key=MARKET.key)).alias("market"),
            json_string(json_part(key=DELIVERY_DATE.key)).alias("delivery_date_text"),
        )
        .distinct()
    )


def key_inventory(bodies: DataFrame) -> DataFrame:
    """Count valid JSON objects per parser, top-level key and value type, with first and last seen timestamps."""
    members = json_part("map<string, variant>")
    # Add a null-key sentinel entry to each object so the same pass also counts the bodies.
    sentinel_entry = struct(
        lit(None).cast("string").alias("key"), lit(None).cast("variant").alias("value")
    )
    counts = (
        with_json(bodies)
        .select(
            "parser_fn",
            "created",
            inline(concat(array(sentinel_entry), map_entries(members))),
        )
        .groupBy(
            "parser_fn",
            col("key").alias("json_key"),
            json_kind(col("value")).alias("value_kind"),
        )
        .agg(
            count("*").alias("bodies"),
            F.min("created").alias("first_seen"),
            F.max("created").alias("last_seen"),
        )
    )
    counts = materialize(counts)
    totals = counts.where(col("json_key").isNull()).select(
        "parser_fn", col("bodies").alias("parser_bodies")
    )
    return (
        counts.where(col("json_key").isNotNull())
        .join(totals, "parser_fn")
        .select(
            "parser_fn",
            "json_key",
            "value_kind",
            "bodies",
            "parser_bodies",
            "first_seen",
            "last_seen",
        )
    )


def preview_rows(bodies: DataFrame, feed: Feed = VOLUME) -> DataFrame:
    """Preview the rows a load would produce, with measures as strings and the JSON of each period.

    Only bodies whose periods cannot be extracted are dropped; all other invalid data stays visible. The feed must
    have exactly one area map.
    """
    (area_map,) = feed.area_maps
    parsed = parse_bodies(bodies, [feed], {feed.period_list: "array<variant>"})
    readable = parsed.where(
        col("error").isNull() | ~col("error").isin(INVALID_JSON, BAD_SHAPE)
    )
    periods = readable.select(
        "request_id",
        *feed.header_columns,
        posexplode(feed.period_list).alias("place", "period"),
    ).withColumns(
        {
            "period_no": col("place") + 1,
            **{
                field.column: read_as(
                    try_variant_get("period", f"$.{field.key}", "string"),
                    field.data_type,
                )
                for field in feed.period_fields
            },
            "period_json": read_as(to_json("period"), "string"),
        }
    )
    entries = explode(
        try_variant_get("period", f"$.{area_map.key}", "map<string, variant>")
    )
    paths = (
        {area_map.number: "$"}
        if area_map.number
        else {key: f"$.{key}" for key in area_map.members}
    )
    text_columns = {
        f"{name}_text": read_as(try_variant_get("entry", path, "string"), "string")
        for name, path in paths.items()
    }
    area_rows = periods.select("*", entries.alias(area_map.area_column, "entry"))
    return area_rows.withColumns(text_columns).drop("place", "period", "entry")


def all_connection_rows(bodies: DataFrame, feed: Feed) -> DataFrame:
    """Flatten bodies, ignoring the one-row-per-period constraint that rejects hubs with multiple connections."""
    parsed = parse_bodies(bodies, [feed])
    accepted = parsed.where(col("error").isNull() | (col("error") == DUPLICATE_KEY))
    return explode_periods(
        accepted, feed.period_table_name, ["request_id", *feed.header_columns]
    )


def area_states(headers: DataFrame) -> DataFrame:
    """Extract ``area_state`` per feed, batch and ``area_code`` from the first matching entry in the raw body."""
    batch_keys = ["feed", "batch_id"]
    bodies = headers.where(col("raw").isNotNull()).select(
        *batch_keys, col("raw").alias("content")
    )
    state = json_string(try_variant_get("entry", "$.state", "variant"))
    return (
        with_json(bodies, [_STATES_KEY])
        .select(
            *batch_keys,
            posexplode(json_part("array<variant>", _STATES_KEY)).alias(
                "place", "entry"
            ),
        )
        .withColumn("state", state)
        .withColumn(
            "area", explode(try_variant_get("entry", "$.areas", "array<variant>"))
        )
        .groupBy(*batch_keys, json_string(col("area")).alias("area_code"))
        .agg(min_by("state", "place").alias("area_state"))
    )


def block_price_mismatches(
    bodies: DataFrame, tolerance: float = BLOCK_TOLERANCE
) -> DataFrame:
    """Find published block prices in valid price bodies that do not match the same body's period prices.

    Each block is exploded into one row per published area and one per price within its time range. These rows come
    from a single body, so the aggregation combines them within a single task.
    """
    stats = ("average", "min", "max")
    blocks = (
        parse_bodies(bodies, [PRICE], {_BLOCKS_KEY: _BLOCKS_SCHEMA})
        .where(col("error").isNull())
        .select(
            "request_id",
            PRICE.period_table_name,
            posexplode(_BLOCKS_KEY).alias("place", "block"),
        )
        .withColumn("opens", read_as(col("block.deliveryStart"), "timestamp"))
        .withColumn("closes", read_as(col("block.deliveryEnd"), "timestamp"))
    )

    def is_in_block(period: Column) -> Column:
        return (period["delivery_start"] >= col("opens")) & (
            period["delivery_start"] < col("closes")
        )

    def build_row(area: Column, price: Column, published: Column) -> Column:
        return struct(
            area.alias("area_code"), price.alias("price"), published.alias("published")
        )

    def build_published_row(entry: Column) -> Column:
        published_stats = struct(
            *(json_number(entry["value"][name], "double").alias(name) for name in stats)
        )
        return build_row(entry["key"], lit(None), published_stats)

    published_rows = transform(
        map_entries("block.averagePricePerArea"), build_published_row
    )
    entries = flatten(
        array_compact(
            F.filter(PRICE.period_table_name, is_in_block)[PRICE.area_maps[0].key]
        )
    )
    price_rows = transform(
        entries, lambda entry: build_row(entry["area_code"], entry["price"], lit(None))
    )
    comparisons = (
        blocks.select(
            "request_id",
            (col("place") + 1).alias("block_no"),
            read_as(col("block.blockName"), "string").alias("block_name"),
            inline(concat(published_rows, coalesce(price_rows, array()))),
        )
        .groupBy("request_id", "block_no", "area_code", "block_name")
        .agg(
            count("published").alias("claims"),
            count("price").alias("periods"),
            *(
                F.max(col("published")[name]).alias(f"published_{name}")
                for name in stats
            ),
            exact_mean("price").alias("computed_average"),
            F.min("price").alias("computed_min"),
            F.max("price").alias("computed_max"),
        )
    )
    is_match = all_of(
        F.abs(col(f"published_{name}") - col(f"computed_{name}")) <= tolerance
        for name in stats
    )
    return comparisons.where((col("claims") > 0) & ~is_match.eqNullSafe(True)).select(
        "request_id",
        "block_no",
        "area_code",
        "block_name",
        "periods",
        "published_average",
        "computed_average",
    )
