"""Maintain the feed registry tables. Only changed rows are written."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from wattledger.feeds import CAPACITY, FLOW, INDEX, PRICE, VOLUME
from wattledger.functions.logic import any_of
from wattledger.operators import registry
from wattledger.sources.tables import ENDPOINT_CHANGES, ENDPOINTS, URL_BUILDERS
from wattledger.sources.warehouse import Warehouse

# Each standard feed's URL builder name and URL template, relative to the source's base URL.
STANDARD_BUILDERS = {
    PRICE: (
        "build_da_prices_url",
        "DayAheadPrices?date={date}&market={market}&currency=GBP&deliveryArea={areas}",
    ),
    INDEX: (
        "build_da_idx_prices_url",
        "DayAheadPriceIndices?date={date}&market={market}&indexNames={areas}&currency=GBP&resolutionInMinutes=60",
    ),
    VOLUME: (
        "build_da_vol_url",
        "DayAheadVolumes/multiple?date={date}&market={market}&deliveryAreas={areas}",
    ),
    CAPACITY: (
        "build_da_capacity_url",
        "DayAheadCapacities?date={date}&market={market}&deliveryArea={areas}",
    ),
    FLOW: (
        "build_da_flow_url",
        "DayAheadFlow?date={date}&market={market}&deliveryArea={areas}",
    ),
}


def upsert_endpoints(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert endpoints by code, reactivating existing ones, and return the rejected changes."""
    merged = registry.upserted_endpoints(
        warehouse.read(ENDPOINTS), changes, current_timestamp()
    )
    warehouse.replace(ENDPOINTS, merged)
    return registry.rejected_changes(changes)


def insert_missing_endpoints(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Insert only endpoints with new codes, and return the rejected changes."""
    missing = registry.missing_endpoints(
        warehouse.read(ENDPOINTS), changes, current_timestamp()
    )
    warehouse.append(ENDPOINTS, missing)
    return registry.rejected_changes(changes)


def reconfigure_endpoints(
    warehouse: Warehouse,
    endpoint_filter: Column,
    *,
    is_active: bool | None = None,
    http_headers: str | None = None,
) -> int:
    """Update the active flag or HTTP headers of endpoints matching ``endpoint_filter``; return how many changed.

    A deactivated endpoint keeps its id, log rows and loaded data.
    """
    if http_headers is not None and not _is_json_object(http_headers):
        raise ValueError(f"headers must be a JSON object, got {http_headers!r}")
    settings = {"is_active": is_active, "http_headers": http_headers}
    updates = {
        name: lit(value) for name, value in settings.items() if value is not None
    }
    has_changes = any_of(
        ~col(name).eqNullSafe(value) for name, value in updates.items()
    )
    changed = (
        warehouse.read(ENDPOINTS)
        .where(endpoint_filter & has_changes)
        .withColumns(updates)
    )
    if count := changed.count():
        warehouse.replace(ENDPOINTS, changed)
    return count


def _is_json_object(text: str) -> bool:
    try:
        # json.loads accepts NaN and Infinity by default; parse_constant=int rejects them.
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def register_url_builders(warehouse: Warehouse, builders: DataFrame) -> None:
    """Upsert URL builders, replacing the patterns of existing ones."""
    builders = URL_BUILDERS.conform(builders).distinct()
    counts = builders.groupBy("builder_fn").agg(
        F.count("*").alias("given"), F.count("url_pattern").alias("set")
    )
    invalid_builder = counts.where(
        col("builder_fn").isNull() | (col("given") > 1) | (col("set") == 0)
    ).first()
    if invalid_builder:
        raise ValueError(
            f"builder {invalid_builder.builder_fn!r} needs a name and exactly one pattern"
        )
    warehouse.replace(URL_BUILDERS, builders)


def register_market(
    warehouse: Warehouse,
    market: str,
    base_url: str,
    home: str = "UK",
    neighbour: str = "NO2",
) -> None:
    """Register a market's six day-ahead endpoints and configure the standard URL builders with ``base_url``.

    Capacity is fetched for the neighbouring area, flows for each area, and the other feeds for both in one request.
    """
    both_areas = ",".join(sorted([home, neighbour]))
    endpoint_specs = [
        (PRICE, both_areas),
        (INDEX, both_areas),
        (VOLUME, both_areas),
        (CAPACITY, neighbour),
        (FLOW, neighbour),
        (FLOW, home),
    ]
    changes = [
        {
            "change_id": change_id,
            "code": f"{market}/{feed.name}/{areas}",
            "market": market,
            "areas": areas,
            "url_builder_fn": STANDARD_BUILDERS[feed][0],
            "date_offset": 1,
            "parser_fn": feed.parser,
        }
        for change_id, (feed, areas) in enumerate(endpoint_specs)
    ]
    builders = [
        (name, f"{base_url.rstrip('/')}/{resource}")
        for name, resource in STANDARD_BUILDERS.values()
    ]
    register_url_builders(
        warehouse, warehouse.spark.createDataFrame(builders, URL_BUILDERS.ddl)
    )
    upsert_endpoints(
        warehouse, warehouse.spark.createDataFrame(changes, ENDPOINT_CHANGES.ddl)
    )
