"""Builders for small test tables and response bodies. All names and values are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger.feeds import CAPACITY, CORE_TABLES, FEEDS_BY_NAME, FLOW, VOLUME, Feed
from wattledger.sources.tables import (
    ALERTS,
    ENDPOINT_CHANGES,
    ENDPOINTS,
    REQUEST_LOG,
    RESPONSES,
    URL_BUILDERS,
    Table,
)

INPUT_TABLES = (
    URL_BUILDERS,
    ENDPOINTS,
    ENDPOINT_CHANGES,
    REQUEST_LOG,
    RESPONSES,
    ALERTS,
    *CORE_TABLES,
)

DAY = date(2025, 6, 2)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_file(path: Path, table: Table, rows) -> None:
    """Write rows to Parquet, given as dicts or as tuples of the leading columns. Omitted columns are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=False))
        for row in rows
    ]
    assert all(set(row) <= set(table.columns) for row in rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in table.columns.items()
            }
        ),
        path,
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_file(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def header(batch_id: int, feed: str = "price", market="M", day=DAY, **more) -> dict:
    return {
        "batch_id": batch_id,
        "feed": feed,
        "market": market,
        "delivery_date": day,
        **more,
    }


def hour(batch_id: int, utc_hour: int, *values) -> tuple:
    """Build a period row for the given UTC hour of ``DAY``."""
    start = parse_utc(DAY.isoformat()) + utc_hour * HOUR
    return (batch_id, start, start + HOUR, *values)


def make_period(
    feed: Feed, start: datetime, value=1.5, areas=("UK",), duration: timedelta = HOUR
) -> dict:
    """Build one valid period entry for a response body."""
    entry = {
        VOLUME: {"buy": value, "sell": 2},
        FLOW: {"import": value, "export": 2, "netPosition": -0.5},
    }.get(feed, value)
    bounds = {"deliveryStart": start, "deliveryEnd": start + duration}
    period = {
        key: timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
        for key, timestamp in bounds.items()
    }
    for area_map in feed.area_maps:
        period[area_map.key] = {
            area: dict(entry) if isinstance(entry, dict) else entry for area in areas
        }
    return period


def make_body(
    feed: Feed, hours: int = 2, value=1.5, market="M", day: date = DAY, **keys
) -> dict:
    """Build a valid single-area response body for a feed."""
    body = {
        "market": market,
        "deliveryDateCET": day.isoformat(),
        "updatedAt": "2025-06-01T08:00:00.1234567Z",
    }
    if feed in (CAPACITY, FLOW):
        body |= {"deliveryArea": "NO2", "unit": "MW"}
    periods = [
        make_period(feed, parse_utc(day.isoformat()) + utc_hour * HOUR, value)
        for utc_hour in range(hours)
    ]
    return body | {feed.period_list: periods} | keys


def make_pending_requests(
    bodies: dict[int, tuple[Feed, dict | str | None]], requested_at=None
) -> dict[str, list]:
    """Build endpoint, request log and response rows with one pending request per body, keyed by request id."""
    endpoint_ids = {
        feed: endpoint_id for endpoint_id, feed in enumerate(FEEDS_BY_NAME.values(), 1)
    }
    endpoint_ids |= {
        feed: 100 + index
        for index, (feed, _) in enumerate(bodies.values())
        if feed not in endpoint_ids
    }
    return {
        "api_endpoint": [
            {
                "endpoint_id": endpoint_id,
                "code": feed.name,
                "market": "M",
                "parser_fn": feed.parser,
            }
            for feed, endpoint_id in endpoint_ids.items()
        ],
        "api_request_log": [
            (request_id, endpoint_ids[feed], requested_at)
            for request_id, (feed, _) in bodies.items()
        ],
        "http_response": [
            (request_id, 200, json.dumps(body) if isinstance(body, dict) else body)
            for request_id, (_, body) in bodies.items()
        ],
    }
