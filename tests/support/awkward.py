"""Generate a small random edge-case dataset that satisfies only the tables' key constraints.

Non-key columns may be null, foreign keys may be orphaned, periods overlap or end before they start, strings differ
only in case or whitespace, and keys are heavily skewed. All data, including the malformed bodies, is synthetic.
"""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

from tests.support.builders import HOUR, parse_utc, make_body, make_period, write_tables
from wattledger.feeds import CAPACITY, FEEDS_BY_NAME, FLOW, PRICE, STANDARD_FEEDS, Feed

MARKETS = ["M", "M", "M", "m", " M", 'Sør, "A"\r\nB', "", "😀", "ｍ"]
AREAS = ["UK", "NO2", "A", "B", "uk", "UK ", "", "😀", "ｚ"]
DAYS = [
    date(2025, 3, 30),
    date(2025, 9, 30),
    *(date(2025, 10, 14) + timedelta(n) for n in range(21)),
]
PARSERS = [feed.parser for feed in FEEDS_BY_NAME.values()] + ["parse_nothing"]
NOTES = [None, None, "", "timeout", "Timeout", "two\nlines"]


class _EdgeCaseRandom(Random):
    def or_null(self, value, null_rate: float = 0.07):
        return None if self.random() < null_rate else value

    def ids(self, count: int) -> list[int]:
        """Return increasing ids with gaps, some large enough to spread one key's ids across many blocks."""
        ids = [self.randint(1, 9)]
        while len(ids) < count:
            ids.append(ids[-1] + self.choice([1, 1, 2, 900, 30_000]))
        return ids

    def area(self) -> str:
        return self.choices(AREAS, [8, 8, 3, 3, 1, 1, 1, 1, 1])[0]

    def measure(self):
        return self.or_null(
            self.choice([0, 5, 5, 5, -3, -3, 7.25, round(self.uniform(-40, 400), 6)])
        )

    def instant(self) -> datetime:
        offset = self.choice(
            [timedelta(0), 9 * HOUR, 12 * HOUR, 24 * HOUR - timedelta(microseconds=1)]
        )
        return parse_utc(self.choice([*DAYS, *DAYS[-2:] * 4]).isoformat()) + offset


def _generate_periods(
    rng: _EdgeCaseRandom, day: date
) -> list[tuple[datetime, datetime]]:
    day_start = datetime.combine(day, time.min, ZoneInfo("Europe/Oslo")).astimezone(
        ZoneInfo("UTC")
    )
    step = rng.choice([HOUR, HOUR, HOUR, HOUR / 2, HOUR / 4])
    starts = {
        day_start + index * step for index in range(rng.choice([0, 5, 24, 25, 25, 28]))
    }
    if rng.random() < 0.5:
        starts = {start for start in sorted(starts) if rng.random() < 0.7}
    if rng.random() < 0.15:
        starts.add(
            day_start + timedelta(seconds=round(rng.uniform(-200_000, 200_000), 6))
        )
    durations = [step] * 20 + [timedelta(0), -step, 2.5 * step, timedelta(days=400)]
    return [(start, start + rng.choice(durations)) for start in sorted(starts)]


def _generate_period_rows(
    rng: _EdgeCaseRandom, feed: Feed, day: date, delivery_area: str | None
) -> list[tuple]:
    neighbour_area = {"UK": "NO2", "NO2": "UK"}.get(delivery_area) or rng.area()
    areas = sorted({rng.area() for _ in range(7)})
    rows = []
    for start, end in _generate_periods(rng, day):
        other_area = neighbour_area if rng.random() < 0.95 else rng.area()
        if feed is CAPACITY:
            rows.append(
                (start, end, other_area, rng.measure(), neighbour_area, rng.measure())
            )
        elif feed is FLOW:
            rows.append(
                (
                    start,
                    rng.or_null(end),
                    rng.or_null(other_area),
                    *(rng.measure() for _ in range(3)),
                )
            )
        else:
            measures = feed.area_maps[0].measures
            rows += [
                (start, rng.or_null(end), area, *(rng.measure() for _ in measures))
                for area in areas
            ]
    return rows


def _generate_feed_tables(rng: _EdgeCaseRandom) -> dict[str, list]:
    tables = {"da_batch": [], **{feed.period_table_name: [] for feed in STANDARD_FEEDS}}
    rows_by_key = {}
    for batch_id in rng.ids(700):
        feed, market, day = (
            rng.choice([*STANDARD_FEEDS, PRICE, FLOW]),
            rng.choice(MARKETS),
            rng.choice(DAYS),
        )
        area = rng.or_null(rng.area())
        if (feed, market, day) not in rows_by_key or rng.random() < 0.7:
            rows_by_key[feed, market, day] = _generate_period_rows(rng, feed, day, area)
        tables[feed.period_table_name] += [
            (batch_id, *row) for row in rows_by_key[feed, market, day]
        ]
        if rng.random() < 0.97:
            tables["da_batch"].append(
                {
                    "batch_id": batch_id,
                    "feed": (
                        feed.name
                        if rng.random() < 0.97
                        else rng.choice(["price", "flow", "other"])
                    ),
                    "market": rng.or_null(market),
                    "delivery_date": rng.or_null(day),
                    "delivery_area": area,
                    "version": rng.or_null(rng.randint(1, 3), 0.3),
                    "updated_at": rng.or_null(rng.instant(), 0.3),
                    "currency": rng.choice(["GBP", "GBP", "EUR", "eur", None]),
                    "exchange_rate": rng.choice([0.84, 0.87, 0, -1, None]),
                    **{
                        name: rng.measure()
                        for name in ("total_import", "total_export", "total_net_pos")
                    },
                }
            )
    return tables


def _generate_endpoint(rng: _EdgeCaseRandom, code: str) -> dict:
    return {
        "code": code,
        "market": rng.or_null(rng.choice(MARKETS)),
        "areas": rng.or_null(rng.choice(["UK", "NO2,UK", "$1\\", ""])),
        "url_template": rng.or_null("https://static.example/{date}", 0.5),
        "url_builder_fn": rng.choice(
            ["full", "full", "full", "dated", "unknown", None]
        ),
        "date_offset": rng.choice([1, 1, 0, -2, None]),
        "parser_fn": rng.choice(PARSERS),
    }


def _generate_body(rng: _EdgeCaseRandom, feed: Feed) -> str | None:
    day = rng.choice(DAYS[-3:])
    areas = sorted(
        {
            rng.area()
            for _ in range(1 if feed.one_row_per_period and rng.random() < 0.8 else 3)
        }
    )
    starts = [
        parse_utc(day.isoformat()) + index * HOUR
        for index in range(rng.choice([0, 3, 24]))
    ]
    periods = [
        make_period(feed, start, rng.choice([5, -3.25, 1.2345675, 1e-7]), areas)
        for start in starts
    ]
    body = make_body(
        feed,
        market=rng.or_null(rng.choice(MARKETS)),
        day=day,
        version=rng.choice([2, "3", None]),
    )
    block = {
        "deliveryStart": f"{day}T00:00:00Z",
        "deliveryEnd": rng.choice([f"{day}T01:00:00Z", "soon"]),
    }
    aggregates = {
        area: rng.choice([{"average": 5, "min": 5, "max": 5.01}, {"average": "5"}, 5])
        for area in AREAS[:3]
    }
    blocks = [
        {"blockName": "First hour", **block, "averagePricePerArea": aggregates},
        7,
        block,
    ]
    body |= {
        feed.period_list: periods,
        "blockPriceAggregates": rng.choice([blocks, blocks, {}, None]),
    }
    if periods and rng.random() < 0.35:
        target = rng.choice(
            [body, periods[0], periods[-1], periods[0][feed.area_maps[0].key]]
        )
        key = rng.choice(list(target))
        target[key] = rng.choice([None, "n/a", "7", True, [], {}])
        if rng.random() < 0.3:
            del target[key]
    elif rng.random() < 0.15:
        periods += rng.choice([periods[:1], [3, None, []]])
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        None,
        "",
        " ",
        text[:-1],
        text + "x",
        '{"a":1,"a":2}',
        "[]",
        "null",
        "{}",
        '"text"',
    ]
    return text if rng.random() < 0.88 else rng.choice(malformed_bodies)


def _generate_request_tables(
    rng: _EdgeCaseRandom, endpoints: list[dict], batches: list[dict]
) -> dict[str, list]:
    feeds_by_parser = {feed.parser: feed for feed in FEEDS_BY_NAME.values()}
    request_log, responses = [], []
    for request_id in rng.ids(1_500):
        endpoint = rng.choice([*endpoints, *endpoints[:1] * 15])
        batch = rng.choice(batches)
        requested_at = rng.instant()
        is_processed = rng.random() < 0.75
        latency = timedelta(
            seconds=rng.choice(
                [0, 300, 300.000001, 600, 600.5, -4, rng.uniform(0, 9_000)]
            )
        )
        entry = {
            "request_id": request_id,
            "endpoint_id": rng.or_null(
                endpoint["endpoint_id"] if rng.random() < 0.97 else 10**9
            ),
            "requested_at": rng.or_null(requested_at),
            "processed_at": requested_at + latency if is_processed else None,
            "success": rng.choice(
                [True] * 6 + [False, None]
                if is_processed
                else [None] * 6 + [True, False]
            ),
            "url": rng.or_null(
                rng.choice(
                    [
                        "",
                        "x?update=2025-13-45&deliveryArea=&deliveryArea=a,b\nc",
                        "x?deliveryAreas=UK",
                    ]
                )
                + rng.choice(
                    ["", f"&date={rng.choice(DAYS)}&deliveryArea={rng.area()}"]
                )
            ),
            "note": rng.choice(NOTES),
            "batch_id": rng.or_null(
                batch["batch_id"] + rng.choice([0] * 9 + [1]),
                0.1 if is_processed else 0.9,
            ),
            "delivery_date": rng.or_null(batch["delivery_date"]),
            "record_count": rng.choice([24, 24, 24, 48, 0, 23, -24, None]),
        }
        if rng.random() < 0.98:
            request_log.append(entry)
        if rng.random() < (0.2 if is_processed else 0.9):
            status = rng.choice([200] * 12 + [203, 204, 500, None])
            body = _generate_body(
                rng, feeds_by_parser.get(endpoint["parser_fn"], PRICE)
            )
            responses += [
                (request_id, status, body, None, rng.or_null(requested_at + latency))
            ] * rng.choice([1, 1, 4])
    return {
        "api_request_log": request_log,
        "http_response": rng.sample(responses, len(responses)),
    }


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = _EdgeCaseRandom(seed)
    endpoints = [
        {
            "endpoint_id": endpoint_id,
            **_generate_endpoint(rng, f"E{index}"),
            "parser_fn": PARSERS[index % len(PARSERS)],
            "http_headers": rng.choice(["{}", '{"Accept": "application/json"}', None]),
            "is_active": rng.choice([True, True, True, False, None]),
            "created_at": rng.or_null(rng.instant()),
        }
        for index, endpoint_id in enumerate(rng.ids(35))
    ]
    changes = []
    for change_id in rng.ids(120):
        change = _generate_endpoint(
            rng, rng.choice(["E", "e", "N", "E "]) + str(rng.randint(0, 9))
        )
        change |= {
            "code": rng.or_null(change["code"]),
            "parser_fn": rng.or_null(change["parser_fn"]),
        }
        changes += [{"change_id": change_id, **change}] * rng.choice([1, 1, 3])
    alerts = [
        {
            "alert_id": alert_id,
            "market": rng.or_null(rng.choice([*MARKETS, "only alerted"]), 0.2),
            "alert_date": rng.choice(DAYS[::3]),
            "issues": rng.choices(NOTES, k=rng.choice([0, 0, 1, 2, 12])),
        }
        for alert_id in rng.ids(70)
    ]
    feed_tables = _generate_feed_tables(rng)
    return write_tables(
        data_dir,
        url_builder=[
            (
                "full",
                "https://feeds.example/x?date={date}&market={market}&deliveryArea={areas}&m={market}",
            ),
            ("dated", "https://feeds.example/{date}"),
        ],
        api_endpoint=endpoints,
        endpoint_change=rng.sample(changes, len(changes)),
        api_daily_alerts=rng.sample(alerts, len(alerts)),
        **_generate_request_tables(rng, endpoints, feed_tables["da_batch"]),
        **feed_tables,
    )
