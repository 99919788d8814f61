"""Example-based tests for the market analytics, covering edge cases that random data rarely hits."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest

from tests.support.builders import DAY, HOUR, parse_utc, header, hour
from tests.support.results import rows, values
from wattledger.queries import audits, market


@pytest.fixture
def answer(spark, folder_of):
    return lambda query, **tables: query(spark, folder_of(**tables).path)


@pytest.mark.parametrize(
    ("day", "opens", "hours"),
    [("2025-03-30", "2025-03-29T23", 23), ("2025-10-26", "2025-10-25T22", 25)],
)
def test_handles_dst_transition_days(answer, day, opens, hours):
    tables = {
        "da_batch": [header(1, day=date.fromisoformat(day))],
        "da_price_hourly": [
            (1, parse_utc(opens) + n * HOUR, parse_utc(opens) + (n + 1) * HOUR, "UK", n)
            for n in range(hours)
        ],
    }
    assert rows(
        answer(audits.day_completeness, **tables), "day_minutes", "is_complete"
    ) == [(hours * 60, True)]
    assert (
        values(answer(market.hourly_price_series, **tables), "age_hours") == [0] * hours
    )
    periods_by_block = dict(
        rows(answer(market.price_blocks, **tables), "block_name", "periods")
    )
    assert (
        periods_by_block["Base"],
        periods_by_block["Overnight"],
        periods_by_block["Peak"],
    ) == (hours, hours - 16, 12)


def test_forward_fills_prices_for_at_most_six_hours(answer):
    series_df = answer(
        market.hourly_price_series,
        da_batch=[header(1)],
        da_price_hourly=[hour(1, 0, "UK", 5)],
    )
    assert [age for _, age in rows(series_df, "hour_start", "age_hours")] == [
        None
    ] * 2 + list(range(7)) + [None] * 15


def test_constant_series_have_no_correlation_slope_or_volatility(answer):
    days_by_batch = {1: DAY, 2: DAY + timedelta(days=1), 3: DAY + timedelta(days=40)}
    price_fns = {
        "flat": lambda n: 0.1,
        "up": lambda n: 10**9 + n / 100,
        "down": lambda n: -n,
    }
    tables = {
        "da_batch": [
            header(batch_id, day=day) for batch_id, day in days_by_batch.items()
        ]
        + [header(4, "volume")],
        "da_price_hourly": [
            hour(batch_id, n, area, price_fn(n))
            for batch_id in days_by_batch
            for n in range(25)
            for area, price_fn in price_fns.items()
        ],
        "da_vol_hourly": [
            hour(4, n, area, 0.7) for n in range(25) for area in ("flat", "down")
        ],
    }
    assert rows(
        answer(market.area_price_correlation, **tables),
        "area_a",
        "area_b",
        "correlation",
    ) == [
        ("down", "flat", None),
        ("down", "up", pytest.approx(-1, abs=1e-9)),
        ("flat", "up", None),
    ]
    regressions = rows(
        answer(market.price_volume_sensitivity, **tables),
        "area_code",
        "slope",
        "intercept",
        "r_squared",
    )
    assert regressions == [("down", 0.0, 0.7, None), ("flat", None, None, None)]
    assert (
        values(
            answer(market.price_rolling_stats, **tables).where("area_code = 'flat'"),
            "week_stddev",
        )
        == [0.0] * 3
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_index_basis_rounds_auction_price_half_away_from_zero(answer, sign):
    half_hours = pairwise(parse_utc(DAY.isoformat()) + n * HOUR / 2 for n in range(4))
    basis_df = answer(
        market.index_price_basis,
        da_batch=[header(1), header(2, "index")],
        da_price_hourly=[
            (1, *period, "UK", f"{sign * n}e-6") for n, period in enumerate(half_hours)
        ],
        da_idx_price_hourly=[hour(2, 0, "UK", 0)],
    )
    assert rows(basis_df, "periods", "auction_price") == [
        (2, sign * Decimal("0.000001"))
    ]


def test_coupled_zones_span_long_chains_and_split_on_price_differences(answer):
    chain = Random(3).sample([f"A{index:03d}" for index in range(200)], 200)
    edges = list(enumerate(pairwise(chain), 2))
    zones_df = answer(
        market.price_coupled_zones,
        da_batch=[header(1)]
        + [header(batch_id, "flow", delivery_area=src) for batch_id, (src, _) in edges],
        da_flow_hourly=[hour(batch_id, 0, dst) for batch_id, (_, dst) in edges],
        da_price_hourly=[
            hour(1, 0, area, 9 if area == chain[150] else 5)
            for area in [*chain, "unlinked"]
        ],
    )
    components = chain[:150], chain[150:151], chain[151:]
    expected = sorted(
        (area, min(component), len(component))
        for component in components
        for area in component
    )
    assert rows(zones_df, "area_code", "zone_code", "zone_size") == expected


def test_widest_path_can_differ_from_shortest_path(answer):
    long_path = ["UK", *(f"A{index}" for index in range(12)), "far"]
    edges = [(*pair, 900) for pair in pairwise(long_path)] + [
        ("UK", "far", 10),
        ("far", "UK", 999),
        ("apart", "far", 999),
    ]
    paths_df = answer(
        market.widest_transfer_paths,
        da_batch=[
            header(batch_id, "capacity", delivery_area=src)
            for batch_id, (src, *_) in enumerate(edges)
        ],
        da_capacity_hourly=[
            hour(batch_id, 0, dst, 0, dst, capacity)
            for batch_id, (_, dst, capacity) in enumerate(edges)
        ],
    )
    paths_by_area = {area: metrics for area, *metrics in rows(paths_df)}
    assert set(paths_by_area) == set(long_path[1:])
    assert (paths_by_area["far"], paths_by_area["A11"]) == ([900, 1], [900, 12])
