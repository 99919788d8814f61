"""Tests for the market analytics, using small tables with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from tests.support.builders import DAY, HOUR, parse_utc, header, hour
from tests.support.results import rows
from wattledger.analytics.storage import Battery
from wattledger.queries import market, serving

NEXT_DAY = DAY + timedelta(days=1)
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
MIDNIGHT = parse_utc(DAY.isoformat())


def with_duration(row: tuple, hours: float | None) -> tuple:
    """Return the period row with the given duration, or with a null end time if `hours` is None."""
    return (*row[:2], None if hours is None else row[1] + hours * HOUR, *row[3:])


def test_area_measures_join_on_exact_area_start_and_end(answer):
    result_df = answer(
        serving.latest_area_measures,
        da_batch=[
            header(1),
            header(2, "index"),
            header(3, "index"),
            header(4, "volume"),
        ]
        + [
            header(5, "flow", delivery_area="NL"),
            header(6, "flow", delivery_area="BE"),
        ],
        da_price_hourly=[
            hour(1, 0, "NL", None),
            hour(1, 0, "nl", 2),
            with_duration(hour(1, 1, "NL", 3), None),
        ],
        da_idx_price_hourly=[hour(2, 0, "NL", 99)],
        da_vol_hourly=[
            hour(4, 0, "NL", 4, 5),
            with_duration(hour(4, 1, "NL", 9, 9), None),
        ]
        + [with_duration(hour(4, 0, "nl", 9, 9), 2)],
        da_flow_hourly=[hour(5, 0, "BE", 6, 7, -1), hour(6, 0, "NL", 9, 9, 9)],
    )
    assert rows(
        result_df,
        "area_code",
        "price",
        "price_index",
        "buy_mwh",
        "sell_mwh",
        "flow_import",
        "net_pos",
    ) == [
        ("NL", 3, None, None, None, None, None),
        ("NL", None, None, 4, 5, 6, -1),
        ("nl", 2, None, None, None, None, None),
    ]


def test_price_revisions_compare_each_batch_with_previous_batch(answer):
    result_df = answer(
        market.price_revisions,
        da_batch=[
            header(1),
            header(2),
            header(3, "index"),
            header(4),
            header(5),
            header(6, day=NEXT_DAY),
        ],
        da_price_hourly=[
            *(hour(1, 0, "A", None), hour(1, 0, "B", None), hour(1, 0, "C", 3)),
            *(
                hour(2, 0, "A", None),
                hour(2, 0, "B", 2),
                with_duration(hour(2, 0, "C", 3), 2),
            ),
            *(hour(5, 0, "C", 3), hour(6, 0, "C", 4)),
        ],
    )
    assert rows(
        result_df,
        "batch_id",
        "area_code",
        "previous_batch_id",
        "change_kind",
        "old_price",
        "new_price",
    ) == [
        (2, "B", 1, "changed", None, 2),
        (4, "A", 2, "removed", None, None),
        (4, "B", 2, "removed", 2, None),
        (4, "C", 2, "removed", 3, None),
        (5, "C", 4, "added", None, 3),
    ]


def test_prices_as_of_use_inclusive_noon_cutoff_and_only_successful_loads(answer):
    cutoff = parse_utc("2025-06-01T12:00")
    loads = [(1, -1, True), (2, 0, True), (2, 5, True), (3, -1, False), (4, 1, True)]
    result_df = answer(
        market.prices_as_of,
        api_request_log=[
            {
                "request_id": n,
                "batch_id": b,
                "processed_at": cutoff + timedelta(microseconds=offset),
                "success": success,
            }
            for n, (b, offset, success) in enumerate(loads)
        ],
        da_batch=[*map(header, range(1, 5)), header(5, day=NEXT_DAY)],
        da_price_hourly=[
            *(
                hour(2, 0, "A", 1),
                hour(2, 0, "B", 2),
                hour(2, 0, "C", None),
                hour(2, 0, "D", 4),
            ),
            *(
                hour(3, 0, "A", 9),
                hour(4, 0, "A", 1),
                hour(4, 0, "B", 7),
                hour(4, 0, "E", 5),
                hour(5, 0, "A", 9),
            ),
        ],
    )
    assert rows(
        result_df, "area_code", "batch_id", "known_price", "latest_price", "revised"
    ) == [
        ("A", 2, 1, 1, False),
        ("B", 2, 2, 7, True),
        ("C", 2, None, None, False),
        ("D", 2, 4, None, True),
    ]


def test_euro_prices_forward_fill_last_positive_rate_per_currency(answer):
    days = [DAY + timedelta(days=offset) for offset in range(4)]
    batches = [
        (0, "GBP", None),
        (1, "GBP", 9),
        (1, "GBP", 0.5),
        (1, "NOK", 11),
        (2, "GBP", 0),
        (3, "EUR", 7),
    ]
    result_df = answer(
        market.prices_in_euro,
        da_batch=[
            header(n, day=days[d], currency=c, exchange_rate=rate)
            for n, (d, c, rate) in enumerate(batches)
        ],
        da_price_hourly=[
            hour(n, offset, "UK", price)
            for n in range(6)
            for offset, price in enumerate([10, 34, None])
        ],
    )
    assert rows(
        result_df,
        "delivery_date",
        "currency",
        "rate",
        "rate_date",
        "avg_price",
        "avg_price_eur",
    ) == [
        (days[0], "GBP", None, None, 22, None),
        (days[1], "NOK", 11, days[1], 22, 2),
        (days[2], "GBP", Decimal("0.5"), days[1], 22, 44),
        (days[3], "EUR", 1, days[3], 22, 22),
    ]


def test_rollup_averages_individual_prices_not_group_means(answer):
    result_df = answer(
        market.price_rollup,
        da_batch=[header(1), header(2, day=JULY)],
        da_price_hourly=[
            hour(1, 0, "A", -3),
            hour(1, 1, "A", 0),
            hour(1, 0, "B", 12),
            hour(2, 0, "A", 9),
        ]
        + [hour(2, 0, "B", None)],
    )
    assert rows(result_df.drop("market")) == [
        ("area", "A", None, 3, 1, 2, -3, 9),
        ("area", "B", None, 1, 0, 12, 12, 12),
        ("area_month", "A", JUNE, 2, 1, -1.5, -3, 0),
        ("area_month", "A", JULY, 1, 0, 9, 9, 9),
        ("area_month", "B", JUNE, 1, 0, 12, 12, 12),
        ("market", None, None, 4, 1, 4.5, -3, 12),
        ("month", None, JUNE, 3, 1, 3, -3, 12),
        ("month", None, JULY, 1, 0, 9, 9, 9),
    ]


def test_anomalies_require_fourteen_prices_and_nonzero_mad(answer):
    # The median is 11 and the median absolute deviation (MAD) is 1, so the modified z-score is 3.37 for 16 and -4.05 for 5.
    varied_prices = [10] * 6 + [12] * 6 + [16, 5]
    series = {"A": varied_prices, "few": varied_prices[1:], "flat": [10] * 13 + [500]}
    result_df = answer(
        market.price_anomalies,
        da_batch=[header(n, day=DAY + timedelta(days=n)) for n in range(14)],
        da_price_hourly=[
            hour(n, 24 * n, area, price)
            for area in series
            for n, price in enumerate(series[area])
        ],
    )
    assert rows(result_df, "area_code", "price", "median_price", "score") == [
        ("A", 5, 11, pytest.approx(-6 * 0.6745))
    ]


def test_negative_price_episodes_span_days_and_end_at_any_gap(answer):
    result_df = answer(
        market.negative_price_episodes,
        da_batch=[header(1), header(2, day=NEXT_DAY)],
        da_price_hourly=[
            *(
                with_duration(hour(1, 20, "A", -1), 4),
                hour(1, 21, "A", -7),
                hour(2, 24, "A", -2),
            ),
            *(
                hour(2, 25, "A", 0),
                hour(2, 26, "A", -3),
                with_duration(hour(2, 27, "A", -9), 0),
            ),
        ],
    )
    assert rows(result_df, "episode_start", "episode_end", "periods", "min_price") == [
        (MIDNIGHT + 20 * HOUR, MIDNIGHT + 25 * HOUR, 3, -7),
        (MIDNIGHT + 26 * HOUR, MIDNIGHT + 27 * HOUR, 1, -3),
    ]


def test_quantiles_return_observed_prices_at_full_precision(answer):
    sorted_prices = [
        Decimal("123456789012.345600") + Decimal(step).scaleb(-6)
        for step in range(1, 101)
    ]
    price_rows = [
        hour(1, offset, "A", price) for offset, price in enumerate(sorted_prices)
    ]
    price_rows.append(hour(1, 0, "B", "999999999999.999999"))
    assert rows(
        answer(market.price_quantiles, da_batch=[header(1)], da_price_hourly=price_rows)
    ) == [
        ("A", None, 100, *(sorted_prices[rank - 1] for rank in (1, 10, 50, 90, 99))),
        ("B", None, 1, *[Decimal("999999999999.999999")] * 5),
    ]


def test_volume_weighted_price_scales_volumes_by_period_duration(answer):
    result_df = answer(
        market.volume_weighted_price,
        da_batch=[header(1), header(2, "volume")],
        da_price_hourly=[
            hour(1, 0, "A", 10),
            with_duration(hour(1, 1, "A", -20), 0.25),
            hour(1, 2, "A", 99),
        ]
        + [hour(1, 0, "B", 5)],
        da_vol_hourly=[
            hour(2, 0, "A", 6),
            with_duration(hour(2, 1, "A", 8), 0.25),
            with_duration(hour(2, 2, "A", 9), 0.5),
        ]
        + [hour(2, 0, "B", 0)],
    )
    assert rows(result_df) == [
        ("M", "A", JUNE, 2, 8, 20, 2.5),
        ("M", "B", JUNE, 1, 0, 0, None),
    ]


def test_link_utilisation_uses_dominant_direction_and_prefers_imports_on_tie(answer):
    flows = [(10, 10), (1, 5), (3, 0), (0, 0), (None, 1), (9, 9)]
    capacities = [
        ("UK", 10, 99),
        ("UK", 1, 20),
        ("UK", 0, 9),
        ("UK", 0, 0),
        ("UK", 9, 9),
        ("NL", 9, 9),
    ]
    result_df = answer(
        market.link_utilisation,
        da_batch=[
            header(n, feed, delivery_area="NO2")
            for n, feed in enumerate(["flow", "capacity"], 1)
        ]
        + [header(3, "capacity", delivery_area="UK")],
        da_flow_hourly=[
            hour(1, offset, "UK", *flow) for offset, flow in enumerate(flows)
        ],
        da_capacity_hourly=[
            hour(2, n, "UK", import_cap, area, export_cap)
            for n, (area, import_cap, export_cap) in enumerate(capacities)
        ],
    )
    assert rows(result_df) == [("M", DAY, "NO2", "UK", 4, 1, 1, 2, 0.6)]


def test_congestion_rent_is_negative_for_flow_towards_lower_priced_area(answer):
    prices = [
        hour(1, offset, area, price)
        for offset in range(3)
        for area, price in (("A", 30), ("B", 20))
    ]
    result_df = answer(
        market.congestion_rent,
        da_batch=[
            header(1),
            header(2, "flow", delivery_area="A"),
            header(3, "flow", delivery_area="B"),
        ],
        da_price_hourly=[*prices, hour(1, 3, "A", 30), hour(1, 3, "B", None)],
        da_flow_hourly=[
            hour(2, 0, "B", 8, 1),
            hour(2, 1, "B", 0, 2),
            hour(2, 2, "B", 4, 4),
            hour(2, 3, "B", 9, 0),
        ]
        + [hour(3, 0, "A", 1, 8)],
    )
    assert rows(result_df) == [
        ("M", "A", "B", JUNE, 3, 5, 50, 1),
        ("M", "B", "A", JUNE, 1, -7, 70, 0),
    ]


def test_energy_balance_uses_own_flow_report_and_falls_back_to_neighbours(answer):
    result_df = answer(
        market.area_energy_balance,
        da_batch=[
            header(1, "volume"),
            *(header(n, "flow", delivery_area=area) for n, area in enumerate("ABC", 2)),
        ],
        da_vol_hourly=[
            hour(1, 0, "A", 20, 5),
            hour(1, 0, "B", 0, 7),
            with_duration(hour(1, 1, "B", "0.000001", 0), 0.5),
        ]
        + [hour(1, 0, "C", None, 1), hour(1, 2, "A", 9, 0)],
        da_flow_hourly=[
            hour(2, 0, "B", 10, 0),
            hour(3, 0, "A", 0, 7),
            hour(4, 0, "A", 1, 4),
        ]
        + [with_duration(hour(2, 1, "B", 3, 3), 0.5), hour(2, 2, "A", 9, 0)],
    )
    expected_imbalance = Decimal("0.000001")
    assert rows(result_df) == [
        ("M", DAY, "A", 1, 15, 13, 2),
        ("M", DAY, "B", 2, -7, -7, expected_imbalance),
    ]


def test_storage_arbitrage_profits_from_spread_and_efficiency_losses_at_negative_prices(
    answer,
):
    prices = [
        hour(1, 0, "spread", 10),
        hour(1, 5, "spread", 50),
        with_duration(hour(1, 6, "spread", 999), None),
    ]
    prices += [
        hour(1, 0, "falling", 50),
        hour(1, 1, "falling", 10),
        with_duration(hour(1, 0, "negative", -19), 0.5),
    ]
    result_df = answer(
        market.storage_arbitrage,
        da_batch=[header(1, currency="GBP")],
        da_price_hourly=prices,
    )
    assert rows(result_df, "area_code", "currency", "periods", "profit") == [
        ("falling", "GBP", 2, 0),
        ("negative", "GBP", 1, pytest.approx(0.5)),
        ("spread", "GBP", 2, pytest.approx(35)),
    ]


def test_battery_optimum_matches_exhaustive_search():
    """A discrete search is exact here: every vertex of the linear program has integer charges and trades in thirds."""
    rng = Random(1)
    battery = Battery(power_mw=2, capacity_mwh=3, efficiency=0.5)
    for _ in range(150):
        periods = [(rng.randint(-20, 40), rng.randint(1, 3)) for _ in range(6)]
        best_profits = {0: 0}
        for price, hours in periods:
            previous_profits, best_profits = best_profits, {}
            for (charge, profit), bought, sold in product(
                previous_profits.items(), range(0, 19, 2), range(19)
            ):
                if (
                    bought + sold <= 6 * hours
                    and 0 <= (next_charge := charge + bought // 2 - sold) <= 9
                ):
                    best_profits[next_charge] = max(
                        best_profits.get(next_charge, -1e9),
                        profit + price * (sold - bought),
                    )
        assert battery.best_profit(periods) == pytest.approx(best_profits[0] / 3)
