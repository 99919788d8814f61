"""Tests for the serving views: latest-batch selection, column layout, date filtering and CSV export."""

import csv
import io
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.builders import DAY, header, hour
from tests.support.results import assert_results_equal, rows, values
from wattledger.feeds import CAPACITY, FLOW, PRICE
from wattledger.operators.views import DEFAULT_LAYOUT, VIEW_NAMES, LatestViews, Layout
from wattledger.plans.exporting import export_views
from wattledger.sources.csv_files import read_export
from wattledger.sources.tables import TableFolder

NEXT_DAY = DAY + timedelta(days=1)


def test_latest_batch_replaces_entire_day_regardless_of_version(folder_of):
    tables = folder_of(
        da_batch=[
            header(1, version=5),
            header(2, version=1),
            header(3, day=NEXT_DAY),
            header(4, day=NEXT_DAY),
        ],
        da_price_hourly=[
            *(
                hour(1, offset, area, 10)
                for offset in range(3)
                for area in ("UK", "NO2")
            ),
            hour(2, 0, "UK", -20),
            hour(2, 1, "uk", 30),
            hour(3, 24, "UK", 40),
        ],
    )
    actual = rows(LatestViews(tables).of(PRICE), "time_window_gmt", "uk_gbp", "no2_gbp")
    assert actual == [
        ("01:00 - 02:00", Decimal(-20), None),
        ("02:00 - 03:00", None, None),
    ]


def test_latest_batch_is_per_area_for_flow_but_across_areas_for_capacity(folder_of):
    batches = enumerate(
        [(feed, area) for feed in ("flow", "capacity") for area in ("NO2", "UK", "UK")],
        1,
    )
    tables = folder_of(
        da_batch=[
            header(batch_id, feed, delivery_area=area)
            for batch_id, (feed, area) in batches
        ],
        da_flow_hourly=[
            hour(batch_id, 0, "X", batch_id, 10 * batch_id) for batch_id in (1, 2, 3)
        ],
        da_capacity_hourly=[
            hour(batch_id, 0, "X", batch_id, "X", 10 * batch_id)
            for batch_id in (4, 5, 6)
        ],
    )
    views = LatestViews(tables)
    assert rows(
        views.of(FLOW),
        "no2_total_import_mwh",
        "uk_total_import_mwh",
        "uk_total_export_mwh",
    ) == [(1, 3, 30)]
    assert rows(views.of(CAPACITY), "no2_to_uk_mwh", "uk_to_no2_mwh") == [(6, 60)]
    assert values(
        LatestViews(tables, Layout(capacity_area="NO2")).of(CAPACITY), "no2_to_uk_mwh"
    ) == [4]


def test_combined_view_left_joins_price_periods_and_null_end_never_matches(folder_of):
    def with_null_end(row: tuple) -> tuple:
        return (*row[:2], None, *row[3:])

    tables = folder_of(
        da_batch=[header(1), header(2, "volume")],
        da_price_hourly=[
            hour(1, 0, "UK", 1),
            hour(1, 1, "UK", 2),
            with_null_end(hour(1, 2, "UK", 3)),
        ],
        da_vol_hourly=[
            hour(2, 0, "UK", 7),
            with_null_end(hour(2, 2, "UK", 8)),
            hour(2, 3, "UK", 9),
        ],
    )
    assert rows(LatestViews(tables).combined(), "uk_gbp", "uk_buy_mwh") == [
        (1, 7),
        (2, None),
        (3, None),
    ]


def test_layout_supports_custom_areas_and_time_zone(folder_of):
    tables = folder_of(
        da_batch=[header(1)],
        da_price_hourly=[hour(1, 0, "DE-LU", 1), hour(1, 0, "NL", 3)],
    )
    layout = Layout(areas=("DE-LU", "FR", "NL"), zone="Europe/Berlin")
    views = LatestViews(tables, layout)
    assert rows(
        views.of(PRICE), "time_window_gmt", "de_lu_gbp", "fr_gbp", "nl_gbp"
    ) == [("02:00 - 03:00", 1, None, 3)]
    assert all(
        views.named(name).dtypes == list(layout.table(name).columns.items())
        for name in VIEW_NAMES
    )
    with pytest.raises(ValueError):
        Layout(areas=("UK", "uk"))


def test_delivery_date_defaults_to_day_after_run_date(folder_of):
    tables = folder_of(
        da_batch=[header(1), header(2, day=NEXT_DAY)],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(2, 24, "UK", 2)],
    )
    assert values(LatestViews(tables).on_date(run_date=DAY).combined(), "uk_gbp") == [2]
    with pytest.raises(ValueError):
        LatestViews(tables).on_date("2 June 2025")


def test_all_views_are_queryable_with_sql(spark, awkward_dir):
    views = LatestViews(TableFolder(spark, awkward_dir))
    for name in VIEW_NAMES:
        result_df = views.sql(
            f"SELECT * FROM {name} WHERE market = :market", market="M"
        )
        assert_results_equal(result_df, views.named(name).where("market = 'M'"))


def test_csv_export_round_trips_exactly(spark, folder_of, tmp_path):
    markets = [
        "",
        " ",
        " padded ",
        "#1",
        "a,b",
        'say "x"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "\\N",
        "null",
        "Sør😀",
    ]
    tables = folder_of(
        da_batch=[
            header(batch_id, market=market) for batch_id, market in enumerate(markets)
        ],
        da_price_hourly=[
            (
                batch_id,
                hour(0, 0)[1] + timedelta(microseconds=batch_id),
                None,
                "UK",
                "-123456789012.000001",
            )
            for batch_id in range(len(markets))
        ],
    )
    report = export_views(tables, ["latest_da_prices"], str(tmp_path), sort=True)
    exported_df = read_export(
        spark, str(tmp_path), DEFAULT_LAYOUT.table("latest_da_prices")
    )
    assert_results_equal(exported_df, LatestViews(tables).of(PRICE))

    # A non-Spark CSV reader must get the same values, with a header row and in delivery order.
    files = sorted(Path(report.folders["latest_da_prices"]).glob("*.csv"))
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode(), newline=""))
    ]
    assert [row["market"] for row in csv_rows] == markets
    assert list(csv_rows[0]) == exported_df.columns


def test_export_continues_after_failed_view_and_overwrites_previous_output(
    spark, folder_of, tmp_path
):
    for price in (1, 2):
        tables = folder_of(
            da_batch=[header(1)], da_price_hourly=[hour(1, price, "UK", price)]
        )
        report = export_views(
            tables, ["no_such_view", "latest_da_prices"], str(tmp_path)
        )
    assert list(report.failures) == ["no_such_view"]
    assert values(
        read_export(spark, str(tmp_path), DEFAULT_LAYOUT.table("latest_da_prices")),
        "uk_gbp",
    ) == [2]
    with pytest.raises(ExceptionGroup):
        report.raise_failures()
