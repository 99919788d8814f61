"""Tests for the date/time and URL column expressions."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support.builders import HOUR, parse_utc
from tests.support.results import rows
from wattledger.functions import clock, urls

TIMESTAMPS = st.datetimes(
    datetime(1950, 1, 1), datetime(2037, 1, 1), timezones=st.just(UTC)
)


def evaluate(spark, *expressions) -> tuple:
    (row,) = rows(
        spark.range(1).select(
            *(expr.alias(str(i)) for i, expr in enumerate(expressions))
        )
    )
    return row


@settings(max_examples=10, deadline=None, database=None)
@given(instants=st.lists(TIMESTAMPS, min_size=20, max_size=50))
def test_time_zone_conversion_matches_python(spark, instants):
    actual_df = spark.createDataFrame(pa.table({"t": instants})).select(
        "t",
        clock.local_date("t", clock.HOME_ZONE),
        clock.local_hour("t", clock.HOME_ZONE),
        clock.format_utc("t"),
    )
    for instant, day, hour, formatted in rows(actual_df):
        local_time = instant.astimezone(ZoneInfo(clock.HOME_ZONE))
        assert (day, hour, formatted) == (
            local_time.date(),
            local_time.hour,
            str(instant),
        )


@pytest.mark.parametrize(
    ("start", "label"),
    [
        ("2025-01-15T23:00", "23:00 - 00:00"),
        ("2025-05-30T22:00", "23:00 - 00:00"),
        ("2025-03-30T00:00", "00:00 - 02:00"),
        ("2025-10-26T00:00", "01:00 - 01:00"),
        ("2025-10-26T01:15", "01:15 - 02:15"),
    ],
)
def test_window_labels_use_london_time_across_dst_transitions(spark, start, label):
    assert evaluate(
        spark, clock.window_label(lit(parse_utc(start)), lit(parse_utc(start) + HOUR))
    ) == (label,)


def test_delivery_days_start_at_central_european_midnight(spark):
    starts = (
        clock.local_time_to_utc(lit(date(2025, 10, day)), zone=clock.MARKET_ZONE)
        for day in (26, 27)
    )
    assert evaluate(spark, *starts) == (
        parse_utc("2025-10-25T22:00"),
        parse_utc("2025-10-26T23:00"),
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2025-6-2",
        "20250602",
        "2025-W23-1",
        "2025-02-30",
        "2025-06-02 ",
        "02/06/2025",
    ],
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        clock.parse_day(text)


def test_url_template_substitutes_values_verbatim(spark):
    template = lit("{market}?d={date}&a={areas}&m={market}")
    day = lit(date(2025, 6, 2))
    null_string = lit(None).cast("string")
    assert evaluate(
        spark,
        urls.fill_url_template(template, day, lit("{areas}$1"), lit("{market}{date}")),
        urls.fill_url_template(lit("fixed"), day, null_string, lit("UK")),
        urls.fill_url_template(lit("fixed"), day, lit("M"), null_string),
    ) == ("{areas}$1?d=2025-06-02&a={market}{date}&m={areas}$1", None, None)
