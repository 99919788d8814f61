"""Tests that approximate reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql.functions import array, col, explode, lit

from tests.support.builders import parse_utc
from tests.support.results import rows, run_statement
from wattledger.operators import log_audits
from wattledger.queries import market, monitoring

RANK_ERROR = 0.002


def assert_quantiles(
    quantiles: list, probabilities: list[float], sorted_values: list
) -> None:
    assert quantiles == sorted(quantiles)
    for value, probability in zip(quantiles, probabilities, strict=True):
        assert value in sorted_values
        assert (
            bisect_left(sorted_values, value) / len(sorted_values)
            <= probability + RANK_ERROR
        )
        assert (
            bisect_right(sorted_values, value) / len(sorted_values)
            >= probability - RANK_ERROR
        )


def test_price_quantiles(spark, data_dir):
    exact_rows = rows(run_statement(data_dir, "sorted_prices"))
    pairs = zip(rows(market.price_quantiles(spark, data_dir)), exact_rows, strict=True)
    for (area, currency, periods, *quantiles), (*key, prices) in pairs:
        assert [area, currency, periods] == [*key, len(prices)]
        assert_quantiles(quantiles, [0.01, 0.1, 0.5, 0.9, 0.99], prices)


def test_latency_quantiles(spark, data_dir):
    exact_rows = rows(run_statement(data_dir, "sorted_latencies"))
    pairs = zip(
        rows(monitoring.latency_quantiles(spark, data_dir)), exact_rows, strict=True
    )
    for (parser, status, responses, over_buffer, *quantiles), (
        *key,
        latencies,
    ) in pairs:
        assert [parser, status, responses, over_buffer] == [
            *key,
            len(latencies),
            sum(latency > 3e8 for latency in latencies),
        ]
        assert_quantiles(quantiles, [0.5, 0.95, 0.99], latencies)


def test_distinct_urls(spark, data_dir):
    exact_rows = rows(run_statement(data_dir, "exact_url_counts"))
    pairs = zip(
        rows(monitoring.distinct_urls(spark, data_dir)), exact_rows, strict=True
    )
    for (*actual, estimate), (*expected, exact_count) in pairs:
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_url_total_deduplicates_across_months(spark):
    timestamps = array(
        lit(parse_utc("2025-05-31T23:59")),
        lit(parse_utc("2025-05-31T23:59") + timedelta(minutes=1)),
    )
    requests_df = spark.range(200_000).select(
        lit("p").alias("parser_fn"),
        col("id").cast("string").alias("url"),
        explode(timestamps).alias("requested_at"),
    )
    actual = rows(log_audits.distinct_urls(requests_df), "requests", "distinct_urls")
    assert [count for count, _ in actual] == [200_000, 200_000, 400_000]
    assert all(abs(estimate - 200_000) < 10_000 for _, estimate in actual)
