"""Tests that the blockwise operations match a sequential per-key reference implementation."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col

from tests.support.results import rows
from wattledger.operators.ordered import (
    exact_medians,
    id_block,
    with_previous_id,
    with_sequential_id,
    with_exclusive_prefix_sum,
)

RNG = Random(5)
EVENTS = [
    (
        event_id,
        RNG.choice(["hot"] * 5 + [None, "a", str(event_id)]),
        RNG.choice([None, 7, RNG.randint(-900, 900)]),
    )
    for event_id in sorted(RNG.sample(range(-(10**6), 10**6), 600))
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(
        RNG.sample(EVENTS, len(EVENTS)), "id bigint, key string, value bigint"
    )


def test_exclusive_prefix_sum(events):
    totals, expected = defaultdict(int), []
    for event_id, key, value in EVENTS:
        expected.append((event_id, totals[key]))
        totals[key] += value or 0
    actual_df = with_exclusive_prefix_sum(
        events, "total", col("value"), keys=["key"], order=["id"], block=id_block("id")
    )
    assert rows(actual_df, "id", "total") == expected


def test_previous_id(events):
    last_id_by_key, expected = {}, []
    for event_id, key, _ in EVENTS:
        expected.append((event_id, last_id_by_key.get(key)))
        last_id_by_key[key] = event_id
    assert (
        rows(with_previous_id(events, "previous", "id", keys=["key"]), "id", "previous")
        == expected
    )


@pytest.mark.parametrize("block_bits", [0, 4, 20])
def test_exact_medians(events, block_bits):
    groups = defaultdict(list)
    for _, key, value in EVENTS:
        if value is not None:
            groups[key].append(value)
    expected = {key: median(group_values) for key, group_values in groups.items()}
    assert dict(rows(exact_medians(events, ["key"], "value", block_bits))) == expected


def test_sequential_ids_are_contiguous_across_partitions(spark, events, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_sequential_id(events, "number", order=["id"], first=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df, "number", "id") == list(
        enumerate((event[0] for event in EVENTS), 2**40)
    )
