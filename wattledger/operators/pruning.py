"""Partition pruning and predicate pushdown for reading a few days, hours or batches without a full table scan.

A join cannot skip files, but literal predicates are pushed down to the Parquet reader, which skips non-matching date
partitions and row groups. The join keys are therefore inspected first and applied as a filter alongside the join.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    getbit,
    lit,
    shiftright,
    unix_date,
)

from wattledger.functions.logic import any_of
from wattledger.sources.scratch import materialize

_BUCKETS = 4_096
_MAX_RANGES = 16
# A key takes about 100 bytes, so this caps a broadcast at roughly 20 MB.
_MAX_BROADCAST_KEYS = 200_000
# A bitmask covers up to 64 consecutive ids in about 40 bytes, so this caps a broadcast at the same size.
_MAX_BROADCAST_MASKS = 500_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` unless its row ``count`` exceeds the broadcast limit."""
    return broadcast(keys) if count <= _MAX_BROADCAST_KEYS else keys


def build_date_filter(df: DataFrame, day: str) -> Column:
    """Build a predicate matching the distinct values of the date column ``day`` in ``df``, including null.

    Each distinct date is collected as an epoch day. Unlike dates, integers survive a round trip to Python unshifted.
    """
    epoch_days = [
        epoch_day for (epoch_day,) in df.select(unix_date(day)).distinct().collect()
    ]
    in_list = ", ".join(
        f"date_from_unix_date({epoch_day})"
        for epoch_day in sorted(set(epoch_days) - {None})
    )
    conditions = [expr(f"{day} IN ({in_list})")] if in_list else []
    return any_of(
        [*conditions, col(day).isNull()] if None in epoch_days else conditions
    )


def _mask_and_bit() -> tuple[Column, Column]:
    """Return the bitmask index for a row's ``batch_id`` and the id's bit position within that mask."""
    return shiftright("batch_id", 6), col("batch_id").bitwiseAND(63).cast("int")


@dataclass(frozen=True)
class BatchSelection:
    """A set of batches ready to be joined, with a ``batch_id`` predicate that matches a superset of them."""

    batches: DataFrame
    in_range: Column
    most_masks: int

    def where(self, condition: Column) -> "BatchSelection":
        """Return a selection with the batches filtered by ``condition``."""
        return replace(self, batches=self.batches.where(condition))

    def thin_out(self, periods: DataFrame) -> DataFrame:
        """Prune period rows of unselected batches as far as possible without a shuffle."""
        periods = periods.where(self.in_range)
        if self.most_masks > _MAX_BROADCAST_MASKS:
            return periods
        index, bit = _mask_and_bit()
        bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
        masks_df = self.batches.groupBy(index.alias("_number")).agg(
            bitmask.alias("_mask")
        )
        return periods.join(
            broadcast(masks_df),
            (index == col("_number")) & (getbit("_mask", bit) == 1),
            "semi",
        )


def covering_ranges(
    intervals: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge disjoint intervals into at most ``max_ranges`` ranges, preserving the widest gaps between them."""
    intervals = sorted(intervals)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(intervals)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        intervals[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        intervals[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def build_id_range_filter(df: DataFrame, name: str) -> tuple[Column, int]:
    """Return a range predicate covering every value of the id column ``name`` in ``df``, and its non-null count.

    Scans ``df`` twice and collects at most one row per id bucket.
    """
    min_max = F.min(name), F.max(name)
    count, min_id, max_id = df.agg(F.count(name), *min_max).first()
    if not count:
        return lit(False), count
    bucket = floor(col(name) / ((max_id - min_id) // _BUCKETS + 1))
    intervals = [
        (start, end)
        for _, start, end in df.groupBy(bucket).agg(*min_max).dropna().collect()
    ]
    return (
        any_of(
            col(name).between(*bounds)
            for bounds in covering_ranges(intervals, _MAX_RANGES)
        ),
        count,
    )


def select_batches(batches: DataFrame) -> BatchSelection:
    """Materialize the batches and compute their id ranges.

    Legacy period rows have a batch id but no delivery date. Ids increase with load order, however, so a day's batches
    form one cluster of ids for each run that loaded it.
    """
    batches = materialize(batches)
    in_range, count = build_id_range_filter(batches, "batch_id")
    max_masks = (
        count
        if count <= _MAX_BROADCAST_MASKS
        else batches.select(_mask_and_bit()[0]).distinct().count()
    )
    return BatchSelection(broadcast_if_small(batches, count), in_range, max_masks)
