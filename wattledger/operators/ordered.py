"""Order-dependent operations that stay parallel on skewed keys.

A window partitioned by key sorts all of that key's rows in one task. These operations split each key's rows into
blocks instead: each block is windowed separately, and a second window over the per-block aggregates carries the
running result across blocks.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from wattledger.functions.logic import any_of, all_not_null
from wattledger.operators.frames import join_null_safe
from wattledger.sources.scratch import materialize


def id_block(id_column: str) -> Column:
    """Return the block number for a unique id column. Each block holds at most 65,536 rows."""
    return shiftright(id_column, 16)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Aggregate the preceding rows of the same block into ``_within``, and preceding blocks into ``_before``."""
    row_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    block_window = Window.partitionBy(*keys).orderBy("_block")
    frame = Window.unboundedPreceding, -1
    df = df.withColumn("_block", block)
    preceding_blocks_df = (
        df.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias("_before"))
        .withColumn(
            "_before", agg_fn(col("_before")).over(block_window.rowsBetween(*frame))
        )
    )
    within_block_df = df.withColumn(
        "_within", agg_fn(value).over(row_window.rowsBetween(*frame))
    )
    return join_null_safe(within_block_df, preceding_blocks_df, [*keys, "_block"]).drop(
        "_block"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same keys, or 0 for the first row.

    ``block`` must be non-decreasing when rows are sorted by ``order``.
    """
    partials_df = _aggregate_preceding_rows(df, keys, order, block, F.sum, value)
    total = coalesce("_before", lit(0)) + coalesce("_within", lit(0))
    return partials_df.withColumn(name, total).drop("_before", "_within")


def with_previous_id(
    df: DataFrame, name: str, id_column: str, *, keys: Sequence[str]
) -> DataFrame:
    """Add the previous id among the rows with the same keys, or null for the lowest. Ids must be unique."""
    partials_df = _aggregate_preceding_rows(
        df, keys, [id_column], id_block(id_column), F.max, col(id_column)
    )
    return partials_df.withColumn(name, coalesce("_within", "_before")).drop(
        "_before", "_within"
    )


def _contains_quantile(share: float) -> Column:
    return (col("_size") * share).between(col("_below"), col("_below") + col("count"))


def _rank_quantile_candidates(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    probabilities: Iterable[float],
) -> DataFrame:
    """Return each key's candidate quantile values with their ``count``, rows ``_below`` and the key's ``_size``.

    Per-block counts identify the blocks that contain a quantile. Only those are sorted, after grouping equal values,
    so no task sorts more than one block per key.
    """
    df = df.where(all_not_null(value)).withColumn("_block", block)
    block_window = Window.partitionBy(*keys).orderBy("_block")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_blocks_df = (
        df.groupBy(*keys, "_block")
        .count()
        .withColumn("_below", F.sum("count").over(block_window) - col("count"))
        .withColumn("_size", F.sum("count").over(unbounded_window))
        .where(any_of(map(_contains_quantile, probabilities)))
        .drop("count")
    )
    value_window = Window.partitionBy(*keys, "_block").orderBy(value)
    counts_df = join_null_safe(
        df.groupBy(*keys, "_block", value).count(),
        candidate_blocks_df,
        [*keys, "_block"],
    )
    return counts_df.withColumn(
        "_below", col("_below") + F.sum("count").over(value_window) - col("count")
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, block_bits: int = 20
) -> DataFrame:
    """Compute the ``median`` of an integer column per key, averaging the two middle values for an even count."""
    ranked_df = _rank_quantile_candidates(
        df, keys, value, shiftright(value, block_bits), [0.5]
    )
    return (
        ranked_df.where(_contains_quantile(0.5))
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each key's non-null ``count`` and one named quantile per entry in ``probabilities``.

    A quantile is the smallest value with at least that fraction of the values at or below it.
    ``block`` must be non-decreasing in ``value``.
    """
    quantiles = (
        F.min(when(_contains_quantile(p), col(value))).alias(name)
        for name, p in probabilities.items()
    )
    ranked_df = _rank_quantile_candidates(
        df, keys, value, block, probabilities.values()
    )
    return ranked_df.groupBy(*keys).agg(F.max("_size").alias("count"), *quantiles)


def with_sequential_id(
    df: DataFrame, name: str, *, order: Sequence[str], first: int = 1
) -> DataFrame:
    """Assign consecutive ids starting at ``first``, sorted by ``order``, which must be unique.

    The rows are range-sorted and checkpointed, so the ids are stable across task retries. Only one summary
    row per partition is collected to the driver.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = first - min_position
        first += row_count
    return sorted_df.withColumn(name, col("_place") + get(lit(offsets), "_slice")).drop(
        *position_columns
    )
