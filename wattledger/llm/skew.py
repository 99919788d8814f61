"""Salted join for attaching group aggregates to rows when the grouping key may be skewed."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_summary(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    filter_groups: Callable[[DataFrame], DataFrame] = lambda summary_df: summary_df,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only groups whose summary row passes ``filter_groups``.

    Aggregates are combined map-side. The join back is salted by ``doc_id``, and each summary row is replicated only
    to the salts its group uses, so small groups add no overhead and hot keys are spread across all partitions.
    """
    salted_df = df.withColumn(
        "salt", pmod(F.hash("doc_id"), lit(get_shuffle_partitions(df)))
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    summary_df = filter_groups(
        salted_df.groupBy(key).agg(*agg_exprs, collect_set("salt").alias("salt"))
    )
    return salted_df.join(
        summary_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")
