"""Size shuffle partitions by row count.

Adaptive query execution coalesces shuffle partitions by compressed size. Period rows compress tenfold or more, so a
seemingly small partition can need over a gigabyte to sort or group. An explicit partition count prevents coalescing.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(row_count / ROWS_PER_TASK)


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, so that partition size does not grow with the table."""
    spark = df.sparkSession
    num_partitions = estimate_task_count(row_count)
    # Spark already keeps one partition per core when coalescing.
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Having fewer partitions than the other side of a downstream join would trigger another shuffle.
    return df.repartition(
        max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )
