"""Start streaming queries with checkpoints stored alongside their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.warehouse import Warehouse

_CHECKPOINT_DIR = "_streams"


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``process_batch``, which must be idempotent.

    With a trigger interval such as ``"1 minute"``, the query keeps running. Without one, it processes all available
    data and stops. In both cases it resumes from the warehouse's checkpoint for ``name``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (warehouse.root / _CHECKPOINT_DIR / name).path)
        .trigger(**trigger)
        .start()
    )
