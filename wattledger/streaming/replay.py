"""Replay stored tables through a streaming job, to backfill its output tables or to test it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.files import ManagedFolder
from wattledger.sources.landing import read_landing_stream
from wattledger.sources.scratch import create_scratch_folder
from wattledger.sources.tables import Table, TableReader
from wattledger.sources.warehouse import Warehouse


def replay(
    start_job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    source: TableReader,
    tables: Sequence[Table],
    num_batches: int = 3,
    delivery_of: Column | None = None,
) -> None:
    """Land the tables in batches, running ``start_job(warehouse, *streams)`` to completion after each one.

    ``delivery_of`` gives each row's zero-based batch index. The default is random, so rows arrive out of order and
    duplicates span batches. The job restarts between batches and must not have run against this warehouse before.
    """
    scratch = create_scratch_folder(source.spark, "replay")
    landing_dirs = {table: ManagedFolder(scratch, "landing") for table in tables}
    for seed, table in enumerate(tables):
        random_batch = floor(rand(seed) * num_batches)
        batched_df = source.read(table).withColumn(
            "delivery", random_batch if delivery_of is None else delivery_of
        )
        batched_df.write.partitionBy("delivery").parquet((scratch / table.name).path)

    streams = [
        read_landing_stream(source.spark, folder.path, table, "parquet")
        for table, folder in landing_dirs.items()
    ]
    for batch_index in range(num_batches):
        for table, folder in landing_dirs.items():
            if scratch.has(partition_path := f"{table.name}/delivery={batch_index}"):
                scratch.hand_over(partition_path, folder / str(batch_index))
        start_job(warehouse, *streams).awaitTermination()
    scratch.remove()
