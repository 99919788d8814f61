"""Spark session setup with recommended settings for these jobs. The library also works with any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Results do not depend on the session time zone; UTC only makes printed timestamps easier to read.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when a later aggregation would have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type carries the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating checkpoints from every trigger.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans on every trigger, and they generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, tables are small and the overhead of their many date partitions dominates runtime.
LOCAL_SETTINGS = {
    # Listing partitions on the driver is faster than launching a job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Parallelize even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Each sort and aggregation in each task zeroes a memory page, which defaults to 32 MB or more.
    "spark.buffer.pageSize": "2m",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a chmod process for every file and directory it creates.
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()
