"""Shared scratch storage for intermediate results that must survive the loss of an executor."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return Folder(spark, root)
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    return ManagedFolder(_get_checkpoint_root(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    # Spark itself reads the setting only at startup.
    if not f"{sc.getCheckpointDir()}/".startswith(f"{root.uri}/"):
        sc.setCheckpointDir(root.path)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, scratch_dir: ManagedFolder) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Better suited to large results than :func:`materialize`."""
    rows.write.mode("append").parquet(scratch_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that stages DataFrames with :func:`materialize_as_parquet`, and delete the files on exit."""
    staging_dir = create_scratch_folder(spark, purpose)
    try:
        yield lambda rows: materialize_as_parquet(
            rows, ManagedFolder(staging_dir, "table")
        )
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
