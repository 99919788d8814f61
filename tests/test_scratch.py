"""Tests that intermediate results are written to the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from wattledger.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)


def test_scratch_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    first = create_scratch_folder(spark, "job")
    second = create_scratch_folder(spark, "job")
    assert first.path.startswith(checkpoint_dir) and first.path != second.path
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "job"
        )
