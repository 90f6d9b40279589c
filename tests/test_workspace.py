"""Test that intermediate data is written to the shared checkpoint directory, never to local disk on a cluster."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from driftgauge.storage.workspace import (
    checkpoint_rows,
    scratch_path,
    get_checkpoint_dir,
)


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoint_rows_writes_to_shared_dir(spark):
    shared_dir = get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = checkpoint_rows(spark.range(3))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert checkpoint_dir.is_relative_to(urlparse(shared_dir).path)


def test_scratch_paths_are_unique_and_under_configured_dir():
    spark = session("yarn", "hdfs://shared/checkpoints")
    first = scratch_path(spark, "x")
    second = scratch_path(spark, "x")
    assert first != second and first.startswith("hdfs://shared/checkpoints/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))
