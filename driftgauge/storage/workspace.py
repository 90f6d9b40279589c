"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

What is kept there outlives any executor, so a lost machine never sends a job back to the raw lines.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from driftgauge.storage.filesystem import FileSystem
from driftgauge.storage.sinks import overwrite_table

_ROW_GROUP_BYTES = 4 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="driftgauge-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/driftgauge/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and their row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame with `checkpoint_rows` and collect aggregate metrics over all its rows."""
    df = checkpoint_rows(rows)
    return (
        df,
        df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as a scratch Parquet table, so that readers scan only the data they need.

    Small row groups keep read tasks balanced even if the written files are skewed.
    """
    return overwrite_table(
        rows, scratch_path(rows.sparkSession, label), _ROW_GROUP_BYTES
    )


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage a DataFrame like `stage_to_parquet`, and delete the staging directory on exit.

    Intended for large tables that are not read after the `with` block.
    """
    spark = rows.sparkSession
    staging_dir = scratch_path(spark, label)
    try:
        yield overwrite_table(rows, staging_dir, _ROW_GROUP_BYTES)
    finally:
        FileSystem(spark).remove_folder(staging_dir)
