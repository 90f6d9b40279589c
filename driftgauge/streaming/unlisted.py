"""Buffer and count lines that arrive before their file is listed, and replay them once it is."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.operators.catalog import SensorData
from driftgauge.operators.lines import line_block_id
from driftgauge.operators.lookup import LookupTable
from driftgauge.sources.tables import LINES_SCHEMA
from driftgauge.storage.aggregate_table import AggregateTable, BatchId

log = logging.getLogger(__name__)

BATCH, REPLAY = "batch", "replay"


def _get_listed_file_ids(sensors: SensorData) -> DataFrame:
    sensor_files_df = sensors.catalog.table.select("file_id")
    return (
        sensor_files_df
        if sensors.ignored_files is None
        else sensor_files_df.union(sensors.ignored_files)
    )


def _filter_to_files(lines_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    return LookupTable.of(file_ids_df, ["file_id"]).attach(
        lines_df, slice_by=line_block_id()
    )


def _exclude_files(lines_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    lookup = LookupTable.of(
        file_ids_df.withColumn("is_among", F.lit(True)), ["file_id"]
    )
    return (
        lookup.attach(lines_df, "left", slice_by=line_block_id())
        .where(F.col("is_among").isNull())
        .drop("is_among")
    )


class PendingLineBuffer:
    """Tracks the lines buffered in each `batch` and the files released in each `replay`.

    Both are committed before any processing, so a batch retried after a restart sees the same lines as the first
    attempt, even if more files have been listed since. Once listed, a file must remain listed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._held = AggregateTable(spark, f"{output_dir}/held_lines")
        self._released = AggregateTable(spark, f"{output_dir}/released_files")

    def admit(self, batch_id: BatchId, sensors: SensorData) -> DataFrame:
        """Buffer a micro-batch's lines from unlisted files and return the remaining lines."""
        lines_df = sensors.lines
        if not self._held.has(batch_id):
            unlisted_df = (
                lines_df.select("file_id")
                .distinct()
                .join(_get_listed_file_ids(sensors), "file_id", "left_anti")
            )
            if unlisted_df.isEmpty():
                return lines_df
            self._held.add(
                batch_id,
                _filter_to_files(lines_df, unlisted_df).withColumn(
                    BATCH, F.lit(batch_id.number).cast("long")
                ),
            )
        buffered_df = self._held.read().where(F.col(BATCH) == batch_id.number)
        log.warning(
            "holding %d lines of files that are not listed yet", buffered_df.count()
        )
        return _exclude_files(lines_df, buffered_df.select("file_id").distinct())

    def waiting(self) -> DataFrame:
        """Return the buffered lines whose files have not been listed yet."""
        if self._held.latest_version() is None:
            return self._spark.read.schema(LINES_SCHEMA).parquet()
        buffered_df = self._held.read().drop(BATCH)
        if self._released.latest_version() is None:
            return buffered_df
        return _exclude_files(buffered_df, self._released.read().drop(REPLAY))

    def release(self, sensors: SensorData) -> bool:
        """Record a new replay if any files with pending lines are now listed. Return whether one was recorded."""
        if self._held.latest_version() is None:
            return False
        newly_listed_df = (
            self.waiting()
            .select("file_id")
            .distinct()
            .join(_get_listed_file_ids(sensors), "file_id", "left_semi")
        )
        if newly_listed_df.isEmpty():
            return False
        batch_id = BatchId(REPLAY, self._released.last_step(REPLAY) + 1)
        self._released.add(
            batch_id,
            newly_listed_df.withColumn(REPLAY, F.lit(batch_id.number).cast("long")),
        )
        return True

    def last_replay(self) -> tuple[BatchId, DataFrame] | None:
        """Return the batch ID and lines of the last recorded replay, or None if there is none."""
        batch_id = BatchId(REPLAY, self._released.last_step(REPLAY))
        if batch_id.number < 0:
            return None
        file_ids_df = (
            self._released.read()
            .where(F.col(REPLAY) == batch_id.number)
            .select("file_id")
        )
        return batch_id, _filter_to_files(self._held.read().drop(BATCH), file_ids_df)
