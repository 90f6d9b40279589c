"""Run a streaming query that aggregates sensor lines into a persisted table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftgauge.operators.catalog import SensorData
from driftgauge.storage.aggregate_table import AggregateTable, BatchId
from driftgauge.streaming.unlisted import BATCH, PendingLineBuffer


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query, its output table, and its buffer of pending lines.

    `present` transforms the stored rows into the final result.
    """

    query: StreamingQuery
    table: AggregateTable
    held: PendingLineBuffer
    present: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the result for all lines processed so far."""
        return self.present(self.table.read())

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.read()


def start(
    sensors: SensorData,
    output_dir: str,
    aggregate_batch: Callable[[SensorData, BatchId], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    list_files: Callable[[], SensorData] | None = None,
) -> LiveTable:
    """Apply `aggregate_batch` to each micro-batch and append the output to a table merged by `merge_aggregates`.

    The query runs every `trigger_interval`, such as "5 minutes", or, if unset, until all available data is processed.
    Restarting with the same `output_dir` resumes from the checkpoint, and a batch Spark retries is committed only once.

    Lines from unlisted files are buffered. They are replayed when a stream starts with their files listed or, if
    `list_files` is given, in the first micro-batch that finds them listed.
    """
    spark = sensors.catalog.table.sparkSession
    table = AggregateTable(spark, f"{output_dir}/table", merge_aggregates)
    buffer = PendingLineBuffer(spark, output_dir)

    def commit_batch(
        listing: SensorData, batch_id: BatchId, lines_df: DataFrame
    ) -> None:
        if not table.has(batch_id):
            table.add(batch_id, aggregate_batch(listing.with_lines(lines_df), batch_id))

    def replay_pending(listing: SensorData) -> None:
        if buffer.release(listing):
            commit_batch(listing, *buffer.last_replay())

    def process_batch(lines_df: DataFrame, batch_number: int) -> None:
        listing = list_files() if list_files else sensors
        batch_id = BatchId(BATCH, batch_number)
        if list_files:
            replay_pending(listing)
        commit_batch(
            listing, batch_id, buffer.admit(batch_id, listing.with_lines(lines_df))
        )

    if last_replay := buffer.last_replay():
        commit_batch(sensors, *last_replay)
    replay_pending(sensors)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = sensors.lines.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return LiveTable(
        writer.foreachBatch(process_batch).trigger(**trigger).start(),
        table,
        buffer,
        finalize,
    )
