"""An incremental aggregate table whose append cost depends on the micro-batch size, not the table size."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from driftgauge.storage.commits import CommittedTable

MAX_PARTS = 16


class BatchId(NamedTuple):
    """Identifies one append to a table. Batch numbers increase monotonically per `source`."""

    source: str
    number: int


class AggregateTable(CommittedTable):
    """A table of per-batch partial aggregates, merged on read into one row per key by `combine`.

    `combine` must preserve its input columns and give the same result however rows were previously grouped.
    By default, rows are returned unmerged. Above `MAX_PARTS`, the newest parts are compacted, stopping at the
    first part larger than their combined size, so a row is rewritten only when the data compacted with it has doubled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path)
        self._combine = combine

    def last_step(self, source: str) -> int:
        """Return the latest committed batch number for a source, or -1 if there is none."""
        return (
            -1
            if self.latest_version() is None
            else self._latest_commit()["steps"].get(source, -1)
        )

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch is already committed."""
        return batch_id.number <= self.last_step(batch_id.source)

    def add(self, batch_id: BatchId, df: DataFrame) -> DataFrame:
        """Idempotently commit a batch. `df` must not contain duplicate keys.

        Returns the batch's rows. If this call wrote them, they are read back from storage to avoid recomputation.
        """
        if self.has(batch_id):
            return df
        version, commit = 0, {"schema": df.schema.jsonValue(), "steps": {}, "sizes": {}}
        if (latest := self.latest_version()) is not None:
            version, commit = latest + 1, self._latest_commit()
        part_sizes = commit["sizes"]

        def write_part(part_df: DataFrame) -> None:
            part_dir = self._new_folder(version)
            part_df.write.parquet(f"{self._path}/{part_dir}")
            part_sizes[part_dir] = self._fs.n_bytes(f"{self._path}/{part_dir}")

        write_part(df)
        batch_dir = next(reversed(part_sizes))
        if len(part_sizes) > MAX_PARTS:
            parts_to_compact = dict([part_sizes.popitem(), part_sizes.popitem()])
            while part_sizes and next(reversed(part_sizes.values())) <= sum(
                parts_to_compact.values()
            ):
                parts_to_compact.update([part_sizes.popitem()])
            write_part(self._combine(self._read_folders(commit, parts_to_compact)))
        commit["steps"][batch_id.source] = batch_id.number
        self._fs.create_json(
            self._commit_path(version),
            commit | {"folders": dict(enumerate(part_sizes))},
        )
        return self._read_folders(commit, [batch_dir])

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Return one row per key. `only` filters the keys before the partial aggregates are merged."""
        commit = self._latest_commit()
        parts = only(self._read_folders(commit, commit["sizes"]))
        return (
            self._combine(parts).select(*parts.columns)
            if len(commit["sizes"]) > 1
            else parts
        )
