"""Resumable month-by-month backfill of daily features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import BASIC, Preset
from driftgauge.jobs.rollup_store import RollupStore
from driftgauge.operators.catalog import SensorData
from driftgauge.operators.features import build_long_features
from driftgauge.operators.screening import header_is_usable, filter_usable_channel_days
from driftgauge.storage.versioned_table import VersionedTable, by_period

log = logging.getLogger(__name__)


class FeatureBackfill:
    """Backfills a daily feature table from a fixed set of sensor lines.

    The first run aggregates all lines and persists the rollup, so files and channels are validated against
    their full history and a restart does not reread raw data. Each month is then one commit, versioned `yyyyMM`.
    The commits track progress: a partially written month has no commit and is reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, preset: Preset = BASIC):
        self._preset = preset
        self._rollup = RollupStore(spark, f"{path}/rollup", preset)
        self._table = VersionedTable(spark, f"{path}/features", by_period("month"))

    def run(self, sensors: SensorData, max_months: int | None = None) -> list[str]:
        """Write up to `max_months` pending months, oldest first, and return their start dates."""
        sensors = sensors.where(header_is_usable(self._preset.strict))
        self._rollup.add(0, sensors)

        def build_features(months: list[str]) -> DataFrame:
            usable_df = filter_usable_channel_days(
                self._rollup.read(months), sensors.catalog, self._preset
            )
            return build_long_features(usable_df, self._preset)

        version_by_month = {
            month: int(month[:7].replace("-", "")) for month in self._rollup.periods()
        }
        if not version_by_month:
            self._table.replace_partitions(0, [], build_features([]))
        pending_months = [
            month
            for month in sorted(version_by_month)
            if not self._table.has_version(version_by_month[month])
        ]
        for month in pending_months[:max_months]:
            self._table.replace_partitions(
                version_by_month[month], [month], build_features([month])
            )
            log.info("finished the month of %s", month)
        return pending_months[:max_months]

    def read(self) -> DataFrame:
        """Return the features for all committed months."""
        return self._table.read()

    def monthly_summary(self) -> DataFrame:
        """Return counts and value ranges for each committed month, computed from the written table."""
        file_days_df = (
            self.read()
            .groupBy("source_file", "date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("value").alias("n_values"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        return file_days_df.groupBy(F.trunc("date", "month").alias("month")).agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count("*").alias("n_file_days"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
