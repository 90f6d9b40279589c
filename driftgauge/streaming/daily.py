"""Streaming aggregations keyed by file and day. Each micro-batch appends its own daily rollup."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.config import EXTENDED, Preset
from driftgauge.models.forest import PREDICTION_COLUMN
from driftgauge.models.store import ModelStore
from driftgauge.operators import rollup
from driftgauge.operators.catalog import (
    SensorData,
    channel_at,
    has_channels,
    has_time_column,
)
from driftgauge.operators.features import feature_days
from driftgauge.operators.lookup import LookupTable
from driftgauge.storage.aggregate_table import AggregateTable, BatchId
from driftgauge.streaming.runner import LiveTable, start


def _aggregate_dated_channel_days(sensors: SensorData, preset: Preset) -> DataFrame:
    daily_df = rollup.channel_days(
        sensors.where(has_time_column() & has_channels()),
        preset.zone,
        gradients=preset.gradients,
    )
    return daily_df.where(F.col("date").isNotNull())


def start_daily_features(
    sensors: SensorData,
    output_dir: str,
    trigger_interval: str | None = None,
    preset: Preset = EXTENDED,
) -> LiveTable:
    """Start a stream that maintains statistics and gradients per file, day and channel, skipping invalid data."""
    keys = ["source_file", "date", "channel"]

    def aggregate_batch(batch: SensorData, _: BatchId) -> DataFrame:
        daily_df = _aggregate_dated_channel_days(batch, preset).where(
            F.col("n_readings") > 0
        )
        enriched_df = batch.catalog.attach(daily_df).withColumn("channel", channel_at())
        return enriched_df.select(
            *keys, *daily_df.drop(*rollup.CHANNEL_DAY_KEYS).columns
        )

    def compute_statistics(daily_df: DataFrame) -> DataFrame:
        return daily_df.select(
            *keys,
            "n_readings",
            rollup.mean_temp().alias("mean_temp"),
            "min_temp",
            "max_temp",
            rollup.var_temp().alias("var_temp"),
            rollup.mean_gradient().alias("gradient_mean"),
        )

    return start(
        sensors,
        output_dir,
        aggregate_batch,
        partial(rollup.merge_channel_days, keys=keys),
        trigger_interval,
        compute_statistics,
    )


def _filter_to_updated_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Filter `stored` to the (file, date) pairs in `new`. Range filters let the scan skip most other rows.

    The join key is `file_id` alone, so the merge, the catalog join and the per-day grouping all reuse its shuffle.
    """
    dates_df = (
        new.where(F.col("level") == 0)
        .groupBy("file_id")
        .agg(F.collect_set("date").alias("dates"))
    )
    updated_days = LookupTable.of(dates_df, ["file_id"])
    min_id, max_id, min_date, max_date = updated_days.table.agg(
        F.min("file_id"),
        F.max("file_id"),
        F.min(F.array_min("dates")),
        F.max(F.array_max("dates")),
    ).first()
    pruned_df = stored.where(
        F.col("file_id").between(min_id, max_id)
        & F.col("date").between(min_date, max_date)
    )
    return (
        updated_days.attach(pruned_df)
        .where(F.array_contains("dates", F.col("date")))
        .drop("dates")
    )


def start_depth_scoring(
    sensors: SensorData,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Start a stream that predicts depth per file and day with a saved model. Invalid cells are treated as missing.

    Only the (file, date) pairs that receive new samples are re-aggregated and rescored.
    """
    spark = sensors.catalog.table.sparkSession
    model, preset = ModelStore(spark, model_path).load()

    def sort_by_date(daily_df: DataFrame) -> DataFrame:
        return daily_df.sortWithinPartitions("date", "file_id")

    rollup_table = AggregateTable(
        spark,
        f"{output_dir}/rollup",
        lambda parts: sort_by_date(rollup.merge_channel_days(parts)),
    )

    def score_batch(batch: SensorData, batch_id: BatchId) -> DataFrame:
        new_df = rollup_table.add(
            batch_id, sort_by_date(_aggregate_dated_channel_days(batch, preset))
        )
        updated_df = rollup_table.read(partial(_filter_to_updated_days, new=new_df))
        unscreened_df = batch.catalog.attach(updated_df).withColumn(
            "is_dropped", F.lit(False)
        )
        return model.score(feature_days(unscreened_df, batch.catalog, preset)).select(
            "source_file", "date", "n_samples", PREDICTION_COLUMN
        )

    def get_latest_predictions(predictions_df: DataFrame) -> DataFrame:
        aggs = [
            F.max("n_samples").alias("n_samples"),
            F.max_by(PREDICTION_COLUMN, "n_samples").alias(PREDICTION_COLUMN),
        ]
        return predictions_df.groupBy("source_file", "date").agg(*aggs)

    return start(
        sensors, output_dir, score_batch, get_latest_predictions, trigger_interval
    )
