"""Plans for daily features and their underlying temperature gradients."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import BASIC, EXTENDED, LOCAL_TIMEZONE
from driftgauge.operators.catalog import channel_at, has_upper_neighbour
from driftgauge.operators.features import (
    feature_days,
    build_long_features,
    build_usable_channel_days,
    collect_vocabulary,
    pivot_features,
)
from driftgauge.operators.lines import explode_channel_cells, extract_readings, samples
from driftgauge.operators.screening import filter_clean_files
from driftgauge.plans.common import load_sensors
from driftgauge.storage.sinks import overwrite_table
from driftgauge.storage.workspace import scratch_path, stage_to_parquet


def daily_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, min and max per readable file, written day and channel, skipping channels with bad cells."""
    return build_long_features(
        build_usable_channel_days(load_sensors(spark, data_dir), BASIC), BASIC
    )


def daily_features_extended(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute channel statistics and gradients between adjacent heights per clean file and local day."""
    preset = replace(EXTENDED, zone=zone)
    return build_long_features(
        build_usable_channel_days(load_sensors(spark, data_dir), preset), preset
    )


def wide_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the extended feature table, with one row per file and day and one column per feature."""
    sensors = load_sensors(spark, data_dir)
    key_columns = ["site_id", "source_file", "date"]
    daily_features = feature_days(
        build_usable_channel_days(sensors, EXTENDED), sensors.catalog, EXTENDED
    )
    daily_features = stage_to_parquet(
        daily_features.select(*key_columns, "features"), "feature-days"
    )
    wide_features = pivot_features(
        daily_features, collect_vocabulary(daily_features), *key_columns
    )
    return overwrite_table(
        wide_features, f"{output_dir or scratch_path(spark, 'features')}/wide_features"
    )


def adjacent_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper minus lower temperature for each sample and pair of adjacent channels in clean files."""
    sensors = load_sensors(spark, data_dir).where(F.size("channel_heights") > 1)
    return (
        explode_channel_cells(samples(filter_clean_files(sensors), "source_file"))
        .where(has_upper_neighbour())
        .select(
            "source_file",
            "line_no",
            "instant",
            channel_at().alias("lower_channel"),
            channel_at(1).alias("upper_channel"),
            "gradient",
        )
    )


def day_boundary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily mean temperatures when grouped by written day and by local day."""
    sensors = load_sensors(spark, data_dir)
    partial_aggregates = (
        extract_readings(samples(sensors))
        .groupBy("file_id", "level", "written_day", "local_day")
        .agg(F.sum("temp").alias("total"), F.count("*").alias("n"))
    )
    calendar_dates = F.posexplode(F.array("written_day", "local_day")).alias(
        "calendar", "date"
    )
    daily_means = (
        partial_aggregates.select("file_id", "level", "total", "n", calendar_dates)
        .groupBy("file_id", "level", "date")
        .agg(
            *(
                (
                    F.sum(F.when(F.col("calendar") == index, F.col("total")))
                    / F.sum(F.when(F.col("calendar") == index, F.col("n")))
                ).alias(name)
                for index, name in enumerate(["written", "local"])
            )
        )
    )
    abs_difference = F.abs(F.col("written") - F.col("local"))
    return (
        sensors.catalog.attach(daily_means)
        .groupBy(channel_at().alias("channel"))
        .agg(
            F.count(abs_difference).alias("n_cases"),
            F.count_if(F.col("local").isNull()).alias("n_written_only"),
            F.count_if(F.col("written").isNull()).alias("n_local_only"),
            F.avg(abs_difference).alias("mean_abs_difference"),
            F.max(abs_difference).alias("max_abs_difference"),
        )
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each extended feature's median over all sensor days, within a relative rank error of 1e-4."""
    return (
        daily_features_extended(spark, data_dir)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", 0.5, 10_000).alias("approx_median"),
        )
    )
