"""Data loading helpers shared by the plans."""

from dataclasses import replace

from pyspark.sql import SparkSession

from driftgauge.config import EXTENDED, Preset
from driftgauge.operators.catalog import SensorData
from driftgauge.operators.sheet import DepthSheet
from driftgauge.operators.training import (
    TrainingSet,
    build_labelled_sensors,
    build_training_set,
)
from driftgauge.sources import tables

# Differences below this are treated as floating-point rounding error.
TOLERANCE = 1e-9


def load_sensors(spark: SparkSession, data_dir: str) -> SensorData:
    """Load the sensor files and their lines."""
    files = tables.read_files(spark, data_dir)
    lines = tables.read_lines(spark, data_dir)
    return SensorData.of(files, lines, tables.read_settings(spark, data_dir))


def load_labelled(
    spark: SparkSession, data_dir: str, with_auxiliary: bool = False
) -> SensorData:
    """Load the sensor files and their lines, with site labels joined to the catalog."""
    return build_labelled_sensors(tables.read_inputs(spark, data_dir), with_auxiliary)


def load_sensor_stream(
    spark: SparkSession, data_dir: str, with_labels: bool = False
) -> SensorData:
    """Load the currently listed files, with their lines as a streaming DataFrame."""
    sensors = (load_labelled if with_labels else load_sensors)(spark, data_dir)
    ignored_files = tables.read_ignored_files(spark, data_dir)
    return replace(
        sensors, lines=tables.stream_lines(spark, data_dir), ignored_files=ignored_files
    )


def load_sheet(spark: SparkSession, data_dir: str) -> DepthSheet:
    """Load the depth sheet."""
    settings = tables.read_settings(spark, data_dir)
    return DepthSheet(
        tables.read_sheet(spark, data_dir, settings.sheet_layout), settings
    )


def load_training_set(
    spark: SparkSession, data_dir: str, preset: Preset = EXTENDED
) -> TrainingSet:
    """Load the inputs and build the training set for a preset."""
    return build_training_set(
        load_labelled(spark, data_dir, preset.uses_auxiliary), preset
    )
