"""Run each query in `streaming` until it has processed all available data in the landing tables.

Rerunning with the same `output_dir` processes only new files. Lines whose file is not yet in the file
listing are buffered under `output_dir` and replayed by the first run after the file is listed.
"""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.config import DEFAULT_FOREST, EXTENDED, ForestSettings
from driftgauge.jobs.saved_model import train_model
from driftgauge.models.store import ModelStore
from driftgauge.plans.common import load_sensor_stream
from driftgauge.sources import tables
from driftgauge.storage.workspace import scratch_path
from driftgauge.streaming.daily import start_daily_features, start_depth_scoring
from driftgauge.streaming.monitors import (
    start_file_health,
    start_labelled_days,
    start_latest_profile,
    start_load_ledger,
)


def stream_daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute daily statistics and gradients per file and channel."""
    stream_dir = output_dir or scratch_path(spark, "daily-features")
    return start_daily_features(
        load_sensor_stream(spark, data_dir), stream_dir
    ).finish()


def stream_file_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute fault and delay metrics per file."""
    stream_dir = output_dir or scratch_path(spark, "file-health")
    return start_file_health(load_sensor_stream(spark, data_dir), stream_dir).finish()


def stream_latest_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest reading per site and height."""
    stream_dir = output_dir or scratch_path(spark, "latest-profile")
    return start_latest_profile(
        load_sensor_stream(spark, data_dir), stream_dir
    ).finish()


def stream_labelled_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate the readings for days with a measured depth."""
    sensors = load_sensor_stream(spark, data_dir, with_labels=True)
    return start_labelled_days(
        sensors, output_dir or scratch_path(spark, "labelled-days")
    ).finish()


def stream_unlisted_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count loaded, ignored, buffered and replayed lines per file ID as the file listing grows."""
    stream_dir = output_dir or scratch_path(spark, "load-ledger")
    return start_load_ledger(
        lambda: load_sensor_stream(spark, data_dir), stream_dir
    ).finish()


def stream_depth_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Incrementally update the predicted depth per file and day. The model is trained on the first run."""
    stream_dir = output_dir or scratch_path(spark, "depth-scoring")
    model_path = f"{stream_dir}/model"
    if not ModelStore(spark, model_path).has_model():
        train_model(tables.read_inputs(spark, data_dir), model_path, EXTENDED, forest)
    return start_depth_scoring(
        load_sensor_stream(spark, data_dir), model_path, stream_dir
    ).finish()
