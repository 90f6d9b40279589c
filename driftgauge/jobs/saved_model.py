"""Separate training and batch scoring jobs that share a saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_FOREST, EXTENDED, ForestSettings, Preset
from driftgauge.jobs.snow_depth import write_predictions
from driftgauge.models.forest import PREDICTION_COLUMN, DepthModel
from driftgauge.models.store import ModelStore
from driftgauge.operators.features import feature_days, build_usable_channel_days
from driftgauge.operators.training import (
    has_site_labels,
    build_labelled_sensors,
    build_training_set,
    with_training_flag,
)
from driftgauge.sources.inputs import Inputs
from driftgauge.storage.workspace import checkpoint_rows


def train_model(
    inputs: Inputs,
    model_path: str,
    preset: Preset = EXTENDED,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> DepthModel:
    """Fit a random forest on the full training set and save it with its feature list and imputation medians."""
    training_set = build_training_set(
        build_labelled_sensors(inputs, preset.uses_auxiliary), preset
    )
    model = DepthModel.fit(training_set.rows, forest_settings)
    resolved_preset = replace(preset, zone=inputs.settings.zone_named(preset.zone))
    ModelStore(inputs.files.sparkSession, model_path).save(model, resolved_preset)
    return model


def score_unlabelled(
    inputs: Inputs, model_path: str, output_path: str, max_parts: int | None = None
) -> DataFrame:
    """Score the usable files that have no training rows, and overwrite the output CSV with the predictions.

    Uses the saved model without retraining. `reason` explains why the depth job skips the file, and
    `n_known_features` counts the day's features that were observed rather than imputed.
    """
    model, preset = ModelStore(inputs.files.sparkSession, model_path).load()
    sensors = build_labelled_sensors(inputs)
    unlabelled_df = with_training_flag(
        build_usable_channel_days(sensors, preset)
    ).where(~F.col("trains"))
    skip_reason = (
        F.when(F.col("site_key").isNull(), "no_site_id")
        .when(~has_site_labels(), "no_truth")
        .otherwise("no_matching_dates")
    )
    predictions_df = checkpoint_rows(
        model.score(feature_days(unlabelled_df, sensors.catalog, preset)).select(
            "site_id",
            "date",
            "source_file",
            skip_reason.alias("reason"),
            model.fill.n_known().alias("n_known_features"),
            PREDICTION_COLUMN,
        )
    )
    write_predictions(predictions_df, output_path, max_parts)
    return predictions_df
