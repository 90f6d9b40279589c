"""Incrementally update a published prediction table from batches of sensor lines, using a fixed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_FOREST, EXTENDED, ForestSettings
from driftgauge.jobs.rollup_store import RollupStore
from driftgauge.jobs.snow_depth import PREDICTION_COLUMNS
from driftgauge.models.forest import PREDICTION_COLUMN, DepthModel
from driftgauge.models.store import ModelStore
from driftgauge.operators.catalog import SensorData
from driftgauge.operators.features import feature_days
from driftgauge.operators.screening import header_is_usable
from driftgauge.operators.training import (
    aggregate_auxiliary_channel_days,
    build_labelled_sensors,
    select_scoring_channel_days,
    build_training_set,
)
from driftgauge.sources.inputs import Inputs
from driftgauge.storage.versioned_table import VersionedTable, by_period

_FILE_DATE_KEYS = ["file_id", "date"]
_STORED_COLUMNS = ["file_id", *PREDICTION_COLUMNS, "inserted_in", "scored_in"]


class PredictionTable:
    """Prediction table for the extended preset. The first batch trains the model; later batches reuse it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        forest_settings: ForestSettings = DEFAULT_FOREST,
        period: str = "month",
    ):
        self._forest = forest_settings
        self._models = ModelStore(spark, f"{path}/model")
        self._rollup = RollupStore(spark, f"{path}/rollup", EXTENDED, period)
        self._table = VersionedTable(spark, f"{path}/predictions", by_period(period))

    def apply(self, batch_id: int, inputs: Inputs) -> None:
        """Upsert predictions for `inputs.lines`, which holds the lines added since the previous batch.

        Only days that are new to the table or have new samples are scored. Rows for files that now fail
        validation are deleted. This is idempotent, so a repeated or interrupted batch can be safely reapplied.
        """
        if self._table.has_version(batch_id):
            return
        is_trained = self._models.has_model()
        sensors = build_labelled_sensors(inputs, with_auxiliary=not is_trained)
        sensors = sensors.where(header_is_usable(EXTENDED.strict))
        self._rollup.add(batch_id, sensors.where(~F.col("is_auxiliary")))
        model = self._models.load()[0] if is_trained else self._train(sensors)

        published_version = self._table.latest_version()
        if published_version is None:
            pending_df = select_scoring_channel_days(
                self._rollup.read(), sensors.catalog, EXTENDED
            )
            pending_df = pending_df.withColumn("inserted_in", F.lit(batch_id))
            changes_df = self._score(pending_df, sensors, model, batch_id)
        else:
            changes_df = self._score(
                self._due_days(sensors, published_version), sensors, model, batch_id
            )
            invalid_files_df = self._rollup.faults().select("file_id")
            deletes_df = (
                self._table.read()
                .join(invalid_files_df, "file_id", "left_semi")
                .select(*_FILE_DATE_KEYS)
            )
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        self._table.merge(
            batch_id,
            changes_df,
            _FILE_DATE_KEYS,
            delete_if=F.col(PREDICTION_COLUMN).isNull(),
        )

    def _train(self, sensors: SensorData) -> DepthModel:
        auxiliary_df = aggregate_auxiliary_channel_days(sensors, EXTENDED)
        channel_days_df = (
            self._rollup.read().select(*auxiliary_df.columns).union(auxiliary_df)
        )
        training_set = build_training_set(sensors, EXTENDED, channel_days_df)
        training_set.require_sensor_rows()
        model = DepthModel.fit(training_set.rows, self._forest)
        self._models.save(model, EXTENDED)
        return model

    def _due_days(self, sensors: SensorData, published_version: int) -> DataFrame:
        """Return the channel-days that need scoring because they are new or updated.

        A single new sample on a labelled day can also make all of a file's earlier days eligible.
        """
        updated_files_df = (
            self._rollup.revised_days(since=published_version)
            .select("file_id")
            .distinct()
        )
        history_df = self._rollup.read().join(updated_files_df, "file_id", "left_semi")
        return (
            select_scoring_channel_days(history_df, sensors.catalog, EXTENDED)
            .join(
                self._table.read().select(*_FILE_DATE_KEYS, "inserted_in"),
                _FILE_DATE_KEYS,
                "left",
            )
            .where(
                F.col("inserted_in").isNull()
                | (F.col("last_delivery") > published_version)
            )
        )

    @staticmethod
    def _score(
        pending_df: DataFrame, sensors: SensorData, model: DepthModel, batch_id: int
    ) -> DataFrame:
        inserted_in = F.coalesce(F.max("inserted_in"), F.lit(batch_id)).alias(
            "inserted_in"
        )
        scored_df = model.score(
            feature_days(pending_df, sensors.catalog, EXTENDED, inserted_in)
        )
        return scored_df.withColumn("scored_in", F.lit(batch_id)).select(
            *_STORED_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the predictions, with a `change_type` column showing how the latest batch affected each row."""
        latest_version = self._table.latest_version()
        change_type = (
            F.when(F.col("inserted_in") == latest_version, "inserted")
            .when(F.col("scored_in") == latest_version, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *PREDICTION_COLUMNS, change_type.alias("change_type")
        )
