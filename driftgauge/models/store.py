"""Save and load a depth model along with the preset that defines its features."""

import uuid
from dataclasses import asdict

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from driftgauge.config import Preset
from driftgauge.errors import InputError
from driftgauge.models.concurrency import map_concurrently
from driftgauge.models.fill import MedianImputer
from driftgauge.models.forest import DepthModel, TrainingDepths
from driftgauge.storage.filesystem import FileSystem

_MANIFEST_GLOB = "model-*.json"


class ModelStore:
    """A directory of versioned models. The manifest is written last, so an incomplete save is never loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._fs = FileSystem(spark)
        self._path = path

    def has_model(self) -> bool:
        """Return whether the store contains a fully saved model."""
        return self._fs.last_name(self._path, _MANIFEST_GLOB) is not None

    def save(self, model: DepthModel, preset: Preset) -> None:
        """Save the forest, its feature list and medians, and the preset as the latest model version."""
        attempt_id = uuid.uuid4().hex
        subforests = {
            f"{attempt_id}/grove-{index}": subforest
            for index, subforest in enumerate(model.groves)
        }
        map_concurrently(
            self._spark,
            lambda subdir: subforests[subdir].save(f"{self._path}/{subdir}"),
            subforests,
        )
        manifest = {
            "preset": asdict(preset),
            "fill": asdict(model.fill),
            "depths": asdict(model.depths),
            "groves": list(subforests),
        }
        version = len(self._fs.file_names(self._path, _MANIFEST_GLOB))
        self._fs.create_json(f"{self._path}/model-{version:06d}.json", manifest)

    def load(self) -> tuple[DepthModel, Preset]:
        """Load the latest model and the preset it was trained with."""
        latest_manifest_name = self._fs.last_name(self._path, _MANIFEST_GLOB)
        if latest_manifest_name is None:
            raise InputError(f"no model has been saved to {self._path}")
        manifest = self._fs.read_json(f"{self._path}/{latest_manifest_name}")
        subforest_paths = [f"{self._path}/{subdir}" for subdir in manifest["groves"]]
        subforests = map_concurrently(
            self._spark, RandomForestRegressionModel.load, subforest_paths
        )
        preset_kwargs = manifest["preset"] | {
            "statistics": tuple(manifest["preset"]["statistics"])
        }
        model = DepthModel(
            MedianImputer(**manifest["fill"]),
            TrainingDepths(**manifest["depths"]),
            subforests,
        )
        return model, Preset(**preset_kwargs)
