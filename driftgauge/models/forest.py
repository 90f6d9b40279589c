"""The snow depth model: exact median imputation followed by a random forest regressor.

The forest is trained as several sub-forests (`groves`), each an MLlib forest with its own seed. Trees
are independent, so the sub-forests combine into a single ensemble. MLlib trains a forest level by level
in short stages, and fitting sub-forests concurrently keeps the cluster busy between stages.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, Self

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_FOREST, ForestSettings
from driftgauge.errors import NoTrainingRowsError
from driftgauge.functions.depths import clip_at_zero
from driftgauge.models.concurrency import MAX_CONCURRENT_FITS, map_concurrently
from driftgauge.models.fill import MedianImputer
from driftgauge.models.scoring import build_forest_predictor
from driftgauge.operators.sheet import DEPTH_COLUMN

PREDICTION_COLUMN = "predicted_snow_depth_cm"

TREES_PER_SUBFOREST = 50
_SEED_STRIDE = 1_000_003
_SPLIT_STATISTICS_MB = 128

# Limit concurrent fits across all callers, because each fit caches its own copy of the training data.
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


def build_subforest_settings(
    settings: ForestSettings, max_trees: int = TREES_PER_SUBFOREST
) -> list[ForestSettings]:
    """Return the settings for each sub-forest. With the same seed, a smaller forest is a prefix of a larger one."""
    return [
        replace(
            settings,
            n_trees=min(max_trees, settings.n_trees - first_tree),
            seed=settings.seed + index * _SEED_STRIDE,
        )
        for index, first_tree in enumerate(range(0, settings.n_trees, max_trees))
    ]


def fit_grove(
    matrix: DataFrame, grove: ForestSettings, **sampling: Any
) -> RandomForestRegressionModel:
    """Fit a sub-forest to predict `label` from `vector`. Uses bootstrap sampling unless `sampling` overrides it."""
    estimator = RandomForestRegressor(
        featuresCol="vector",
        numTrees=grove.n_trees,
        maxDepth=grove.max_depth,
        maxBins=grove.max_bins,
        seed=grove.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=_SPLIT_STATISTICS_MB,
        **sampling,
    )
    with _fit_semaphore:
        return estimator.fit(matrix)


@dataclass(frozen=True)
class TrainingDepths:
    """Summary statistics of the measured depths in the training data."""

    n_rows: int
    low: float
    mean: float
    high: float

    @classmethod
    def of(cls, train_df: DataFrame) -> Self:
        """Compute the depth statistics. Raises `NoTrainingRowsError` if the input is empty."""
        depths = cls(
            *train_df.agg(
                F.count("*"),
                F.min(DEPTH_COLUMN),
                F.avg(DEPTH_COLUMN),
                F.max(DEPTH_COLUMN),
            ).first()
        )
        if depths.n_rows == 0:
            raise NoTrainingRowsError("a model needs at least one training row")
        return depths

    @property
    def centre(self) -> float:
        """The baseline for centring labels: the mean rounded to the centimetre, clamped to the training range.

        With very few rows, a tree's bootstrap sample can be empty, and MLlib then predicts 0. With centred
        labels, 0 corresponds to roughly the mean depth and does not bias the forest towards zero depth.
        """
        return min(max(float(round(self.mean)), self.low), self.high)

    def to_offset(self, depth: Column) -> Column:
        """Convert a depth to a centred label, quantised to 1/1024 cm so that sums are exact in any order."""
        return F.rint((depth - self.centre) * 1024) / 1024

    def from_offset(self, offset: Column) -> Column:
        """Convert a predicted offset to a depth, clamped to the training range to guard against rounding error."""
        return F.least(
            F.greatest(offset + self.centre, F.lit(self.low)), F.lit(self.high)
        )


@dataclass(frozen=True)
class DepthModel:
    """A fitted snow depth model. Its size depends on its settings and feature list, not on the data volume."""

    fill: MedianImputer
    depths: TrainingDepths
    groves: list[RandomForestRegressionModel]

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> Self:
        """Fit the median imputer and the forest on checkpointed training data."""
        depths = TrainingDepths.of(train_df)
        imputer = MedianImputer.fit(train_df, depths.n_rows)
        matrix = imputer.matrix(
            train_df, depths.n_rows, depths.to_offset(F.col(DEPTH_COLUMN))
        )
        return cls(
            imputer,
            depths,
            map_concurrently(
                train_df.sparkSession,
                partial(fit_grove, matrix),
                build_subforest_settings(settings),
            ),
        )

    @cached_property
    def _mean_offset(self) -> Callable[[Column], Column]:
        return build_forest_predictor(self.groves)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each row's `features`, without clipping at 0. Does not shuffle."""
        return df.withColumn(
            output_col,
            self.depths.from_offset(self._mean_offset(self.fill.rounded_values())),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction, clipped at 0, as `predicted_snow_depth_cm`."""
        return self.predict(df, PREDICTION_COLUMN).withColumn(
            PREDICTION_COLUMN, clip_at_zero(F.col(PREDICTION_COLUMN))
        )
