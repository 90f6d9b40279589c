"""Baseline models to compare with the random forest: ridge regression and gradient-boosted trees."""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_FOREST
from driftgauge.functions.arrays import array_literal
from driftgauge.models.fill import MedianImputer
from driftgauge.models.forest import TrainingDepths
from driftgauge.operators.features import collect_feature_rows
from driftgauge.operators.sheet import DEPTH_COLUMN

INTERCEPT = "(intercept)"

# A feature with a smaller standard deviation is treated as a constant with rounding noise.
_MIN_STDDEV = 1e-9


def fit_ridge_weights(train_df: DataFrame, penalty: float = 0.1) -> dict[str, float]:
    """Fit a ridge regression, minimising the mean squared error plus `penalty` times the sum of squared weights.

    Features are median-imputed and standardised, and constant ones dropped, so weights are in
    centimetres per standard deviation. The intercept is not penalised.
    """
    depth_stats = TrainingDepths.of(train_df)
    imputer = MedianImputer.fit(train_df, depth_stats.n_rows)
    moments = collect_feature_rows(
        train_df.select(F.posexplode(imputer.values()).alias("feature", "value"))
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
        .where(F.col("deviation").between(_MIN_STDDEV, sys.float_info.max))
    )
    nonconstant_imputer = MedianImputer(
        [imputer.features[m.feature] for m in moments],
        [imputer.medians[m.feature] for m in moments],
    )
    weights = [0.0] * len(moments)
    if moments and depth_stats.low < depth_stats.high:
        means = array_literal((m.mean for m in moments), "double")
        stddevs = array_literal((m.deviation for m in moments), "double")
        centred = F.zip_with(
            nonconstant_imputer.values(), means, lambda value, mean: value - mean
        )
        scaled = F.zip_with(centred, stddevs, lambda value, stddev: value / stddev)
        # MLlib divides its penalty by the label's standard deviation, so scale that to 1 and rescale the weights.
        label_stddev = train_df.agg(F.stddev_pop(DEPTH_COLUMN)).first()[0]
        scaled_df = train_df.select(
            (F.col(DEPTH_COLUMN) / label_stddev).alias("label"),
            array_to_vector(scaled).alias("features"),
        )
        model = LinearRegression(
            regParam=penalty, standardization=False, tol=1e-12
        ).fit(scaled_df)
        weights = (model.coefficients.toArray() * label_stddev).tolist()
    return {
        INTERCEPT: depth_stats.mean,
        **dict(zip(nonconstant_imputer.features, weights)),
    }


def predict_boosted(
    train_df: DataFrame,
    df: DataFrame,
    prediction_column: str,
    n_trees: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Fit a median imputer and gradient-boosted trees on `train_df`, and add their unclipped predictions to `df`.

    The first tree has full weight and gives the initial prediction. Each later tree adds `learning_rate` times its
    estimate of the residual.
    """
    n_rows = TrainingDepths.of(train_df).n_rows
    imputer = MedianImputer.fit(train_df, n_rows)
    estimator = GBTRegressor(
        featuresCol="vector",
        predictionCol=prediction_column,
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=DEFAULT_FOREST.max_bins,
        # MLlib fits the gradient of the squared error, which is twice the residual.
        stepSize=learning_rate / 2,
        lossType="squared",
        seed=DEFAULT_FOREST.seed,
    )
    model = estimator.fit(imputer.matrix(train_df, n_rows, F.col(DEPTH_COLUMN)))
    return model.transform(df.withColumn("vector", imputer.vector())).drop("vector")
