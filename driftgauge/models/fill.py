"""Convert feature maps to model inputs, using a fixed feature list and median imputation."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.operators.features import (
    collect_feature_rows,
    explode_features,
    build_feature_array,
)
from driftgauge.operators.lookup import hash_salt
from driftgauge.operators.medians import compute_exact_medians
from driftgauge.operators.training import ROW_KEY
from driftgauge.storage.workspace import checkpoint_rows

# MLlib builds and shuffles a full set of split statistics for each partition: gigabytes for a forest, however few rows
# the partition has. So partitions are as large as a task can cache, and concurrent sub-forest fits keep the cores busy.
ROWS_PER_PARTITION = 750_000

_FLOAT_MAX = float(np.finfo(np.float32).max)


def compute_training_medians(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Compute the exact median of each feature observed in the `n_rows` checkpointed training rows."""
    values_df = explode_features(train_df, "source_file")
    return compute_exact_medians(
        values_df, ["feature"], hash_salt("source_file"), max_group_size=n_rows
    )


@dataclass(frozen=True)
class MedianImputer:
    """The features observed in training, in code point order, and the exact medians used to impute them."""

    features: list[str]
    medians: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, n_rows: int) -> Self:
        """Fit the imputer on training rows. Features with no observed values are dropped."""
        median_rows = collect_feature_rows(
            compute_training_medians(train_df, n_rows).select("feature", "median")
        )
        return cls(
            [row.feature for row in median_rows], [row.median for row in median_rows]
        )

    def values(self) -> Column:
        """Build an array from the `features` column with one value per known feature, imputing missing values."""
        return build_feature_array(self.features, self.medians)

    def n_known(self) -> Column:
        """Count the known features that have a value in the `features` column before imputation."""
        return F.size(F.array_compact(build_feature_array(self.features)))

    def rounded_values(self) -> Column:
        """Return `values` clipped to the finite float32 range and cast to single precision.

        The low-order bits of a variance depend on the merge order of partial aggregates, and must
        not change a tree split between runs.
        """

        def to_float32(value: Column) -> Column:
            return F.greatest(
                F.least(value, F.lit(_FLOAT_MAX)), F.lit(-_FLOAT_MAX)
            ).cast("float")

        # MLlib rejects an empty vector; with one constant feature it predicts the mean, as intended.
        return (
            F.transform(self.values(), to_float32)
            if self.features
            else F.array(F.lit(0.0))
        )

    def vector(self) -> Column:
        """Return `rounded_values` as a feature vector for tree models."""
        return array_to_vector(self.rounded_values())

    def matrix(
        self, train_df: DataFrame, n_rows: int, label: Column, *extra_columns: str
    ) -> DataFrame:
        """Build a checkpointed training DataFrame with `label`, `vector` and `extra_columns`.

        MLlib's resampling depends on partitioning and row order. Both are derived from the row keys
        alone, so a fit is reproducible on any cluster and for any input order.

        Imputation runs before the shuffle, so it is spread across all cores and the few large partitions
        sort only numeric values, without the feature names.
        """
        passthrough_columns = dict.fromkeys([*ROW_KEY, *extra_columns])
        return checkpoint_rows(
            train_df.select(
                *passthrough_columns,
                label.alias("label"),
                self.rounded_values().alias("values"),
            )
            .repartition(math.ceil(n_rows / ROWS_PER_PARTITION), *ROW_KEY)
            .sortWithinPartitions(*ROW_KEY)
            .select(
                *extra_columns,
                "label",
                array_to_vector(F.col("values")).alias("vector"),
            )
        )
