"""Document quality classifier: a small calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.labelled import labelled_sample
from driftgauge.llm.learning import MLPClassifier
from driftgauge.llm.random_indexing import (
    N_POOLED_FEATURES,
    pool_word_vectors,
    fit_word_vectors,
)
from driftgauge.llm.words import as_bytes, iter_chunk_slices


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the quality classifier.

    Attributes:
        max_training_rows: Maximum number of labelled documents to sample. Documents are not truncated.
        calibration_share: Fraction of the sample held out for temperature scaling.
        n_hidden: Number of units in the hidden layer.
        sparsity: Penalty that suppresses uninformative features, specified for 100 training rows and scaled
            by the inverse square root of the row count.
        seed: Random seed for weight initialisation and training order.
    """

    max_training_rows: int = 20_000
    calibration_share: float = 0.2
    n_hidden: int = 32
    sparsity: float = 0.02
    seed: int = 0


def _pool_embeddings(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            pool_word_vectors(as_bytes(texts[chunk]), vectors)
            for chunk in iter_chunk_slices(texts)
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size broadcast embedding table and a trained MLP. `network` is `None` if there were no labels."""

    vectors: Broadcast
    network: MLPClassifier | None

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, or 0.5 if there were no training labels.

        The score depends only on the full, untruncated text. Null is treated as empty text.
        """
        vectors, network = self.vectors, self.network
        if network is None:
            return F.lit(0.5)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(_pool_embeddings(texts, vectors.value))
            )

        return predict_quality(text.cast("binary"))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit word vectors on the full corpus, then train and calibrate the MLP on the rows from `labelled_sample`."""
    vectors = docs_df.sparkSession.sparkContext.broadcast(fit_word_vectors(docs_df))

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = N_POOLED_FEATURES * np.arange(len(texts) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, _pool_embeddings(texts, vectors.value).ravel()
        )

    sample_df = labelled_sample(docs_df, labels_df, settings.max_training_rows)
    table = sample_df.select(
        "key", "label", extract_features(F.col("text").cast("binary")).alias("inputs")
    ).toArrow()
    if not len(table):
        return QualityModel(vectors, None)
    table = table.sort_by("key")
    features = (
        pc.list_flatten(table["inputs"]).to_numpy().reshape(-1, N_POOLED_FEATURES)
    )
    labels = table["label"].to_numpy()
    n_train = len(table) - int(settings.calibration_share * len(table))
    sparsity = settings.sparsity * (100 / n_train) ** 0.5
    network = MLPClassifier.fit(
        features[:n_train], labels[:n_train], settings.n_hidden, sparsity, settings.seed
    )
    return QualityModel(
        vectors, network.calibrated(features[n_train:], labels[n_train:])
    )
