"""Test that training rows are shuffled into a few large partitions as numeric values, without feature names."""

from hashlib import sha512

from pyspark.sql import functions as F

from driftgauge.models.fill import MedianImputer
from driftgauge.storage.workspace import checkpoint_rows
from tests.shuffles import total_shuffle_write_bytes


def test_feature_name_length_does_not_affect_shuffle_size(spark):
    def measure_shuffle_bytes(names: list[str]) -> int:
        keys_df = spark.range(2_000).selectExpr(
            "id", "string(id) AS source_file", "1 AS slot", "date'2026-01-01' AS date"
        )
        values = F.array_repeat(F.col("id").cast("double"), len(names))
        training_df = checkpoint_rows(
            keys_df.withColumn("features", F.map_from_arrays(F.lit(names), values))
        )
        return total_shuffle_write_bytes(
            spark,
            lambda: MedianImputer(names, [0.0] * len(names)).matrix(
                training_df, 2_000, F.lit(1.0)
            ),
        )

    short_names = [str(index) for index in range(20)]
    assert measure_shuffle_bytes(
        [sha512(name.encode()).hexdigest() for name in short_names]
    ) == measure_shuffle_bytes(short_names)
