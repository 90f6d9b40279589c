"""Test that table updates are atomic and idempotent, and leave unrelated data unchanged."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftgauge.storage import aggregate_table
from driftgauge.storage.aggregate_table import AggregateTable, BatchId


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(part, key, value)"
    )


def test_aggregate_table_compacts_small_parts_and_removes_superseded_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(aggregate_table, "MAX_PARTS", 3)
    table = AggregateTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    (tmp_path / "v0-of-another-run").mkdir()
    for batch_number, n_keys in [(0, 5_000), (1, 1), (2, 1), (3, 1), (3, 1), (4, 2)]:
        table.add(
            BatchId("batch", batch_number),
            spark.range(n_keys, numPartitions=1).withColumn("n", F.lit(1).cast("long")),
        )
    assert [Path(folder).name[:2] for folder in table.live_folders()] == [
        "v0",
        "v3",
        "v4",
    ]
    assert len(table.superseded_folders()) == 4
    table.remove_superseded()
    assert table.superseded_folders() == ["v0-of-another-run"]
    assert dict(table.read().collect()) == dict.fromkeys(range(5_000), 1) | {0: 5, 1: 2}
