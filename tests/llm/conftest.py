"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from driftgauge.llm import buckets, joins


@pytest.fixture
def as_if_large(spark, set_conf, monkeypatch) -> Iterator[None]:
    """Force the large-corpus code paths: no broadcasts, salted keys, and many tiles and Arrow batches."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 5)
    monkeypatch.setattr(buckets, "_TILE_SIDE", 8)
    spark.conf.set(joins.MAX_BROADCAST_BYTES_KEY, "-1")
    yield
    spark.conf.unset(joins.MAX_BROADCAST_BYTES_KEY)
