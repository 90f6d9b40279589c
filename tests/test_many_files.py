"""Tests for reading a directory of many small files with few tasks."""

from pyspark.sql import functions as F

from driftgauge.functions.hash_sets import is_among


def test_hash_set_membership_is_exact(spark):
    for hashes in ([], list(range(-497, 500, 7))):
        matched_df = spark.range(-500, 500).where(is_among(F.col("id"), hashes))
        assert [row.id for row in matched_df.collect()] == hashes
