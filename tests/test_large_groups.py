"""Test that operators that mitigate skew by spreading hot keys across tasks return exact results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.operators.medians import (
    SMALL_GROUP_MAX_SIZE,
    compute_exact_medians,
    leave_one_out_median,
)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def fixed_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "50k")
    keys_df = spark.range(100)
    assert LookupTable.of(keys_df, ["id"]).fits_broadcast
    assert not LookupTable.of(
        keys_df.withColumn("text", F.repeat(F.lit("x"), 1_000)), ["id"]
    ).fits_broadcast


def test_salted_shuffle_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    skewed_df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    lookup = LookupTable.of(
        spark.range(20_000).selectExpr("id AS key", "id + 1 AS payload"), ["key"]
    )
    joined_df = lookup.attach(skewed_df, "left", slice_by=hash_salt("id"))
    assert max_partition_rows(joined_df) < 40_000 / 5
    has_expected_payload = F.col("payload").eqNullSafe(
        F.when(F.col("key") < 20_000, F.col("key") + 1)
    )
    assert joined_df.count() == joined_df.where(has_expected_payload).count() == 40_000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_medians_are_exact_for_all_group_sizes(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(0)
    sizes = (
        1,
        2,
        3,
        5,
        SMALL_GROUP_MAX_SIZE,
        SMALL_GROUP_MAX_SIZE + 1,
        SMALL_GROUP_MAX_SIZE + 2,
        300_000,
    )
    groups = [rng.normal(size=n) for n in sizes]
    groups += [
        np.array([1.0, 2, 3, 10]),
        np.repeat([0.0, 1.0], 15_000),
        rng.integers(0, 9, 50_001) / 2,
    ]
    table = pa.table(
        {
            "key": np.repeat(
                np.arange(len(groups)), [len(group) + 1 for group in groups]
            ),
            "value": pa.array(
                np.concatenate([np.r_[group, np.nan] for group in groups]),
                from_pandas=True,
            ),
        }
    )
    medians_df = compute_exact_medians(
        spark.createDataFrame(table), ["key"], hash_salt("value")
    )
    held_out_values = F.array_compact(
        F.concat("middle", F.array(F.lit(-99.0), F.lit(99.0)))
    )
    rows = medians_df.withColumn("removed", F.explode(held_out_values))
    rows = rows.withColumn("without", leave_one_out_median(F.col("removed"))).collect()

    assert {row.key for row in rows} == set(range(len(groups)))
    for row in rows:
        group = groups[row.key]
        remaining = np.delete(group, np.abs(group - row.removed).argmin())
        assert (row.n_values, row.median) == (len(group), np.median(group))
        assert row.without == (np.median(remaining) if remaining.size else None)
