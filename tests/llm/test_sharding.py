"""Tests for k-d tree sharding: balance, tree structure, ties and edge cases."""

import random

import pytest
from pyspark.sql import functions as F

from driftgauge.llm.sharding import assign_shards
from tests.llm.corpus import has_python_operator, table, with_conflicting_columns

ROWS_SCHEMA = "doc_id long, x double, y double, n_bytes long"


def collect_shards(df, **options):
    result_df = assign_shards(
        df, [F.col("x"), F.col("y")], F.col("n_bytes"), F.col("doc_id"), **options
    )
    assert not has_python_operator(result_df)
    result_pdf = result_df.toArrow().to_pandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard")["slot"]
    )
    return result_pdf


def reference_shard_tree(rows, start_shard, end_shard, byte_offset, shard_bytes):
    if end_shard - start_shard == 1:
        return {row[0]: start_shard for row in rows}
    axis = max(
        (1, 2),
        key=lambda axis: max(row[axis] for row in rows)
        - min(row[axis] for row in rows),
    )
    rows, mid_shard = (
        sorted(rows, key=lambda row: row[axis]),
        (start_shard + end_shard) // 2,
    )
    cumulative_bytes = [
        byte_offset + sum(row[3] for row in rows[:i]) for i in range(len(rows) + 1)
    ]
    split_index = min(
        range(len(cumulative_bytes)),
        key=lambda i: abs(cumulative_bytes[i] - mid_shard * shard_bytes),
    )
    left = reference_shard_tree(
        rows[:split_index], start_shard, mid_shard, byte_offset, shard_bytes
    )
    return left | reference_shard_tree(
        rows[split_index:],
        mid_shard,
        end_shard,
        cumulative_bytes[split_index],
        shard_bytes,
    )


def test_matches_exact_weighted_median_tree(spark):
    rng = random.Random(3)
    xs, ys = (
        [0.0, *(float(value) for value in rng.sample(range(1, 9999), 398)), 9999.0]
        for _ in "xy"
    )
    rows = [(n, x, y, rng.randint(1, 5000)) for n, (x, y) in enumerate(zip(xs, ys))]
    total_bytes = sum(row[3] for row in rows)
    result_pdf = collect_shards(
        table(spark, ROWS_SCHEMA, rows), target_bytes=total_bytes // 6 + 1
    )
    assert dict(zip(result_pdf["doc_id"], result_pdf["shard"])) == reference_shard_tree(
        rows, 0, 6, 0, total_bytes / 6
    )


def test_splits_only_oversized_groups(spark):
    df = table(spark, ROWS_SCHEMA, [(n, 1.0, 1.0, 10) for n in range(6000)])
    df = df.withColumn(
        "copy_of",
        F.when(F.col("doc_id") < 2400, -1).otherwise(F.floor(F.col("doc_id") / 4)),
    )
    result_pdf = collect_shards(df, n_shards=4, group=F.col("copy_of"))
    assert (
        result_pdf.groupby("shard")["n_bytes"]
        .sum()
        .between(0.99 * 15_000, 1.01 * 15_000)
        .all()
    )
    shards_per_group = result_pdf.groupby("copy_of")["shard"].nunique()
    assert shards_per_group[-1] > 1 and (shards_per_group.drop(-1) == 1).all()
    repartitioned_pdf = collect_shards(
        df.repartition(5), n_shards=4, group=F.col("copy_of")
    )
    assert repartitioned_pdf.sort_values("doc_id", ignore_index=True).equals(
        result_pdf.sort_values("doc_id", ignore_index=True)
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (None, None, None, None),
        (1, float("nan"), float("inf"), 5),
        (2, 1.0, None, 5),
        (2, 1.0, None, 5),
        (3, -1e300, None, 10**12),
    ]
    df = with_conflicting_columns(table(spark, ROWS_SCHEMA, edge_case_rows))
    result_pdf = collect_shards(df.withColumn("shard", F.lit("old")), n_shards=7)
    assert list(result_pdf.columns) == [*df.columns, "shard", "slot"] and set(
        result_pdf["point"]
    ) == {"point"}
    assert len(result_pdf) == 5 and result_pdf["shard"].between(0, 6).all()
    assert result_pdf.query("doc_id == 2")["shard"].nunique() == 1


def test_string_dimensions_colocate_equal_values(spark):
    df = table(
        spark,
        "doc_id long, x string, y double, n_bytes long",
        [(n, "ab"[n % 2], None, 1) for n in range(40)],
    )
    assert collect_shards(df, n_shards=2).groupby("shard")["x"].nunique().tolist() == [
        1,
        1,
    ]


def test_empty_table_and_invalid_arguments(spark):
    assert collect_shards(table(spark, ROWS_SCHEMA, []), n_shards=3).empty
    with pytest.raises(ValueError):
        collect_shards(table(spark, ROWS_SCHEMA, []), n_shards=3, target_bytes=10)
