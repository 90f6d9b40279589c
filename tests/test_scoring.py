"""Test that batch scoring matches MLlib predictions without calling each sub-forest once per row."""

import pytest
from pyspark.sql import functions as F

from driftgauge.config import ForestSettings
from driftgauge.models.forest import DepthModel
from driftgauge.operators.sheet import DEPTH_COLUMN


@pytest.fixture(scope="module")
def model(spark) -> DepthModel:
    key_exprs = "string(id) AS source_file", "1 AS slot", "date'2026-01-01' AS date"
    features_expr = (
        "map('a', double(id % 16), 'b', id % 7 * -1e-9, 'c', id % 5 * 1e12) AS features"
    )
    training_df = spark.range(60).selectExpr(
        *key_exprs, f"double(pmod(hash(id), 900)) / 7 AS {DEPTH_COLUMN}", features_expr
    )
    return DepthModel.fit(training_df, ForestSettings(n_trees=53, max_depth=6))


@pytest.fixture
def days(spark):
    """Return feature rows with nulls and with values on, between and beyond the split thresholds."""
    features_expr = "map('a', id % 37 / 2 - 1, 'b', if(id % 3 = 0, NULL, id % 8 * -1e-9), 'c', id % 11 * 5e11) AS features"
    return spark.range(0, 513, numPartitions=1).selectExpr("id", features_expr)


def test_predictions_match_mllib_exactly(model, days):
    scored_df = days.withColumn("vector", model.fill.vector())
    weighted_sum = 0
    for index, subforest in enumerate(model.groves):
        scored_df = subforest.transform(scored_df).withColumnRenamed(
            "prediction", f"grove_{index}"
        )
        weighted_sum += F.col(f"grove_{index}") * subforest.getNumTrees
    expected = dict(
        scored_df.select("id", model.depths.from_offset(weighted_sum / 53)).collect()
    )
    assert len(set(expected.values())) > 100
    assert dict(model.predict(days, "cm").select("id", "cm").collect()) == expected
    assert model.predict(days.where("id < 0"), "cm").collect() == []


def test_all_subforests_are_evaluated_in_one_udf_call_per_batch(model, days, capsys):
    model.score(days).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("map_zip_with") == 1
    assert "UDF(" not in plan and "Exchange" not in plan
