"""Regression tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from driftgauge.operators.rollup import channel_days
from driftgauge.plans import (
    features,
    logger_health,
    measurements,
    sql,
    streams,
    training_data,
)
from driftgauge.plans.common import load_sensors
from driftgauge.sources import tables
from tests.comparison import assert_same_rows, run_sql

# Appears in the physical plan wherever a field is parsed as a number.
NUMBER_PATTERN = "[0-9]{1,99}"


@pytest.fixture
def explain(spark, small_tables, set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(plan, mode: str = "simple") -> str:
        plan(spark, small_tables).explain(mode=mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def executed(spark, set_conf):
    """Return a function that captures the physical plans of all queries run to build and collect a DataFrame."""
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    set_conf("spark.sql.ui.explainMode", "simple")
    set_conf("spark.sql.adaptive.enabled", "false")
    # Give every core an input split so lines are parsed in the scan stage, as they are for a large table.
    set_conf("spark.sql.files.openCostInBytes", "1")

    def capture_plans(build_df) -> str:
        start_ms = spark._jvm.System.currentTimeMillis()
        build_df().collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = spark._jsparkSession.sharedState().statusStore().executionsList()
        recent_queries = (
            queries.apply(index)
            for index in range(max(0, queries.size() - 100), queries.size())
        )
        return "\n".join(
            query.physicalPlanDescription()
            for query in recent_queries
            if query.submissionTime() >= start_ms
        )

    return capture_plans


@pytest.mark.parametrize(
    "plan", [features.daily_features_basic, features.daily_features_extended]
)
def test_lines_are_scanned_and_split_once_without_python_udfs(explain, plan):
    plan_text = explain(plan)
    (scan,) = (line for line in plan_text.splitlines() if "sensor_lines" in line)
    assert "received_at" not in scan
    assert plan_text.count("split(line_text") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "plan", [measurements.site_coverage, training_data.training_preview]
)
def test_temperatures_are_not_parsed_when_only_dates_are_needed(explain, plan):
    assert NUMBER_PATTERN in explain(features.daily_features_basic)
    assert NUMBER_PATTERN not in explain(plan)


def test_basic_features_skip_gradient_computation(explain):
    assert explain(features.daily_features_extended).count(NUMBER_PATTERN) == 2
    assert explain(features.daily_features_basic).count(NUMBER_PATTERN) == 1


def test_lines_are_not_shuffled_when_layouts_can_be_broadcast(
    spark, medium_tables, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "30k")
    assert not load_sensors(spark, medium_tables).catalog.fits_broadcast
    result_df = features.daily_features_extended(spark, medium_tables)
    result_df.explain()
    assert "_slice" not in capsys.readouterr().out
    assert_same_rows(
        result_df, run_sql(medium_tables, sql.load_statement("daily_features_extended"))
    )


def test_large_catalog_is_joined_by_file_and_block(explain, no_broadcast):
    plan_text = explain(features.daily_features_extended)
    assert "Broadcast" not in plan_text
    assert re.search(r"SortMergeJoin \[file_id#\w+, _slice#\w+\]", plan_text)


def test_generated_parser_is_within_jit_method_size_limit(explain, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(features.daily_features_extended, "codegen")
    )
    assert max(map(int, method_sizes)) < 8_000


def test_training_summary_scans_lines_once_for_both_presets(
    spark, small_tables, executed
):
    assert (
        executed(lambda: training_data.training_summary(spark, small_tables)).count(
            "sensor_lines"
        )
        == 1
    )


@pytest.mark.parametrize(
    "plan", [logger_health.logger_outages, logger_health.temperature_spikes]
)
def test_samples_are_shuffled_once_before_window_functions(
    spark, small_tables, executed, plan
):
    (window_plan,) = (
        text
        for text in executed(lambda: plan(spark, small_tables)).split("== Physical")
        if "AS run#" in text
    )
    assert window_plan.count("Exchange") == 1 and "Window" in window_plan


@pytest.mark.parametrize(
    "plan", [measurements.site_coverage, logger_health.approx_reporting_sites]
)
def test_reports_do_not_shuffle_raw_lines_when_layouts_can_be_broadcast(
    spark, medium_tables, set_conf, executed, plan
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "30k")
    plan_parts = (
        executed(lambda: plan(spark, medium_tables))
        .partition("split(line_text")[2]
        .partition("sensor_lines")
    )
    assert plan_parts[1] and "Exchange" not in plan_parts[0]


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_file_health,
        streams.stream_latest_profile,
        streams.stream_labelled_days,
    ],
)
def test_streams_join_raw_lines_by_file_and_block(
    spark, small_tables, no_broadcast, executed, plan
):
    parser_input_plan = executed(lambda: plan(spark, small_tables)).partition(
        "split(line_text"
    )[2]
    assert "_slice" in re.search(r"SortMergeJoin \[.*", parser_input_plan)[0]
