"""Compare every exact plan with its reference SQL on sample, edge-case, scrambled and empty inputs."""

from importlib.resources import files

import pytest

from driftgauge.cli import get_report_builders
from driftgauge.models.concurrency import map_concurrently
from driftgauge.plans import sql
from tests.comparison import assert_same_rows, run_sql

PLANS_WITH_SQL = sorted(
    name
    for name in get_report_builders()
    if files(sql).joinpath(f"{name}.sql").is_file()
)

# Together, these plans cover every type of lookup join.
PLANS_WITH_JOINS = [
    "daily_features_basic",
    "leave_one_out_medians",
    "logger_outages",
    "quality_control_job",
    "scoring_feature_coverage",
    "sheet_row_audit",
    "stream_file_health",
    "temperature_spikes",
]


def assert_plan_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        get_report_builders()[name](spark, data_dir),
        run_sql(data_dir, sql.load_statement(name)),
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(
    spark, name, small_tables, odd_tables, scrambled_tables, barren_tables
):
    data_dirs = [small_tables, odd_tables, scrambled_tables, barren_tables]
    map_concurrently(
        spark,
        lambda data_dir: assert_plan_matches_sql(spark, name, data_dir),
        data_dirs,
    )


@pytest.mark.parametrize("name", PLANS_WITH_JOINS)
def test_plan_matches_reference_sql_with_broadcast_disabled(
    spark, name, odd_tables, no_broadcast
):
    assert_plan_matches_sql(spark, name, odd_tables)
