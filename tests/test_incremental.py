"""Test that stored tables stay consistent with their inputs across retries, crashes and files that become invalid."""

import copy
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from driftgauge.config import ForestSettings
from driftgauge.jobs.backfill import FeatureBackfill
from driftgauge.plans import sql
from driftgauge.plans.common import load_sensors
from driftgauge.sources import tables
from tests import scenarios
from tests.comparison import assert_same_rows, run_sql
from tests.drop_area import DropArea

SMALL_FOREST = ForestSettings(n_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def area() -> DropArea:
    area = scenarios.make_snowy_network(n_sites=4)
    header = "timestamp,0.0 m,0.2 m"
    march_arrival = datetime(2026, 3, 5, tzinfo=UTC)
    old_line = "2025-06-01 12:00,1,2"
    labelled_line = "2025-12-22 12:00,3,4"
    area.add_file(
        "site_101_turns_bad.csv",
        header,
        old_line,
        labelled_line,
        ("2026-03-04 12:00,ERR,1", march_arrival),
    )
    area.add_file(
        "site_101_loses_time.csv",
        header,
        old_line,
        labelled_line,
        ("junk,1,1", march_arrival),
    )
    area.add_file(
        "site_102_meets_label.csv", header, old_line, (labelled_line, march_arrival)
    )
    area.add_file(
        "site_103_was_bad.csv",
        header,
        f"{old_line},surplus",
        (labelled_line, march_arrival),
    )
    return area


def write_snapshot_before(area: DropArea, cutoff: datetime | None, output_dir) -> str:
    snapshot = copy.copy(area)
    snapshot.lines = [
        line for line in area.lines if not cutoff or not line[3] or line[3] < cutoff
    ]
    return snapshot.write_tables(output_dir)


def test_backfill_resumes_without_reprocessing_months_or_rereading_lines(
    spark, area, tmp_path, crash_before_commit
):
    data_dir = area.write_tables(tmp_path / "all")
    table_path = str(tmp_path / "table")
    sensors = load_sensors(spark, data_dir)
    assert FeatureBackfill(spark, table_path).run(sensors, max_months=1) == [
        "2025-06-01"
    ]
    first_month_files = set(FeatureBackfill(spark, table_path).read().inputFiles())
    with crash_before_commit("features"):
        FeatureBackfill(spark, table_path).run(sensors)

    resumed = FeatureBackfill(spark, table_path)
    assert resumed.run(sensors.with_lines(sensors.lines.limit(0))) == [
        "2025-12-01",
        "2026-01-01",
        "2026-03-01",
    ]
    assert resumed.run(sensors) == []
    assert first_month_files < set(resumed.read().inputFiles())
    assert_same_rows(
        resumed.read(), run_sql(data_dir, sql.load_statement("daily_features_basic"))
    )
