"""Test that quality control shuffles whole samples, which take far fewer rows than per-channel readings."""

from driftgauge.plans.logger_health import quality_control_job
from tests.drop_area import DropArea
from tests.shuffles import max_shuffle_write_rows


def test_individual_readings_are_not_shuffled(spark, tmp_path):
    area = DropArea()
    header = "timestamp," + ",".join(f"0.{level} m" for level in range(10))
    lines = (
        f"2025-12-01 {hour}:{minute}" + ",1" * 10
        for hour in range(12, 17)
        for minute in range(10, 30)
    )
    area.add_file("site_1.csv", header, *lines)
    data_dir, rows = area.write_tables(tmp_path), []
    assert (
        max_shuffle_write_rows(
            spark, lambda: rows.extend(quality_control_job(spark, data_dir).collect())
        )
        <= 200
    )
    assert len(rows) == 10
