"""Test that the site profile shuffles whole samples, which take far fewer rows than per-channel readings."""

from driftgauge.plans.snowpack import site_daily_profile
from tests.drop_area import DropArea
from tests.shuffles import max_shuffle_write_rows


def test_individual_readings_are_not_shuffled(spark, tmp_path):
    area = DropArea()
    header = "timestamp," + ",".join(f"0.{level} m" for level in range(10))
    lines = (
        f"2025-{month:02}-{day:02} 12:00" + ",1" * 10
        for month in range(1, 6)
        for day in range(1, 21)
    )
    area.add_file("site_1.csv", header, *lines)
    data_dir, rows = area.write_tables(tmp_path), []
    assert (
        max_shuffle_write_rows(
            spark, lambda: rows.extend(site_daily_profile(spark, data_dir).collect())
        )
        <= 100
    )
    assert len(rows) == 1_000
