"""Boundary tests for each exact report, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from driftgauge.jobs.site_series import build_site_depth_series
from driftgauge.models.forest import PREDICTION_COLUMN
from driftgauge.operators.sheet import DEPTH_COLUMN
from driftgauge.plans import (
    features,
    logger_health,
    measurements,
    snowpack,
    streams,
    training_data,
)
from tests.drop_area import DropArea

ONE_CHANNEL_HEADER = "timestamp,0.2 m"


def day(day_of_month: int) -> date:
    return date(2026, 1, day_of_month)


def local_hour_to_utc(day_of_month: int, hour: float = 0) -> datetime:
    """Convert a January day and hour in Alaska to UTC. Local midnight is 09:00 UTC."""
    return datetime(2026, 1, day_of_month, 9, tzinfo=UTC) + timedelta(hours=hour)


def line(timestamp: datetime, *temps) -> str:
    return ",".join(map(str, [timestamp.replace(tzinfo=None), *temps]))


def make_hourly_lines(day_of_month: int, *channels) -> list[str]:
    return [
        line(local_hour_to_utc(day_of_month, hour), *temps)
        for hour, temps in enumerate(zip(*channels))
    ]


def collect_sorted_tuples(df, columns: str) -> list[tuple]:
    rows = zip(*df.select(*columns.split()).toArrow().to_pydict().values())
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ),
        key=lambda row: row[:2],
    )


@pytest.fixture
def area() -> DropArea:
    return DropArea()


@pytest.fixture
def run(spark, area, tmp_path):
    return lambda plan, columns: collect_sorted_tuples(
        plan(spark, area.write_tables(tmp_path)), columns
    )


def test_outage_requires_gap_over_three_times_median(area, run):
    hours = [0, 1, 1, 2, 3, 4, 7, 10 + 1 / 3600, 72]
    area.add_file(
        "s1.csv",
        ONE_CHANNEL_HEADER,
        *(line(local_hour_to_utc(1, hour), 0) for hour in reversed(hours)),
    )
    outages = run(logger_health.logger_outages, "gap_seconds usual_seconds n_lost_days")
    assert outages == [(3 * 3600 + 1, 3600, 0), (62 * 3600 - 1, 3600, 2)]


def test_spike_differs_from_both_neighbours_by_over_twenty_degrees(area, run):
    area.add_file(
        "s1.csv",
        ONE_CHANNEL_HEADER,
        *make_hourly_lines(1, [50, 0, 0, 20, 0, 20.5, "", 0, 0, -21, 0, 0, 30, 10, 99]),
    )
    assert run(logger_health.temperature_spikes, "temp temp_before temp_after") == [
        (-21, 0, 0),
        (20.5, 0, 0),
    ]


def test_redelivered_block_is_not_a_clock_reset(area, run):
    timestamps = [
        "2025-11-01",
        "2025-12-15",
        "2025-11-01",
        "2025-11-02",
        "2025-12-16",
        "2000-01-01",
        "2000-01-02",
    ]
    area.add_file(
        "s1.csv", ONE_CHANNEL_HEADER, *timestamps, "2026-01-05", "2000-01-01 01:00"
    )
    area.add_file(
        "s2.csv",
        ONE_CHANNEL_HEADER,
        "2026-01-31",
        "2026-01-01",
        "2026-01-31",
        "2025-12-31 12:00",
    )
    resets = run(logger_health.clock_resets, "source_file instant")
    assert [
        (source_file, f"{timestamp:%F %H}") for source_file, timestamp in resets
    ] == [
        ("s1.csv", "2000-01-01 00"),
        ("s1.csv", "2000-01-01 01"),
        ("s2.csv", "2025-12-31 12"),
    ]


def test_sensor_is_stuck_only_when_a_lower_sensor_varies(area, run):
    constant, varying = [3] * 4, [0, 1.5, 0, 0]
    days = [
        (varying, varying, constant),
        (constant, varying, constant),
        ([0, 1, 0, 0], constant, constant),
        (varying, varying, [3, 3, 3, ""]),
    ]
    area.add_file(
        "s1.csv",
        "timestamp,0.0 m,0.2 m,0.20 m",
        *(
            text
            for n, channels in enumerate(days, 1)
            for text in make_hourly_lines(n, *channels)
        ),
    )
    assert run(logger_health.stuck_sensors, "channel n_days first_day") == [
        ("0.20 m", 1, day(1))
    ]


def test_quality_control_assigns_first_matching_flag(spark, area, tmp_path):
    lines = make_hourly_lines(1, [0, 85, 2, 30, 1], [7] * 5)
    area.add_file(
        "s1.csv",
        "timestamp,0.0 m,0.2 m",
        *lines,
        *lines[:2],
        "2000-01-01 12:00,85,ERR",
        "junk,1,1",
    )
    for _ in range(2):
        stats_df = logger_health.quality_control_job(
            spark, area.write_tables(tmp_path), f"{tmp_path}/out"
        )
    assert collect_sorted_tuples(stats_df, " ".join(stats_df.columns[1:])) == [
        (date(2000, 1, 1), "0.0 m", 1, 1, 0, 0, 0, 0, 0, None, None, None, None),
        (day(1), "0.0 m", 7, 0, 2, 1, 0, 1, 3, 1, 0, 2, 1),
        (day(1), "0.2 m", 7, 0, 0, 2, 5, 0, 0, None, None, None, None),
    ]
    flagged_readings = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/flagged_readings").where(
            "channel = '0.0 m'"
        ),
        "line_no flag",
    )
    assert flagged_readings == [
        (5, "fault_code"),
        (11, "spike"),
        (17, "repeat"),
        (20, "fault_code"),
        (23, "reset"),
    ]


def test_tie_breaking_between_duplicate_readings(area, run):
    area.add_file(
        "a1.csv",
        ONE_CHANNEL_HEADER,
        (line(local_hour_to_utc(1), 1), local_hour_to_utc(5)),
        line(local_hour_to_utc(1, 1), 9),
    )
    area.add_file(
        "b1.csv",
        ONE_CHANNEL_HEADER,
        (line(local_hour_to_utc(1), 2), local_hour_to_utc(4)),
        line(local_hour_to_utc(1, 1), 4),
        line(local_hour_to_utc(1, 1), 3),
        line(local_hour_to_utc(2), "NA"),
    )
    assert run(streams.stream_latest_profile, "instant temp source_file") == [
        (local_hour_to_utc(1, 1), 3, "b1.csv")
    ]
    assert run(
        snowpack.site_daily_profile, "n_readings n_dropped n_conflicts mean_temp"
    ) == [(2, 3, 2, 2)]


def test_nearest_day_tie_resolves_to_earlier_day(area, run):
    area.add_sheet_row(None, [str(day(n)) for n in (1, 2, 4, 5)])
    area.add_sheet_row("1", ["0"] * 4)
    area.add_file(
        "s1.csv",
        ONE_CHANNEL_HEADER,
        line(local_hour_to_utc(2), 0),
        *make_hourly_lines(6, [0, 0]),
    )
    assert run(measurements.label_nearest_day, "slot offset_days n_samples") == [
        (1, 1, 1),
        (2, 0, 1),
        (3, -2, 1),
        (4, 1, 2),
    ]


def test_slots_sharing_a_date_both_join_to_its_readings(area, run):
    area.add_sheet_row(None, [str(day(2))] * 2)
    area.add_sheet_row("1", ["5", "0"])
    area.add_file(
        "s1.csv",
        ONE_CHANNEL_HEADER,
        line(local_hour_to_utc(2, -1), 9),
        *make_hourly_lines(2, [1, 2, "ERR"]),
        line(local_hour_to_utc(3), 9),
    )
    assert run(
        streams.stream_labelled_days, f"slot {DEPTH_COLUMN} n_readings mean_temp"
    ) == [(1, 5, 2, 1.5), (2, 0, 2, 1.5)]


def test_monitor_glitch_is_not_classified_as_typo(area, run):
    area.add_sheet_row(None, [str(day(n)) for n in (1, 2, 3)])
    area.add_sheet_row("glitch", ["30", "32", "36"], ["31", "232", "35"])
    area.add_sheet_row("typo", ["30", "132", "36"], ["31", "34", "35"])
    area.add_sheet_row("not a metre", ["30", "92", "36"], ["31", "34", "35"])
    area.add_sheet_row("alone", ["130"], ["30"])
    area.add_sheet_row("just within", ["80", "30"], ["30", "30"])
    assert run(
        measurements.suspect_measurements, "site_key nearby_cm suspect suggested_cm"
    ) == [
        ("alone", None, "unknown", None),
        ("glitch", 33, "monitor", None),
        ("not a metre", 33, "label", None),
        ("typo", 33, "label", 32),
    ]


def test_measurement_sheet_reports(area, run):
    area.add_sheet_row(None, [str(day(1)), str(day(2)), "undated"])
    area.add_sheet_row("1", ["0", None, "9"], ["-2"])
    area.add_sheet_row("1", ["1", "5"])
    area.add_sheet_row("2", ["10"], ["14"])
    area.add_sheet_row("3", ["deep"])
    area.add_sheet_row("5", [None, "7"])
    for site in (1, 2, 3, 4):
        area.add_file(
            f"s{site}.csv", ONE_CHANNEL_HEADER, line(local_hour_to_utc(site), 0)
        )
    audit = run(
        measurements.sheet_row_audit, "row_no status n_labels n_conflicts n_lost"
    )
    assert [row[1:] for row in audit[:3]] == [
        ("no_key", 0, 0, 0),
        ("ok", 1, 0, 0),
        ("repeated_key", 0, 1, 1),
    ]
    summary = run(
        measurements.slot_summary,
        "slot date n_numbers n_missing n_other n_snow_free median_cm",
    )
    assert summary[0] == (1, day(1), 2, 1, 1, 1, 5) and summary[2] == (
        3,
        None,
        1,
        3,
        0,
        0,
        9,
    )
    assert run(
        measurements.recorded_depth_metrics, "scope scope_key mae_cm bias_cm r2"
    )[:2] == [
        ("all", "all", 3, 1, 0.6),
        ("site", "1", 2, -2, None),
    ]
    assert run(
        measurements.recorded_vs_actual_points, "site_key floored_cm axis_min axis_max"
    )[0] == ("1", 0, -2, 14)
    statuses = [
        status for _, status in run(measurements.site_coverage, "site_key status")
    ]
    assert statuses == [
        "matched",
        "no_overlap",
        "no_labels",
        "not_in_sheet",
        "no_files",
    ]


def test_file_with_all_channels_dropped_is_still_scored(area, run):
    area.add_sheet_row(None, [str(day(1))])
    area.add_sheet_row("8", ["5"])
    area.add_file(
        "s8.csv",
        ONE_CHANNEL_HEADER,
        line(local_hour_to_utc(1), 1),
        line(local_hour_to_utc(2), "ERR"),
    )
    assert run(training_data.scoring_set_basic, "date feature value") == [
        (day(1), "site_id", 8),
        (day(2), "site_id", 8),
    ]


def test_snowpack_report_thresholds(area, run):
    first_day_lines = make_hourly_lines(
        1, [0, 1, 0, 1], [1, 5, 1, 5], [1.5, 9.5, 1.5, 9.5]
    )
    later_lines = [
        *make_hourly_lines(2, [0] * 4),
        *make_hourly_lines(3, [0, 0, 0, 1.25]),
        *make_hourly_lines(4, [2] * 4),
        *make_hourly_lines(5, [2] * 3),
    ]
    area.add_file(
        "s1.csv", "timestamp,0.0 m,0.2 m,0.6 m", *first_day_lines, *later_lines
    )
    assert run(
        snowpack.damped_range_depth, "air_range exposed_channel estimated_depth_cm"
    ) == [(8, "0.2 m", 10)]
    assert run(
        snowpack.steepest_gradient_layer, "n_layers lower_channel mean_gradient"
    ) == [(2, "0.0 m", 2.5)]
    assert run(snowpack.sensor_burial_spells, "start_day n_days mean_temp") == [
        (day(1), 2, 0.25),
        (day(4), 1, 2),
    ]


def test_site_series_interpolates_gaps_up_to_a_week_and_calibrates_to_measurements(
    spark,
):
    def make_daily_df(column: str, values: list[tuple[int, float]]):
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [{"site_key": "1", "date": day(n), column: v} for n, v in values]
            )
        )

    predictions_df = make_daily_df(
        PREDICTION_COLUMN, [(1, 8.0), (1, 12.0), (9, 18.0), (18, 30.0), (19, 1.0)]
    )
    series_df = build_site_depth_series(
        predictions_df,
        make_daily_df(DEPTH_COLUMN, [(2, 14.0), (2, 16.0), (12, 99.0), (18, 26.0)]),
    )
    rows_by_day = {
        row[0].day: row[1:]
        for row in collect_sorted_tuples(
            series_df, "date n_files model_cm measured_cm offset_cm depth_cm"
        )
    }
    assert list(rows_by_day) == [*range(1, 10), 18, 19]
    assert [rows_by_day[n] for n in (1, 2, 9, 18, 19)] == [
        (2, 10, None, 4, 14),
        (0, 11, 15, 4, 15),
        (1, 18, None, 0.5, 18.5),
        (1, 30, 26, -4, 26),
        (1, 1, None, -4, 0),
    ]
