"""Check features, labels and file outcomes against a small hand-computed example."""

from datetime import date

import pytest

from driftgauge.errors import TooManyFeaturesError
from driftgauge.operators import features as feature_operators
from driftgauge.plans import features, measurements, training_data
from tests import scenarios


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return scenarios.make_worked_example().write_tables(
        tmp_path_factory.mktemp("worked")
    )


def collect_by_day_and_feature(df) -> dict:
    return {(row.date.day, row.feature): row.value for row in df.collect()}


def test_extended_features_for_25_hour_day(spark, worked):
    values = collect_by_day_and_feature(features.daily_features_extended(spark, worked))
    stats_by_channel = {
        "-0.1 m": (1, 0, 2, 1),
        "0.0 m": (-3, -4, -2, 1),
        "0.2 m": (-8, -10, -6, 8),
    }
    expected = {
        f"{channel}_{name}": value
        for channel, stats in stats_by_channel.items()
        for name, value in zip(["mean", "min", "max", "var"], stats)
    }
    # Gradients are computed per sample; subtracting the daily means would give -5 instead of -5.5.
    expected |= {"grad_-0.1 m_to_0.0 m": -4, "grad_0.0 m_to_0.2 m": -5.5}
    assert {
        name: value for (day, name), value in values.items() if day == 3
    } == pytest.approx(expected)
    assert len(values) == 3 * len(expected)
    assert values[2, "0.2 m_var"] is None and values[4, "0.2 m_var"] is None


def test_basic_features_use_date_without_time_zone_conversion(spark, worked):
    values = collect_by_day_and_feature(features.daily_features_basic(spark, worked))
    assert len(values) == 2 * 9
    assert values[3, "0.2 m_mean"] == values[4, "0.2 m_mean"] == -9


def test_time_zone_is_configurable(spark, worked):
    values = collect_by_day_and_feature(
        features.daily_features_extended(spark, worked, zone="Asia/Tokyo")
    )
    assert {
        day: value for (day, name), value in values.items() if name == "0.0 m_mean"
    } == {3: -2, 4: -4}


def test_labels_use_first_row_per_site_and_dated_slots(spark, worked):
    assert sorted(map(tuple, measurements.depth_labels(spark, worked).collect())) == [
        ("12", 12, 1, date(2024, 11, 3), 10.0),
        ("12", 12, 4, date(2024, 12, 1), 20.5),
        ("7", 7, 1, date(2024, 11, 3), 0.0),
    ]


def test_one_row_is_enough_to_fit_but_not_to_validate(spark, worked):
    assert sorted(
        map(tuple, training_data.training_summary(spark, worked).collect())
    ) == [
        ("basic", 1, 0, 1, 1, 2, True, False),
        ("extended", 1, 0, 1, 1, 3, True, False),
    ]


def test_feature_limit_applies_only_to_models(spark, worked, monkeypatch):
    monkeypatch.setattr(feature_operators, "_NAMES_PER_PAGE", 3)
    spark.conf.set(feature_operators.MAX_FEATURES_KEY, "5")
    try:
        with pytest.raises(TooManyFeaturesError):
            training_data.imputed_training_matrix(spark, worked)
        assert training_data.training_set_extended(spark, worked).count() == 14
        assert training_data.feature_medians(spark, worked).count() == 14
        assert training_data.leave_one_out_medians(spark, worked).count() == 14
    finally:
        spark.conf.unset(feature_operators.MAX_FEATURES_KEY)
