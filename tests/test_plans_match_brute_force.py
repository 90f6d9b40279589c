"""Compare iterative, approximate and dynamic-schema plans with NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from driftgauge.plans import features, logger_health, snowpack, sql
from tests.comparison import run_sql
from tests.drop_area import DropArea


@pytest.fixture(params=["odd_tables", "small_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, sql.prepend_shared_definitions(query)).to_pandas()


def assert_near_quantile(estimate: float, values, q: float) -> None:
    sorted_values = np.sort(values)
    min_rank = math.floor((q - 0.001) * len(sorted_values))
    max_rank = math.ceil((q + 0.001) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1] + 1e-9
    )


def test_sigma_clipping(spark, data_dir):
    rows = logger_health.sigma_clipped_channel_stats(spark, data_dir).collect()
    channels = run_reference_query(data_dir, "SELECT * FROM readings").groupby(
        ["source_file", "channel"]
    )["temp"]
    assert len(rows) == len(channels) and max(row.n_rounds for row in rows) > 1
    for row in rows:
        inliers = temps = channels.get_group(row[:2]).to_numpy()
        n_passes = 0
        while n_passes < 5 and len(inliers) > 1:
            is_inlier = (
                np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
            )
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
            n_passes = n_passes + 1
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
        expected = (
            len(temps),
            n_passes,
            len(inliers),
            inliers.mean(),
            stddev,
            inliers.min(),
            inliers.max(),
        )
        assert row[2:] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("max_passes", [1, 50])
def test_burial_regimes_match_reference_kmeans(spark, data_dir, max_passes):
    points = run_reference_query(
        data_dir,
        """SELECT source_file, channel, local_day, max(temp) - min(temp) AS daily_range
           FROM readings GROUP BY ALL HAVING count(*) >= 4 ORDER BY ALL""",
    )
    x, centroids, labels = (
        np.log1p(points["daily_range"].to_numpy()),
        np.array([0.0, 2.0]),
        None,
    )
    for _ in range(max_passes):
        previous_labels, labels = labels, np.abs(x[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [
                x[labels == k].mean() if (labels == k).any() else centroids[k]
                for k in (0, 1)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break

    rows = sorted(
        snowpack.burial_regime_clusters(spark, data_dir, max_passes).collect()
    )
    assert [row[:4] for row in rows] == list(points.itertuples(index=False, name=None))
    assert [row.regime for row in rows] == [
        ("damped", "exposed")[label] for label in labels
    ]
    np.testing.assert_allclose([row.centre for row in rows], centroids[labels])


def test_approximate_feature_medians(spark, data_dir):
    values = run_reference_query(
        data_dir, "FROM extended_features WHERE NOT is_auxiliary"
    ).groupby("feature")["value"]
    rows = features.approx_feature_medians(spark, data_dir).collect()
    assert {row.feature: row.n_values for row in rows} == values.count().to_dict()
    for row in rows:
        assert (row.approx_median is None) == (row.n_values == 0)
        if row.n_values:
            assert_near_quantile(
                row.approx_median, values.get_group(row.feature).dropna(), 0.5
            )


def test_approximate_temperature_quantiles(spark, data_dir):
    readings = run_reference_query(
        data_dir,
        "SELECT *, date_trunc('month', local_day)::DATE AS month FROM readings",
    )
    groups = readings.groupby(["height_m", "month"])["temp"]
    rows = snowpack.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        temps = groups.get_group((row.height_m, row.month))
        assert (row.n_readings, row.min_temp, row.max_temp) == (
            len(temps),
            temps.min(),
            temps.max(),
        )
        for estimate, q in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_near_quantile(estimate, temps, q)


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approximate_reporting_sites(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_counts = run_reference_query(
        data_dir,
        """SELECT period, count(*), count(DISTINCT site_key), count(DISTINCT (site_key, instant))
           FROM (SELECT *, unnest([local_day::VARCHAR, strftime(local_day, '%Y-%m'), 'all']) AS period
                 FROM samples WHERE site_key IS NOT NULL) GROUP BY period""",
    ).set_index("period")
    rows = logger_health.approx_reporting_sites(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_samples, *distinct_counts = exact_counts.loc[row.period]
        assert row.grain == {10: "day", 7: "month", 3: "all"}[len(row.period)]
        assert row.n_samples == n_samples
        assert [row.approx_sites, row.approx_site_instants] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_wide_table_matches_pivoted_long_table(spark, data_dir):
    long_pdf = run_reference_query(
        data_dir, "FROM extended_features WHERE NOT is_auxiliary"
    )
    expected_pdf = long_pdf.pivot(
        index=["source_file", "date"], columns="feature", values="value"
    )
    wide_pdf = features.wide_feature_table(spark, data_dir).toArrow().to_pandas()
    wide_pdf = (
        wide_pdf.drop(columns="site_id").set_index(["source_file", "date"]).sort_index()
    )
    pd.testing.assert_frame_equal(wide_pdf, expected_pdf, check_names=False)


def test_channels_differing_only_in_case_get_separate_columns(spark, tmp_path):
    area = DropArea()
    area.add_file("site_1.csv", "timestamp,1 N m,1 n m", "2025-12-01 12:00,1,2")
    row = features.wide_feature_table(spark, area.write_tables(tmp_path)).first()
    assert (row["1 N m_mean"], row["1 n m_mean_2"]) == (1, 2)


@pytest.mark.parametrize(
    "plan",
    [
        features.approx_feature_medians,
        features.wide_feature_table,
        logger_health.approx_reporting_sites,
        logger_health.sigma_clipped_channel_stats,
        snowpack.approx_temperature_quantiles,
        snowpack.burial_regime_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, barren_tables, plan):
    assert plan(spark, barren_tables).collect() == []
