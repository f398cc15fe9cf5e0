"""Test distributed statistics against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stationcast.functions.statistics import pearson
from stationcast.operators import lagged
from stationcast.operators.correlation import compute_correlations
from stationcast.operators.distribution import (
    count_values,
    compute_exact_quantiles,
    estimate_kernel_density,
)
from stationcast.plans import exploration, quality
from tests.compare import values
from tests.weather import create_df, generate_readings


def compute_exact_kde(sample, grid):
    bandwidth = np.std(sample, ddof=1) * len(sample) ** -0.2
    distance = np.subtract.outer(np.asarray(grid), np.asarray(sample)) / bandwidth
    return np.exp(-(distance**2) / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)


@pytest.fixture(scope="module")
def dated(awkward_data) -> pd.DataFrame:
    readings = pd.read_parquet(f"{awkward_data}/hourly_weather.parquet").dropna(
        subset="date"
    )
    dt = readings.date.dt
    return readings.assign(annee=dt.year, heure=dt.hour, season=dt.month % 12 // 3 + 1)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6) | st.floats(0, 0.002) | st.just(1.5), min_size=1),
        min_size=8,
    )
)
def test_quantiles_are_exact(spark, groups):
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    counts = count_values(
        spark.createDataFrame(rows, "key INT, x DOUBLE"), ["key"], "x"
    )
    probabilities = {"lowest": 0, "tenth": 0.1, "median": 0.5, "highest": 1}
    result = (
        compute_exact_quantiles(counts, ["key"], probabilities)
        .orderBy("key")
        .select(*probabilities)
        .collect()
    )
    expected = [np.quantile(group, list(probabilities.values())) for group in groups]
    np.testing.assert_allclose(result, expected, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize(("merge_within", "tolerance"), [(0, 1e-9), (1 / 32, 1e-3)])
def test_density_matches_exact_kde_with_many_values_per_bucket(
    spark, merge_within, tolerance
):
    sample = np.random.default_rng(0).normal(25, 0.2, 3000)
    df = spark.createDataFrame(pd.DataFrame({"key": 1, "x": sample}))
    curve = estimate_kernel_density(
        count_values(df, ["key"], "x"), ["key"], merge_within=merge_within
    )
    grid, density = np.transpose(curve.select("point", "density").collect())
    np.testing.assert_allclose(density, compute_exact_kde(sample, grid), atol=tolerance)


def test_correlation_drops_nulls_pairwise(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 5.0, 0.1),
        (None, 9.0, 7.3),
        (7.0, None, 0.1),
    ]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE")
    pairs = [("a", "b"), ("a", "c")]
    result = compute_correlations(
        df.withColumn("station_id", lit(1).cast("long")), pairs
    )
    assert values(result, "pairs", "y") == [3, 4]
    assert values(result, "r", "y") == [pytest.approx(0.838628, abs=1e-6), None]


def test_positive_lag_uses_later_pressure(spark):
    rows = [
        row | {"surface_pressure": x, "temperature_2m": y}
        for row, x, y in zip(
            generate_readings(1, "2024-01-01", 1), [1, 2, 3, 4], [2, 1, 3, 4]
        )
    ]
    result = lagged.cross_correlate_pressure(create_df(spark, rows))
    assert values(result, "r", "lag_rows") == pytest.approx([0.8, 0.05, -0.5, -0.15])


def test_lags_can_exceed_partition_length(spark):
    rows = generate_readings(1, "2024-01-01", 15)
    rows[7]["cloud_cover"] = rows[30]["temperature_2m"] = None
    lags = [-25, 0, 1, 40]
    moments = lagged.compute_lagged_moments(
        create_df(spark, rows), ["cloud_cover"], lags, join_at_once=2
    )
    pandas_df = pd.DataFrame(rows)
    expected = [
        pandas_df.cloud_cover.shift(-lag).corr(pandas_df.temperature_2m) for lag in lags
    ]
    assert values(
        moments.select("lag_rows", pearson()), "r", "lag_rows"
    ) == pytest.approx(expected)


def test_approx_medians_are_within_one_percent_rank_error(spark, awkward_data, dated):
    groups = (
        dated.dropna(subset="temperature_2m")
        .groupby(["station_id", "heure"])
        .temperature_2m
    )
    rows = exploration.approx_hourly_medians(spark, awkward_data).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        sample = groups.get_group((row.station_id, row.heure))
        assert (row.readings, row.temp_mean) == (
            len(sample),
            pytest.approx(sample.mean()),
        )
        assert (
            max((sample < row.temp_median).mean(), (sample > row.temp_median).mean())
            <= 0.51
        )


def test_approx_quantiles_are_within_half_percent_rank_error(
    spark, awkward_data, dated
):
    groups = (
        dated.dropna(subset="temperature_2m")
        .groupby(["annee", "season"])
        .temperature_2m
    )
    rows = exploration.approx_network_season_quantiles(spark, awkward_data).collect()
    assert len(rows) == groups.ngroups
    for year, season, reading_count, min_temp, *estimates, max_temp in rows:
        sample = groups.get_group((year, season))
        assert (reading_count, min_temp, max_temp) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        for probability, estimate in zip(
            [0.05, 0.25, 0.5, 0.75, 0.95], estimates, strict=True
        ):
            assert (sample < estimate).mean() <= probability + 0.005
            assert (sample > estimate).mean() <= 1 - probability + 0.005


def test_approx_density_error_is_within_one_percent_of_peak(spark, awkward_data, dated):
    curves = exploration.approx_season_density(spark, awkward_data).toPandas()
    assert len(curves) == 400
    for season, curve in curves.groupby("season"):
        sample = dated[dated.season == season].dropna().temperature_2m
        expected = compute_exact_kde(sample, curve.temperature)
        assert set(curve.readings) == {len(sample)}
        np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())


def test_approx_coverage_is_within_five_percent(spark, awkward_data, dated):
    months = dated.groupby(dated.date.dt.to_period("M").dt.start_time.dt.date)
    rows = quality.approx_monthly_coverage(spark, awkward_data).collect()
    assert len(rows) == months.ngroups
    for month_start, reading_count, *estimates in rows:
        month_df = months.get_group(month_start)
        periods = [month_df.date.dt.to_period(unit) for unit in ("M", "D", "h")]
        distinct_counts = [
            month_df.groupby(["station_id", period]).ngroups for period in periods
        ]
        assert reading_count == len(month_df)
        assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=2)
