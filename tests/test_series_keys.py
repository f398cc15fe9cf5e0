"""Operators return the same results for a two-column composite key as for station_id."""

from functools import partial

import pytest

from stationcast.operators import correlation, daily, lagged, normals, profiles
from stationcast.operators.imputation import impute_medians
from tests.compare import assert_same_rows
from tests.weather import create_df, generate_readings

KEYS = ("coast", "height")
KEY_EXPRESSIONS = (
    "if(station_id = 3, 'west', 'east') AS coast",
    "int(station_id % 2) AS height",
)


def anomalies(readings, keys):
    return normals.with_anomaly(
        daily.aggregate_daily(readings, daily.TEMP_EXTREMES, keys), keys=keys
    )


def imputed(readings, keys):
    daily_df = daily.resample_daily(readings, daily.TEMP_EXTREMES, keys)
    return impute_medians(daily_df, ["temp_max"], keys=keys)


def scaled_profile(readings, keys):
    return profiles.compute_scaled_profile(
        profiles.compute_year_hour_totals(readings, keys), keys
    )


def medians(readings, keys):
    return profiles.compute_hourly_mean_median(
        profiles.count_temperatures_by_hour(readings, keys), keys
    )


OPERATORS = {
    "anomalies": anomalies,
    "imputed": imputed,
    "scaled_profile": scaled_profile,
    "medians": medians,
    "matrix": correlation.full_matrix,
    "ahead": lagged.correlate_ahead,
    "cross": partial(lagged.cross_correlate, columns=["rain"], lags=[1, 2]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_composite_key_gives_same_results_as_station_id(spark, name):
    start_dates = ("2023-05-01", "2024-05-03")
    rows = [
        row
        for station in (1, 2, 3)
        for start in start_dates
        for row in generate_readings(station, start, 9)
    ]
    readings = create_df(spark, rows)
    rekeyed_df = readings.selectExpr(*KEY_EXPRESSIONS, "* EXCEPT (station_id)")
    expected = OPERATORS[name](readings, keys=["station_id"])
    expected = expected.selectExpr(*KEY_EXPRESSIONS, "* EXCEPT (station_id)")
    assert_same_rows(OPERATORS[name](rekeyed_df, keys=KEYS), expected)
