"""Test the features for each station's latest scorable day against the full feature table."""

import pytest
from pyspark.sql.functions import desc
from stationcast.operators import features
from stationcast.operators.daily import TEMP_EXTREMES, SUMMARY_MEASURES, aggregate_daily
from stationcast.operators.selection import take_first_n_per_key
from stationcast.sources import datasets
from tests.compare import assert_same_rows


@pytest.fixture
def days(spark):
    """Return three years of daily data with gaps, ending in a 20-day heatwave and an isolated day.

    Pressure is null on the last days for station 1, every July for station 2 and always for
    station 3.
    """
    ages = (
        spark.range(-3, 1100)
        .toDF("age")
        .filter("age = -3 OR age >= 0 AND age % 50 < 45")
    )
    return ages.crossJoin(spark.range(4)).selectExpr(
        "id AS station_id",
        "date_sub(DATE '2024-07-25', int(age)) AS date",
        "if(age < 20 OR age = 21, 36, 20) + sin(age) AS temp_max",
        "20 + cos(age) AS temp_min",
        "if(id = 1 AND age < 2 OR id = 2 AND month(date) = 7 OR id = 3, NULL, 1000 + sqrt(age + 3))"
        " AS pressure_mean",
    )


def get_latest_features_by_full_scan(daily_df):
    scorable_df = features.build_daily_features(daily_df).filter(
        features.has_history_features()
    )
    return take_first_n_per_key(scorable_df, ["station_id"], [desc("date")], 1).drop(
        "row_no", "target"
    )


def test_latest_features_include_long_heatwaves_normals_and_imputed_medians(days):
    latest_features = features.build_latest_features(days).toArrow()
    assert_same_rows(latest_features, get_latest_features_by_full_scan(days))
    assert latest_features["jours_canicule_consecutifs"].to_pylist() == [20] * 4
    assert latest_features["pressure_mean"].null_count == 1


@pytest.mark.parametrize("measures", [SUMMARY_MEASURES, TEMP_EXTREMES])
def test_latest_features_match_full_scan_on_edge_cases(spark, awkward_data, measures):
    daily_df = aggregate_daily(datasets.read_hourly(spark, awkward_data), measures)
    assert_same_rows(
        features.build_latest_features(daily_df),
        get_latest_features_by_full_scan(daily_df),
    )
