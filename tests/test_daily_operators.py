"""Test daily operators against hand-computed values and pandas."""

import random
from datetime import date

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import dayofmonth

from stationcast.operators import daily, features, quality
from stationcast.operators.heatwaves import with_streak
from stationcast.operators.imputation import impute_medians
from stationcast.operators.profiles import (
    sample_yearly_profiles,
    compute_year_hour_totals,
)
from stationcast.operators.selection import select_time_slices
from stationcast.operators.windows import rolling_mean
from stationcast.schema import STATION_SCHEMA
from tests.compare import values
from tests.weather import (
    create_daily_df,
    create_df,
    parse_timestamp,
    make_reading,
    generate_readings,
)


def test_day_without_readings_has_zero_sums_and_other_aggregates_null(spark):
    rows = [
        make_reading(1, "2024-01-01 23:00", 5.0, rain=1.5),
        make_reading(1, "2024-01-03", 7.0),
    ]
    daily_df = daily.summarize_days(create_df(spark, rows))
    assert values(daily_df, "temp_max") == [5.0, None, 7.0]
    assert values(daily_df, "rain_sum") == [1.5, 0.0, 0.0]


def test_rolling_mean_requires_full_window(spark):
    daily_df = create_daily_df(spark, x=[1, 2, 3, None, 5, 6, 7]).withColumn(
        "mean", rolling_mean("x", 3)
    )
    assert values(daily_df, "mean") == [None, None, 2, None, None, None, 6]


def test_streak_requires_strictly_exceeding_both_thresholds(spark):
    highs = [34, 35, 33, 34, 36, None, 34, 34]
    lows = [19, 20, 19, 18, 21, None, 19, 19]
    daily_df = with_streak(create_daily_df(spark, temp_max=highs, temp_min=lows))
    assert values(daily_df, "jours_canicule_consecutifs") == [1, 2, 0, 0, 1, 0, 1, 2]


def test_missing_day_resets_streak(spark):
    daily_df = create_daily_df(spark, temp_max=[34] * 4, temp_min=[19] * 4).where(
        dayofmonth("date") != 2
    )
    assert values(with_streak(daily_df), "jours_canicule_consecutifs") == [1, 1, 2]


def test_overall_median_is_computed_after_monthly_imputation(spark):
    january_df = create_daily_df(spark, "2024-01-28", x=[1, 3, None, None, 10])
    imputed_df = impute_medians(
        january_df.union(create_daily_df(spark, "2024-03-01", x=[None])), ["x"]
    )
    assert values(imputed_df, "x") == [1, 3, 2, 2, 10, 2]
    assert values(imputed_df, "filled_overall") == [0, 0, 0, 0, 0, 1]


def get_splits_by_day(spark, highs):
    daily_df = features.with_history_features(
        create_daily_df(spark, temp_max=highs, temp_min=highs)
    )
    return {
        row.date.day: row.split
        for row in features.split_by_time(daily_df).collect()
        if row.split
    }


def test_twenty_days_split_into_nine_train_and_three_test_rows(spark):
    expected = dict.fromkeys(range(8, 17), "train") | dict.fromkeys(
        range(17, 20), "test"
    )
    assert get_splits_by_day(spark, [1] * 20) == expected


def test_one_null_day_excludes_nine_days_from_splits(spark):
    assert sorted(get_splits_by_day(spark, [1] * 14 + [None] + [1] * 15)) == [
        *range(8, 14),
        *range(23, 30),
    ]


def test_alternate_years_are_sampled_by_position(spark):
    rows = [make_reading(1, f"{year}-05-01") for year in (2010, 2011, 2013, 2014, 2016)]
    totals = compute_year_hour_totals(create_df(spark, rows))
    assert values(sample_yearly_profiles(totals), "annee", "annee") == [
        2010,
        2013,
        2016,
    ]


def test_time_slice_bounds_are_inclusive(spark):
    slices = select_time_slices(
        create_df(spark, generate_readings(1, "2025-12-31", 10, step_hours=1))
    )
    assert dict(slices.groupBy("slice_name").count().collect()) == {
        "week": 168,
        "day": 25,
    }


def test_archive_requests_find_first_missing_hour(spark):
    gaps = {
        1: None,
        2: "2024-01-02 00:00",
        3: "2024-01-03 17:00",
        4: "2024-01-01 00:00",
    }
    rows = [
        row
        for station, gap in gaps.items()
        for row in generate_readings(station, "2023-12-31", 5, step_hours=1)
        if not gap or row["date"] != parse_timestamp(gap)
    ]
    rows.append(make_reading(3, "2024-01-03 17:00:00.5"))
    stations = create_df(
        spark, [{"station_id": n} for n in range(1, 6)], STATION_SCHEMA
    )
    requests_df = quality.plan_archive_requests(
        stations, create_df(spark, rows), date(2024, 1, 3), days_back=2
    )
    assert values(requests_df, "missing_hours", "station_id") == [0, 1, 1, 1, 72]
    expected_first_missing = [
        gap and parse_timestamp(gap) for gap in (*gaps.values(), "2024-01-01")
    ]
    assert values(requests_df, "first_missing", "station_id") == expected_first_missing


def test_cutoff_excludes_later_days_from_normals_and_medians(spark):
    earlier_df = create_daily_df(
        spark, "2023-01-01", temp_max=[4], temp_min=[0], pressure_mean=[990]
    )
    later_df = create_daily_df(
        spark, temp_max=[10, 20], temp_min=[0, 0], pressure_mean=[None, 1020]
    )
    features_df = features.build_daily_features(
        earlier_df.union(later_df), cutoff=date(2024, 1, 1)
    )
    row = features_df.where("date = '2024-01-01'").first()
    assert (row.normale_climatologique, row.ecart_normale, row.pressure_mean) == (
        4,
        6,
        990,
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**16), st.floats(0.05, 0.6))
def test_history_features_match_pandas_on_series_with_gaps(spark, seed, drop_rate):
    rng = random.Random(seed)
    rows = [
        row | {"temperature_2m": None} if rng.random() < drop_rate / 2 else row
        for row in generate_readings(1, "2024-02-01", 70)
        if rng.random() > drop_rate
    ]
    features_df = features.with_history_features(
        daily.summarize_days(create_df(spark, rows))
    ).orderBy("date")
    by_day = pd.DataFrame(rows).resample("D", on="date")
    daily_max = by_day.temperature_2m.max()
    expected = {
        "target": daily_max.shift(-1),
        "temp_max_lag5": daily_max.shift(5),
        "temp_max_rolling7": daily_max.rolling(7).mean(),
        "amplitude_lag1": (daily_max - by_day.temperature_2m.min()).shift(),
        "rain_sum": by_day.rain.sum(),
    }
    np.testing.assert_allclose(
        features_df.select(*expected).toPandas(), pd.DataFrame(expected), atol=1e-9
    )
