"""Test named queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pandas as pd
import pytest

from stationcast.plans import (
    climate,
    exploration,
    features,
    forecasting,
    loading,
    quality,
)
from stationcast.schema import MEASURES, RESPONSE_SCHEMA, STATION_SCHEMA
from tests.weather import write_parquet, parse_timestamp, make_reading, make_response

NON_NULL_MEASURES = dict.fromkeys(MEASURES[1:], 1)
STATION_ROWS = [
    {"station_id": 1, "commune": "Vale"},
    {"station_id": 9, "commune": "Hill"},
]
DIRTY_ROWS = [
    make_reading(1, "2023-12-31 23:00", 4.0, **NON_NULL_MEASURES),
    make_reading(1, "2024-01-02 05:00", math.nan),
    make_reading(1, "2024-01-03 05:00", 8.0),
    make_reading(1, "2024-01-03 05:00", 2.0),
    make_reading(1, "2024-01-03 05:00", 2.0),
    make_reading(1, None, 9.0),
    make_reading(2, None),
]
RESPONSES = [
    *[make_response(1, 1, "2025-12-31 23:00", 3, temperature_2m=[1.0, math.nan, 3.0])]
    * 2,
    make_response(2, 1, "2026-06-07 23:00", 2, rain=[0.5, 0.6]),
    make_response(3, 1, "2026-02-01", 2, temperature_2m=[1.0, 2.0], cloud_cover=[]),
    make_response(4, 1, "2026-02-01", 2),
    make_response(5, 1, "2026-02-01", 0, rain=[]),
]


def july(day: int, year: int = 2024) -> date:
    return date(year, 7, day)


def day(
    station: int, reading_date: date, min_temp: float, max_temp: float, **measures
) -> list[dict]:
    return [
        make_reading(station, f"{reading_date} 04:00", min_temp),
        make_reading(station, f"{reading_date} 15:00", max_temp, **measures),
    ]


# The climate normals for daily maximum temperature at station 1 on 1-4 July are 32, 36, 36 and 40.
HEATWAVE_ROWS = [
    *day(1, july(1, 2023), 10, 30),
    *day(1, july(1), 20, 34, rain=1.5),
    *day(1, july(2), 20, 36),
    *day(1, july(3), 20, 36, rain=2.0),
    *day(1, july(4), 18, 40),
    *day(2, july(2), 10, 36),
    *day(2, july(3), 19, 35),
    *day(2, july(4), 10, 36),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on readings and collects sorted rows, optionally selecting columns."""

    def run_query(query, readings: list[dict], *columns: str) -> list:
        write_parquet(tmp_path / "hourly_weather.parquet", readings)
        write_parquet(tmp_path / "stations.parquet", STATION_ROWS, STATION_SCHEMA)
        write_parquet(
            tmp_path / "archive_responses.parquet", RESPONSES, RESPONSE_SCHEMA
        )
        result_df = query(spark, str(tmp_path)).select(*columns or "*")
        return [
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            for row in result_df.orderBy(result_df.columns).collect()
        ]

    return run_query


def test_response_range_read(answer):
    assert answer(
        loading.response_range_read, [], "date", "temperature_2m", "rain"
    ) == [
        (parse_timestamp("2026-01-01 00:00"), None, None),
        (parse_timestamp("2026-01-01 01:00"), 3, None),
        (parse_timestamp("2026-06-07 23:00"), None, 0.5),
    ]


def test_response_validation(answer):
    assert answer(loading.response_validation, []) == [
        (1, 1, 2, "ok", 3, None, 31),
        (2, 1, 1, "ok", 2, None, 20),
        (3, 1, 1, "bad_length", 2, "cloud_cover", None),
        (4, 1, 1, "no_values", 2, None, None),
        (5, 1, 1, "bad_axis", None, None, None),
    ]


def test_missing_value_counts(answer):
    missing_counts = {"date": 1, "temperature_2m": 1} | dict.fromkeys(
        NON_NULL_MEASURES, 5
    )
    assert answer(quality.missing_value_counts, DIRTY_ROWS) == [
        *[(1, name, 6, missing_counts[name]) for name in sorted(missing_counts)],
        *[(2, name, 1, 1) for name in sorted(missing_counts)],
    ]


def test_station_coverage(answer):
    assert answer(quality.station_coverage, DIRTY_ROWS) == [
        (1, True, "Vale", 6, 1, date(2023, 12, 31), date(2024, 1, 3), 3, 1, 2),
        (2, False, None, 1, 1, None, None, 0, 0, 0),
        (9, True, "Hill", 0, 0, None, None, 0, 0, 0),
    ]


def test_archive_gaps(answer):
    assert answer(quality.archive_gaps, DIRTY_ROWS) == [
        (1, date(2024, 1, 1), date(2024, 1, 2), 2, 1)
    ]


def test_repeated_timestamps(answer):
    assert answer(quality.repeated_timestamps, DIRTY_ROWS) == [
        (1, parse_timestamp("2024-01-03 05:00"), 3, 2, 2, 8)
    ]


def test_first_readings(answer):
    rows = answer(
        quality.first_readings, DIRTY_ROWS, "station_id", "row_no", "temperature_2m"
    )
    assert rows == [
        (1, 1, 4),
        (1, 2, None),
        (1, 3, 2),
        (1, 4, 2),
        (1, 5, 8),
        (2, 1, None),
    ]


def test_exploratory_report(answer):
    assert answer(exploration.exploratory_report, DIRTY_ROWS) == [
        (1, 6, 52, 1, 4, 5, 4),
        (2, 1, 12, 0, 0, None, None),
    ]


def test_daily_means(answer):
    means = [
        row[1:]
        for row in answer(exploration.daily_means, DIRTY_ROWS, "date", *MEASURES[:2])
    ]
    assert means == [(4, 1), (None, None), (None, None), (4, None)]


def test_year_hour_profile(answer):
    expected = [(1, 2023, 23, 1, 4), (1, 2024, 5, 3, 4)]
    assert answer(exploration.year_hour_profile, DIRTY_ROWS) == expected


def test_calendar_features_count_weekdays_from_monday(answer):
    rows = [
        make_reading(1, None),
        make_reading(1, "2024-03-31 06:59"),
        make_reading(1, "2024-12-30 12:00"),
    ]
    assert [row[3:] for row in answer(exploration.calendar_features, rows)] == [
        (None,) * 9,
        (2024, 3, 91, 6, 6, 1, 0, 1, 0),
        (2024, 12, 365, 0, 12, 0, -1, 0, 1),
    ]


def test_hourly_profile_scaled(answer):
    temperatures = {
        "2023-07-01 00:00": 4,
        "2024-07-01 00:10": 13,
        "2024-07-02 00:00": 13,
    }
    temperatures |= {"2024-07-01 06:00": 15, "2024-07-01 12:00": 30}
    rows = [
        make_reading(1, time, value, wind_speed_10m=7.0)
        for time, value in temperatures.items()
    ]
    assert answer(exploration.hourly_profile_scaled, rows) == [
        (1, hour, scaled, None, None) for hour, scaled in [(0, 0), (6, 0.25), (12, 1)]
    ]


def test_season_quartiles_whiskers_use_extremes_within_iqr_fences(answer):
    # Q1 is 10 and Q3 is 14, so the 1.5 * IQR fences are 4 and 20.
    rows = [
        make_reading(1, "2024-07-01", temp, **NON_NULL_MEASURES)
        for temp in (3, 6, 10, 11, 12, 13, 14, 20, 21)
    ]
    assert answer(
        exploration.season_quartiles, [*rows, make_reading(1, "2024-07-01", 50)]
    ) == [(1, 3, "Été", 9, 10, 12, 14, 6, 20, 2)]


def test_holdout_anomalies(answer):
    holdout_rows = [
        make_reading(1, *r)
        for r in [("2025-07-01", 37), ("2025-07-09", 20), ("2026-07-01", 31)]
    ]
    assert answer(climate.holdout_anomalies, HEATWAVE_ROWS + holdout_rows) == [
        (1, july(1, 2025), 37, 2, 32, 5),
        (1, july(9, 2025), 20, 0, None, None),
        (1, july(1, 2026), 31, 2, 32, -1),
    ]


def test_heatwave_episodes_breaks_peak_ties_by_earliest_date(answer):
    assert answer(climate.heatwave_episodes, HEATWAVE_ROWS) == [
        (1, "Vale", july(1), july(3), 3, 36, july(2), 2 / 3),
        (2, None, july(3), july(3), 1, 35, july(3), 0),
    ]


def test_network_heat_extent_breaks_ties_by_lowest_station_id(answer):
    assert answer(climate.network_heat_extent, HEATWAVE_ROWS) == [
        (july(1, 2023), 1, 0, 0, -2, 30, 1),
        (july(1), 1, 1, 0, 2, 34, 1),
        (july(2), 2, 1, 2, 0, 36, 1),
        (july(3), 2, 2, 1, 0, 36, 1),
        (july(4), 2, 0, 2, 0, 40, 1),
    ]


def test_yearly_climate_summary(answer):
    assert answer(climate.yearly_climate_summary, HEATWAVE_ROWS) == [
        (1, 2023, 1, 20, 10, 30, july(1, 2023), -2, 0, 0, 0),
        (1, 2024, 4, 28, 18, 40, july(4), 0.5, 3, 3, 3.5),
        (2, 2024, 3, 73 / 3, 10, 36, july(2), 0, 1, 2, 0),
    ]


def test_wettest_three_days_breaks_ties_by_earliest_window(answer):
    rain_by_day = {1: 0.3, 2: 0.0, 3: 0.0, 4: 0.1, 5: 0.2, 6: None, 7: 50.0, 8: 50.0}
    rows = [
        make_reading(1, str(july(day_of_month)), rain=rain_mm)
        for day_of_month, rain_mm in rain_by_day.items()
    ]
    assert answer(climate.wettest_three_days, rows) == [(1, 2024, july(3), 0.3, 0.3)]


def test_dry_spells(answer):
    daily_values = {1: (20, 0), 2: (None, 0), 3: (26, 0), 4: (9, 0.1), 5: (30, 0)}
    daily_values |= {6: (9, None), 8: (None, 0)}
    rows = [
        make_reading(1, str(july(day_of_month)), temp, rain=rain_mm)
        for day_of_month, (temp, rain_mm) in daily_values.items()
    ]
    assert answer(climate.dry_spells, rows) == [
        (1, july(1), july(3), 3, 23),
        (1, july(5), july(5), 1, 30),
        (1, july(8), july(8), 1, None),
    ]


def test_winter_snow_and_frost(answer):
    rows = [
        make_reading(1, "2023-12-20", -5, precipitation=9, rain=0),
        make_reading(1, "2023-12-21", -1, precipitation=3, rain=1),
        make_reading(1, "2024-01-10", 0, precipitation=1, rain=2),
        make_reading(1, "2024-03-19", -2, precipitation=0.5, rain=0),
        make_reading(1, "2024-03-20", -5, precipitation=9, rain=0),
        make_reading(1, "2025-01-01", 3, rain=1),
    ]
    expected = [(1, 2024, 3, 2, 2, 2.5), (1, 2025, 1, 0, 0, None)]
    assert answer(climate.winter_snow_and_frost, rows) == expected


def test_fair_weather_odds(answer):
    daily_values = [
        (15, 0, 30),
        (30, 0, 5),
        (31, 0, 5),
        (20, 0.1, 5),
        (20, 0, 31),
        (20, None, 5),
    ]
    rows = [
        make_reading(
            1, str(july(day_of_month)), temp, rain=rain_mm, wind_speed_10m=wind_speed
        )
        for day_of_month, (temp, rain_mm, wind_speed) in enumerate(daily_values, 1)
    ]
    assert answer(climate.fair_weather_odds, rows) == [(1, 7, 5, 2, 0.4)]


def test_stuck_sensor_runs(answer):
    def make_constant_readings(
        day_of_month: int, value: float, hours: int = 4
    ) -> list[dict]:
        return [
            make_reading(1, f"{july(day_of_month)} 0{hour}:00", value)
            for hour in range(hours)
        ]

    rows = [
        *make_constant_readings(1, 7),
        *make_constant_readings(2, 7, 5),
        *make_constant_readings(3, 7),
        *make_constant_readings(4, 8),
        *make_constant_readings(5, 8),
        *make_constant_readings(6, 8, 3),
    ]
    assert answer(quality.stuck_sensor_runs, rows) == [
        (1, "temperature_2m", 7, july(1), july(3), 3, 13)
    ]


def test_implausible_value_counts(answer):
    rows = [
        make_reading(1, None, 61, relative_humidity_2m=100),
        make_reading(1, None, 10, relative_humidity_2m=101, dew_point_2m=10.1),
        make_reading(1, None, 10, dew_point_2m=10.2),
    ]
    counts = answer(quality.implausible_value_counts, rows, "rule", "checked", "broken")
    assert [row for row in counts if row[1]] == [
        ("dew_point_below_air", 2, 1),
        ("humidity_range", 2, 1),
        ("temperature_range", 3, 1),
    ]


def test_event_series_daily_features(answer, tmp_path):
    events = [
        ("a", parse_timestamp(str(july(day_of_month))), float(day_of_month))
        for day_of_month in (1, 2, 3, 4, 5, 6, 7, 9)
    ]
    events += [
        ("a", parse_timestamp("2024-07-07 12:00"), 14.0),
        (None, parse_timestamp("2024-07-01"), 1.0),
    ]
    events_pdf = pd.DataFrame(events, columns=["event_type", "ts", "value"])
    events_pdf.to_parquet(tmp_path / "events.parquet", coerce_timestamps="us")
    assert answer(features.event_series_daily_features, [])[5:] == [
        ("a", july(6), 6, 6, 6, 6, 14, 5, None),
        ("a", july(7), 14, 7, 10.5, 21, None, 6, 5),
        ("a", july(8), None, None, None, 0, 9, 14, None),
        ("a", july(9), 9, 9, 9, 9, None, None, None),
    ]


def test_baseline_forecast_errors(answer):
    # 8-13 July are valid samples. The last two form the test set: targets 13 and 17, normals 13 and 11.
    max_temps = dict.fromkeys(range(1, 13), 10) | {13: 13, 14: 17}
    rows = [
        make_reading(1, str(july(day_of_month)), value)
        for day_of_month, value in max_temps.items()
    ]
    assert answer(
        forecasting.baseline_forecast_errors, [*rows, make_reading(1, "2023-07-14", 5)]
    ) == [
        (1, "normal", 2, 3, math.sqrt(18)),
        (1, "persistence", 2, 3.5, math.sqrt(12.5)),
    ]


def test_additive_model_detects_changepoint_and_extrapolates_trend(spark, tmp_path):
    dates = pd.date_range("2018-01-01", "2023-12-31")
    years_since_changepoint = (
        ((dates - pd.Timestamp("2021-01-01")).days / 365.25).to_numpy().clip(0)
    )
    rows = [
        make_reading(1, str(reading_date), 10 + 2 * years)
        for reading_date, years in zip(dates, years_since_changepoint)
    ]
    write_parquet(tmp_path / "hourly_weather.parquet", rows)

    changepoints_pdf = (
        forecasting.additive_trend_changes(spark, str(tmp_path))
        .orderBy("date")
        .toPandas()
    )
    largest_change = changepoints_pdf.loc[
        (changepoints_pdf.slope_after - changepoints_pdf.slope_before).idxmax()
    ]
    assert abs((largest_change.date - date(2021, 1, 1)).days) < 70
    slopes = (
        changepoints_pdf.slope_before.iloc[0],
        changepoints_pdf.slope_after.iloc[-1],
    )
    assert slopes == pytest.approx((0, 2), abs=0.1)
    backtest_pdf = forecasting.additive_backtest(spark, str(tmp_path)).toPandas()
    assert sorted(backtest_pdf.lead_days) == list(range(1, 101))
    assert (backtest_pdf.yhat - backtest_pdf.actual).abs().max() < 0.1
