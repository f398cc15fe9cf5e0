"""Tests for the additive trend and seasonality model on synthetic signals and held-out days."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_date

from stationcast.models.additive import fit_additive, predict_additive, trend_changes
from stationcast.plans import forecasting
from tests.compare import values
from tests.weather import create_daily_df

YEARS = np.arange(8 * 365) / 365.25
TREND = 10 + 0.5 * YEARS - 1.5 * np.maximum(YEARS - 4, 0)
YEARLY = 9 * np.sin(2 * np.pi * YEARS) + np.cos(4 * np.pi * YEARS)
WEEKLY = 0.7 * np.sin(2 * np.pi * np.arange(len(YEARS)) / 7)


@pytest.fixture(scope="module")
def planted(spark):
    noise = np.random.default_rng(0).normal(size=len(YEARS))
    return create_daily_df(
        spark, "2016-01-01", temp_max=TREND + YEARLY + WEEKLY + noise
    )


def test_recovers_synthetic_components(planted):
    fitted_pdf = (
        predict_additive(fit_additive(planted)).orderBy("date").toPandas()[: len(YEARS)]
    )
    for name, expected in {"trend": TREND, "yearly": YEARLY, "weekly": WEEKLY}.items():
        np.testing.assert_allclose(fitted_pdf[name], expected, atol=0.3, err_msg=name)


def test_detects_synthetic_changepoint(planted):
    changepoints = trend_changes(fit_additive(planted)).orderBy("change_no").collect()
    largest_slope_drop = min(
        changepoints, key=lambda row: row.slope_after - row.slope_before
    )
    assert abs((largest_slope_drop.date - date(2020, 1, 1)).days) < 100
    assert changepoints[0].slope_before == pytest.approx(0.5, abs=0.1)
    assert changepoints[-1].slope_after == pytest.approx(-1.0, abs=0.1)
    assert [row.slope_after for row in changepoints[:-1]] == [
        row.slope_before for row in changepoints[1:]
    ]


def test_two_observations_give_bounded_forecast_with_wide_interval(spark):
    model = fit_additive(create_daily_df(spark, "2023-12-29", temp_max=[5, 15, None]))
    last_forecast = predict_additive(model, from_lead=100).first()
    assert last_forecast.date == date(2024, 4, 9)
    assert -10 < last_forecast.yhat < 40
    assert last_forecast.yhat_upper - last_forecast.yhat_lower > 10


def test_components_are_consistent_on_edge_case_data(spark, awkward_data):
    fitted_pdf = (
        forecasting.additive_components(spark, awkward_data).orderBy("ds").toPandas()
    )
    assert set(fitted_pdf.station_id) == {-8, 1, 2, 5, 7, 2**40}
    assert np.isfinite(fitted_pdf.drop(columns=["ds", "y"])).all(axis=None)
    assert fitted_pdf.yhat.between(fitted_pdf.yhat_lower, fitted_pdf.yhat_upper).all()
    np.testing.assert_allclose(
        fitted_pdf.yhat, fitted_pdf.trend + fitted_pdf.yearly + fitted_pdf.weekly
    )
    for _, station_pdf in fitted_pdf.groupby("station_id"):
        np.testing.assert_allclose(station_pdf.weekly[7:], station_pdf.weekly[:-7])
        np.testing.assert_allclose(np.diff(station_pdf.trend[-101:], 2), 0, atol=1e-9)

    long_history_pdf = fitted_pdf[fitted_pdf.station_id == 1].dropna()
    baseline_rmse = forecasting.seasonal_trend_fit(spark, awkward_data).first().rmse
    assert (
        0.7
        <= long_history_pdf.y.between(
            long_history_pdf.yhat_lower, long_history_pdf.yhat_upper
        ).mean()
        <= 0.9
    )
    assert (
        np.sqrt(((long_history_pdf.y - long_history_pdf.yhat) ** 2).mean())
        <= 1.05 * baseline_rmse
    )


def test_seasonal_trend_fit_matches_least_squares(spark, awkward_data):
    (fit,) = forecasting.seasonal_trend_fit(spark, awkward_data).collect()
    observed_df = (
        forecasting.additive_components(spark, awkward_data)
        .where("station_id = 1")
        .dropna()
    )
    epoch_days, y = np.transpose(observed_df.select(unix_date("ds"), "y").collect())
    t = np.append(epoch_days, epoch_days.max() + 100) / 365.25
    design_matrix = np.column_stack(
        [t**0, t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix[:-1], y)
    amplitude = np.hypot(*coefficients[2:])
    rmse = np.sqrt(rss / len(y))
    expected = (
        1,
        len(y),
        10 * coefficients[1],
        amplitude,
        rmse,
        design_matrix[-1] @ coefficients,
    )
    assert tuple(fit) == pytest.approx(expected, abs=1e-8)


def test_heat_alerts_match_forecast_export(spark, awkward_data):
    export_pdf = forecasting.additive_forecast_export(spark, awkward_data).toPandas()
    alerts = forecasting.forecast_heat_alerts(spark, awkward_data).collect()
    assert len(export_pdf) == 90 * len(alerts)
    assert any(row.worst_case_days for row in alerts)
    for row in alerts:
        station_pdf = export_pdf[export_pdf.station_id == row.station_id]
        risk_dates = station_pdf.date[station_pdf.tempMax_pire_cas > 35]
        assert (str(row.first_day), str(row.last_day)) == (
            station_pdf.date.min(),
            station_pdf.date.max(),
        )
        assert (row.forecast_peak, row.alert_days) == (
            station_pdf.tempMax.max(),
            (station_pdf.tempMax > 35).sum(),
        )
        assert row.worst_case_days == len(risk_dates)
        assert str(row.first_risk_day) == min(risk_dates, default="None")


def test_export_starts_eleven_days_after_last_dated_row(spark, awkward_data):
    export_df = forecasting.additive_forecast_export(spark, awkward_data)
    assert values(export_df.where("station_id = 2"), "date")[::89] == [
        "2024-05-06",
        "2024-08-03",
    ]
    mean_deviation_df = export_df.where("station_id = 1").agg(
        avg(F.abs(col("tempMax") - col("normale")))
    )
    assert mean_deviation_df.first()[0] < 2
