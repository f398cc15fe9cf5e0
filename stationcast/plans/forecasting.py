"""Daily maximum temperature forecasts, forecast exports and holdout evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationcast.jobs import dashboard, exports
from stationcast.models import additive, evaluation, rollout
from stationcast.models.forest import DEFAULT_FOREST, fit_to_earlier_days
from stationcast.models.trees import ForestSettings
from stationcast.models.trend import fit_trend_and_cycle
from stationcast.operators import daily, features
from stationcast.operators.heatwaves import get_forecast_alerts
from stationcast.operators.quality import with_commune
from stationcast.plans.trial import ScratchWorkspace
from stationcast.sources import datasets
from stationcast.sources.datasets import HOURLY, LEGACY, RESPONSES, location
from stationcast.sources.exports import ADDITIVE_FORECAST, FOREST_FORECAST
from stationcast.sources.scratch import materialize


def _load_daily_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.compute_daily_maxima(datasets.read_hourly(spark, data_dir))


def _load_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_daily_features(
        daily.aggregate_daily(
            datasets.read_hourly(spark, data_dir), daily.TEMP_EXTREMES
        )
    )


def _load_prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.prepare_readings(datasets.read_hourly(spark, data_dir))


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for two naive next-day baselines that any model should beat."""
    split_df = features.split_by_time(_load_temperature_features(spark, data_dir))
    return evaluation.baseline_errors(split_df)


def recursive_forecast_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days by mean reversion, using the same recursive rollout as the forest."""
    features_df = _load_temperature_features(spark, data_dir)
    forecast_df = rollout.forecast_mean_reversion(features_df)
    dashboard_cols = [
        column.alias(name) for name, column in rollout.dashboard_fields().items()
    ]
    return forecast_df.select("station_id", "step", "date", *dashboard_cols)


def forest_holdout_predictions(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Predict each holdout day's next-day maximum with one forest trained on all earlier days."""
    features_df = _load_prepared_readings(spark, data_dir)
    predictions_df = evaluation.holdout_predictions(
        features_df, fit_to_earlier_days(features_df, settings)
    )
    return predictions_df.select(
        "station_id", "date", "temp_max", "target", "prediction"
    )


def forest_holdout_errors(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute per-station holdout errors for the forest and the persistence baseline."""
    features_df = _load_prepared_readings(spark, data_dir)
    return evaluation.holdout_errors(
        features_df, fit_to_earlier_days(features_df, settings)
    )


def forest_top_features(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
    count: int = exports.TOP_FEATURES,
) -> DataFrame:
    """Return the forest's top `count` features by importance (squared error reduction)."""
    forest = fit_to_earlier_days(_load_prepared_readings(spark, data_dir), settings)
    return evaluation.ranked_features(spark, forest).filter(
        col("importance_rank") <= count
    )


def station_forests(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train a separate forest for each station and return the holdout errors."""
    return evaluation.own_forest_errors(
        _load_prepared_readings(spark, data_dir), settings
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute the forest's errors on five consecutive folds of each station's history."""
    return evaluation.cross_validate(
        _load_prepared_readings(spark, data_dir), settings=settings
    )


def forest_forecast_export(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Export each station's 90-day forest forecast and read the records back."""
    output_dir = ScratchWorkspace(spark).output
    exports.export_forest_forecast(
        spark, location(data_dir, HOURLY), output_dir, settings
    )
    return FOREST_FORECAST.read(spark, output_dir)


def legacy_forest_forecast(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run the forest forecast on an unmigrated legacy table, using the available features."""
    output_dir = ScratchWorkspace(spark).output
    report = exports.export_forest_forecast(
        spark, location(data_dir, LEGACY), output_dir, settings
    )
    forecast_df = FOREST_FORECAST.read(spark, output_dir)
    return forecast_df.withColumn("features_used", lit(report.features_used))


def forest_rollout_backtest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Backtest the forest forecast against the last 90 days of observations."""
    daily_df = daily.aggregate_daily(
        datasets.read_hourly(spark, data_dir), daily.SUMMARY_MEASURES
    )
    return evaluation.replay_rollout(daily_df, settings=settings)


def additive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's maxima into trend, yearly and weekly terms, to 100 days ahead."""
    maxima_df = materialize(_load_daily_maxima(spark, data_dir), "maxima")
    predictions_df = additive.predict_additive(additive.fit_additive(maxima_df))
    return daily.with_observed_max(predictions_df, maxima_df, "y").selectExpr(
        "station_id",
        "date AS ds",
        "y",
        "trend",
        "yearly",
        "weekly",
        *additive.INTERVAL_COLUMNS
    )


def additive_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's trend changepoints, with slopes in degrees per year."""
    return additive.trend_changes(
        additive.fit_additive(_load_daily_maxima(spark, data_dir))
    )


def additive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the additive forecast and its interval, holding out each station's last 100 days."""
    return evaluation.replay_additive(_load_daily_maxima(spark, data_dir))


def additive_forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station's 90-day additive forecast and read the records back."""
    output_dir = ScratchWorkspace(spark).output
    exports.export_additive_forecast(spark, location(data_dir, HOURLY), output_dir)
    return ADDITIVE_FORECAST.read(spark, output_dir)


def forecast_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each commune's forecast or its upper bound exceeds 35 °C."""
    alerts_df = get_forecast_alerts(
        exports.additive_records(datasets.read_hourly(spark, data_dir))
    )
    return with_commune(alerts_df, datasets.read_stations(spark, data_dir))


def forecast_model_comparison(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compare both models' 90-day forecasts with the climatology baseline, by horizon."""
    daily_df = daily.aggregate_daily(
        datasets.read_hourly(spark, data_dir), daily.SUMMARY_MEASURES
    )
    return evaluation.compare_forecasts(daily_df, settings=settings)


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's warming trend per decade and annual cycle amplitude."""
    return fit_trend_and_cycle(_load_daily_maxima(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run the full daily pipeline and summarize the stored and published data per station."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    source_path = location(data_dir, RESPONSES)
    target_paths = workspace.table, workspace.quarantine, workspace.output
    dashboard.refresh_dashboard(spark, source_path, *target_paths, settings)
    original_df = datasets.read_hourly(spark, data_dir)
    return dashboard.summarize_published_state(
        spark, workspace.table, workspace.output, original_df
    )


def dashboard_publish(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Publish every station's JSON files to their fixed paths and summarize each file."""
    output_dir = ScratchWorkspace(spark).output
    dashboard.publish_dashboard(spark, location(data_dir, HOURLY), output_dir, settings)
    return dashboard.summarize_published_files(spark, output_dir)
