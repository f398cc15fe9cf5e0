"""Test query plan properties that must hold when data is skewed toward one station or timestamp."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id
from stationcast.operators import lagged
from stationcast.operators.seasons import with_seasonal_mean
from stationcast.operators.selection import take_first_n_per_key, get_latest_readings
from stationcast.plans import climate, features, forecasting, loading, quality
from stationcast.sources.table import Table
from tests.compare import assert_same_rows, get_physical_plan, values
from tests.weather import make_reading


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows are duplicates of one reading."""
    ids_df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS n"
    )
    return ids_df.selectExpr(
        "n % 500 AS station_id",
        "timestampadd(HOUR, n div 500, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS date",
        "double(n % 37) AS temperature_2m",
    )


@pytest.fixture
def nothing_is_small(spark):
    """Lower Spark's size thresholds so that it plans small test data like a large table."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


def test_feature_table_uses_one_scan_and_two_shuffles(spark, small_data):
    plan = get_final_plan(features.forest_feature_table(spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_scan_prunes_unused_columns(spark, small_data):
    plan = get_final_plan(climate.heatwave_days(spark, small_data))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\w+", "", columns) == "station_id,date,temperature_2m"


def test_first_readings_applies_group_limit_before_shuffle(spark, small_data):
    before_shuffle = get_final_plan(quality.first_readings(spark, small_data)).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


def test_seasonal_mean_join_splits_skewed_partition(crowded, nothing_is_small):
    assert "skew=true" in get_final_plan(with_seasonal_mean(crowded))


def test_range_partitioning_spreads_duplicates_across_partitions(crowded):
    partition_sizes = (
        lagged.range_partition_readings(crowded, 8)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 60_000 / 5


def test_lagged_results_are_recomputed_after_shuffle_output_loss(spark, crowded):
    result = lagged.correlate_ahead(with_seasonal_mean(crowded))
    before = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == sorted(before)


def test_audit_scans_responses_once_and_pushes_down_archive_filters(
    spark, small_data, written_plans
):
    plans = get_physical_plan(
        loading.response_revision_audit(spark, small_data)
    ) + "".join(written_plans)
    assert plans.count("archive_responses.parquet") == 1
    (scan,) = re.findall("hourly_weather.parquet.*", plans)
    assert "GreaterThanOrEqual(station_id" in scan and "GreaterThanOrEqual(date" in scan


@pytest.mark.parametrize(
    "query",
    [
        forecasting.additive_components,
        forecasting.additive_backtest,
        forecasting.additive_forecast_export,
        forecasting.forecast_heat_alerts,
    ],
)
def test_additive_query_scans_archive_once(spark, awkward_data, written_plans, query):
    plans = get_physical_plan(query(spark, awkward_data)) + "".join(written_plans)
    assert plans.count("hourly_weather.parquet") == 1


def test_latest_readings_drops_outdated_rows_before_sort_and_keeps_ties(
    spark, monkeypatch
):
    readings = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "nullif(id % 7, 0) AS station_id",
        "timestampadd(HOUR, nullif(id % 1009, 5), TIMESTAMP_NTZ '2024-03-01 00:00:00') AS date",
        "double(nullif(id % 3, 0)) AS temperature_2m",
        "double(nullif(id % 11, 0)) AS rain",
    )
    before_first_sort = get_final_plan(get_latest_readings(readings)).rpartition(
        "Sort ["
    )[2]
    # NOTE: This string must match the name shown for _without_outdated in the plan.
    assert "_without_outdated" in before_first_sort
    monkeypatch.setattr("stationcast.operators.selection._COMPARED_BATCHES", 2)
    sort_order = [desc("date"), "temperature_2m", asc_nulls_last("rain")]
    valid_df = readings.dropna(subset=["date", "temperature_2m"])
    expected = take_first_n_per_key(valid_df, ["station_id"], sort_order, 1).drop(
        "row_no"
    )
    assert_same_rows(get_latest_readings(readings), expected)
