import pytest
from pyspark.sql.functions import col

from stationcast.functions import calendar
from stationcast.functions.statistics import round_tenth
from tests.awkward_data import UNPARSEABLE_DATES
from tests.weather import parse_timestamp, to_epoch_seconds


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_astronomical_seasons_change_on_start_dates(spark):
    days = ["03-19", "03-20", "06-20", "06-21", "09-21", "09-22", "12-20", "12-21"]
    seasons = apply_column_function(
        spark, calendar.astronomical_season, [f"2023-{day}" for day in days] + [None]
    )
    assert seasons == [
        *"Hiver Printemps Printemps Été Été Automne Automne Hiver".split(),
        None,
    ]


def test_season_year_assigns_winter_to_its_end_year(spark):
    days = ["2023-12-20", "2023-12-21", "2024-02-29"]
    assert apply_column_function(spark, calendar.season_year, days) == [
        2023,
        2024,
        2024,
    ]


def test_meteorological_seasons_follow_month_boundaries(spark):
    days = [f"2024-{month:02}-01" for month in range(1, 13)]
    seasons = apply_column_function(spark, calendar.meteorological_season, days)
    assert seasons == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]


def test_parse_timestamp_requires_exact_format(spark):
    assert set(
        apply_column_function(spark, calendar.parse_timestamp, UNPARSEABLE_DATES)
    ) == {None}


@pytest.mark.parametrize("text", ["2024-03-31 02:30:00", "1969-12-31 23:00:00"])
def test_timestamps_ignore_session_time_zone(spark, text):
    assert apply_column_function(spark, calendar.parse_timestamp, [text]) == [
        parse_timestamp(text)
    ]
    assert apply_column_function(
        spark, calendar.from_epoch, [to_epoch_seconds(text)], "long"
    ) == [parse_timestamp(text)]


def test_round_tenth_rounds_half_to_even_and_avoids_negative_zero(spark):
    rounded = apply_column_function(
        spark, round_tenth, [0.25, 0.75, -0.04, 21.26], "double"
    )
    assert list(map(str, rounded)) == ["0.2", "0.8", "0.0", "21.3"]
