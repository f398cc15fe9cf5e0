"""Column names and schemas for the weather tables. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The logical key of a reading. Tables do not enforce uniqueness.
READING_KEY = ("station_id", "date")

# The hourly measures, in table column order.
MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "weather_code",
    "wind_speed_10m",
    "rain",
    "precipitation",
    "relative_humidity_2m",
    "cloud_cover",
    "surface_pressure",
    "dew_point_2m",
    "shortwave_radiation",
)

# The measures that are absent from a legacy table until it is migrated.
OPTIONAL_MEASURES = (
    "apparent_temperature",
    "precipitation",
    "surface_pressure",
    "dew_point_2m",
    "shortwave_radiation",
)

TEMPERATURE = "temperature_2m"
SEASONAL_MEAN = "moyenne_temperature_saison"


def _build_struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


MEASURE_ARRAYS_SCHEMA = _build_struct(
    **dict.fromkeys(MEASURES, ArrayType(DoubleType()))
)
TIME_AXIS_SCHEMA = _build_struct(
    start_s=LongType(), end_s=LongType(), step_s=LongType()
)

HOURLY_SCHEMA = _build_struct(
    station_id=LongType(),
    date=TimestampNTZType(),
    **{
        name: IntegerType() if name == "weather_code" else DoubleType()
        for name in MEASURES
    },
)

RESPONSE_SCHEMA = StructType(
    [
        *_build_struct(
            response_id=LongType(), station_id=LongType(), fetched_at=TimestampNTZType()
        ),
        *_build_struct(latitude=DoubleType(), longitude=DoubleType()),
        *TIME_AXIS_SCHEMA,
        *MEASURE_ARRAYS_SCHEMA,
    ]
)

LANDED_RESPONSE_SCHEMA = StructType(
    [
        *_build_struct(station_id=LongType(), fetched_s=LongType()),
        *TIME_AXIS_SCHEMA,
        *MEASURE_ARRAYS_SCHEMA,
    ]
)

LANDED_LINE_SCHEMA = _build_struct(
    line_id=LongType(), file_name=StringType(), body=StringType()
)

STATION_SCHEMA = _build_struct(
    station_id=LongType(),
    commune=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
