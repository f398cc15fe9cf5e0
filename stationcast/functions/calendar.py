"""Column expressions for timestamps, seasons and cyclical encodings."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    dayofyear,
    element_at,
    expr,
    floor,
    format_string,
    hour,
    lit,
    month,
    sin,
    timestamp_add,
    weekday,
    when,
    year,
)

DAYS_PER_YEAR = 365.25

# Season labels displayed on the dashboard, from winter to autumn.
SEASON_NAMES = WINTER, SPRING, SUMMER, AUTUMN = ("Hiver", "Printemps", "Été", "Automne")

# The first day of each astronomical season, as month * 100 + day.
SPRING_START = 320
SUMMER_START = 621
AUTUMN_START = 922
WINTER_START = 1221

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def from_epoch(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a `TIMESTAMP_NTZ` in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD HH:MM:SS` string. Other formats and invalid dates return null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_day(time: Column | str) -> Column:
    """Encode the calendar day as month * 100 + day. 29 February gets a distinct value."""
    return month(time) * 100 + dayofmonth(time)


def month_day_label(mmdd: Column) -> Column:
    """Format a `month_day` value as `MM-DD`."""
    return format_string("%02d-%02d", floor(mmdd / 100), mmdd % 100)


def astronomical_season(time: Column | str) -> Column:
    """Return the season name, using the equinoxes and solstices as boundaries."""
    mmdd = month_day(time)
    return (
        when((mmdd < SPRING_START) | (mmdd >= WINTER_START), WINTER)
        .when(mmdd < SUMMER_START, SPRING)
        .when(mmdd < AUTUMN_START, SUMMER)
        .when(mmdd < WINTER_START, AUTUMN)
    )


def season_year(time: Column | str) -> Column:
    """Return the year the astronomical season ends, so a winter is not split across years."""
    return year(time) + (month_day(time) >= WINTER_START).cast("int")


def meteorological_season(time: Column | str) -> Column:
    """Return the season number: 1 (Dec-Feb), 2 (Mar-May), 3 (Jun-Aug) or 4 (Sep-Nov)."""
    return (month(time) % 12 / 3).cast("int") + 1


def season_name(season: Column) -> Column:
    """Return the label for a `meteorological_season` number."""
    return element_at(lit(list(SEASON_NAMES)), season)


def encode_cyclical(prefix: str, value: Column, period: float) -> dict[str, Column]:
    """Encode `value` as sine and cosine features that are continuous across period boundaries."""
    angle = value * (2 * math.pi) / period
    return {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}


def hourly_calendar_features(time: Column | str) -> dict[str, Column]:
    """Return calendar features for an hourly reading. Day of year is 1-based and Monday is 0."""
    return {
        "annee": year(time),
        "mois": month(time),
        "jour_annee": dayofyear(time),
        "jour_semaine": weekday(time),
        "heure": hour(time),
        **encode_cyclical("heure", hour(time), 24),
        **encode_cyclical("mois", month(time), 12),
    }


def daily_calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the daily calendar features used by the forest model."""
    return {
        **encode_cyclical("doy", dayofyear(day), DAYS_PER_YEAR),
        "month": month(day),
    }
