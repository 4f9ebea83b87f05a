"""Cast and clean the four raw datasets. Invalid values become null instead of dropping the row."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import from_sas_days, parse_compact_date
from starwright.functions.places import (
    US_TERRITORIES,
    parse_coordinate_pair,
    extract_region_state,
    parse_coordinate,
)
from starwright.functions.text import empty_to_null
from starwright.operators.cleaning import cast_columns
from starwright.plans.arrivals.geography import with_states
from starwright.sources.packed import parse_csv_header, parse_csv_records

# `count` is always 1; the others are almost always empty.
UNINFORMATIVE_COLUMNS = ("count", "entdepu", "occup", "insnum")
HOME_CODES = ("US",)
HOME_NAMES = ("United States",)

_INTEGER_COLUMN_TYPES = {
    **dict.fromkeys(("cicid", "admnum"), "bigint"),
    **dict.fromkeys(
        ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94visa"), "int"
    ),
    **dict.fromkeys(("i94bir", "biryear", "count"), "int"),
}
_AIRPORT_FIELDS = (
    "ident type name elevation_ft continent iso_country iso_region municipality iata_code "
    "coordinates"
).split()
_DEMOGRAPHIC_FIELDS = {
    "city": "string",
    "state": "string",
    "median_age": "double",
    "male_population": "int",
    "female_population": "int",
    "total_population": "int",
    "number_of_veterans": "int",
    "foreign_born": "int",
    "average_household_size": "double",
    "state_code": "string",
    "race": "string",
    "count": "int",
}


def clean_arrivals(
    raw_df: DataFrame, dropped: Collection[str] = UNINFORMATIVE_COLUMNS
) -> DataFrame:
    """Cast integer columns, parse dates, remove the `dropped` columns and deduplicate arrivals."""
    date_cols = {
        "arrdate": from_sas_days("arrdate"),
        "depdate": from_sas_days("depdate"),
        "dtadfile": parse_compact_date("dtadfile", "yyyyMMdd"),
        "dtaddto": parse_compact_date("dtaddto", "MMddyyyy"),
    }
    return (
        cast_columns(raw_df, _INTEGER_COLUMN_TYPES)
        .withColumns(date_cols)
        .drop(*dropped)
        .distinct()
    )


def read_airport_records(lines_df: DataFrame, path: str = "airports.csv") -> DataFrame:
    """Parse the packed airport file into string columns, using its header for the field order."""
    header = parse_csv_header(lines_df, path) or _AIRPORT_FIELDS
    return parse_csv_records(lines_df, path, header, null_word="null").select(
        *_AIRPORT_FIELDS
    )


def clean_airports(
    raw_df: DataFrame, countries: Collection[str] = HOME_CODES
) -> DataFrame:
    """Filter airports to `countries` and derive `state` and an integer `elevation`."""
    filtered_df = raw_df.filter(F.col("iso_country").isin(*countries))
    derived_cols = {
        "state": extract_region_state("iso_region"),
        "elevation": F.col("elevation_ft"),
    }
    typed_df = cast_columns(filtered_df.withColumns(derived_cols), {"elevation": "int"})
    return typed_df.drop("elevation_ft", "continent")


def airport_points(airports_df: DataFrame) -> DataFrame:
    """Parse each airport's coordinates and flag whether it is in the US or a US territory."""
    longitude, latitude = parse_coordinate_pair("coordinates")
    is_us = F.col("iso_country").isin(*HOME_CODES, *US_TERRITORIES).eqNullSafe(True)
    return airports_df.select(
        "ident",
        "iso_country",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        is_us.alias("is_us"),
    )


def read_demographic_records(
    lines_df: DataFrame, path: str = "demographics.csv"
) -> DataFrame:
    """Parse the packed city demographics file into string columns."""
    fields = list(_DEMOGRAPHIC_FIELDS)
    return parse_csv_records(
        lines_df, path, fields, separator=";", null_word="null"
    ).select(*fields)


def clean_demographics(raw_df: DataFrame) -> DataFrame:
    """Rename the twelve demographic columns by position and cast them to their target types."""
    return cast_columns(raw_df.toDF(*_DEMOGRAPHIC_FIELDS), _DEMOGRAPHIC_FIELDS)


def _filter_geolocated_readings(
    readings_df: DataFrame, countries: Collection[str]
) -> DataFrame:
    coord_cols = ["latitude", "longitude"]
    filtered_df = readings_df.filter(F.col("country").isin(*countries))
    return filtered_df.withColumns(
        {name: parse_coordinate(name) for name in coord_cols}
    ).dropna(subset=coord_cols)


def extract_measurement_locations(
    readings_df: DataFrame,
    geocodes_df: DataFrame,
    countries: Collection[str] = HOME_NAMES,
) -> DataFrame:
    """Return the distinct temperature measurement locations, with signed coordinates and state."""
    locations_df = _filter_geolocated_readings(readings_df, countries).select(
        "city", "country", "latitude", "longitude"
    )
    return with_states(locations_df.distinct(), geocodes_df).drop("address")


def clean_temperatures(
    readings_df: DataFrame,
    geocodes_df: DataFrame,
    countries: Collection[str] = HOME_NAMES,
) -> DataFrame:
    """Filter to readings in `countries` with parseable coordinates and add each city's state."""
    return with_states(
        _filter_geolocated_readings(readings_df, countries), geocodes_df
    ).select(
        "dt",
        "average_temperature",
        "average_temperature_uncertainty",
        empty_to_null("city").alias("city"),
        "state",
        "country",
    )
