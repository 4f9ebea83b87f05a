"""Entry points for the arrival jobs and reports.

Each reads from a data directory containing `arrivals`, `city_temperatures` and
`open_data_lines` (the packed small files).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.profiling import (
    drop_sparse_columns,
    profile_nulls,
    count_table_rows,
)
from starwright.plans.arrivals import (
    cleaning,
    codes,
    enrichment,
    geography,
    reports,
    snowflake,
    staging,
)
from starwright.runtime.scratch import new_scratch_path
from starwright.sources import catalog
from starwright.sources.datasets import read_table, read_tables

_ALL_TABLES = ("arrivals", "city_temperatures", "open_data_lines")


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrivals")


def _read_open_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "open_data_lines")


def stage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed, deduplicated arrival records, partitioned by year and month."""
    return staging.stage_arrivals(
        _read_arrivals(spark, data_dir), new_scratch_path(spark, "lake")
    )


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage US airports with their state and elevation."""
    records = cleaning.read_airport_records(_read_open_data_lines(spark, data_dir))
    return staging.stage_airports(records, new_scratch_path(spark, "lake"))


def stage_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the typed city demographics."""
    records = cleaning.read_demographic_records(_read_open_data_lines(spark, data_dir))
    return staging.stage_demographics(records, new_scratch_path(spark, "lake"))


def register_lake(
    spark: SparkSession, data_dir: str, database: str = "open_data"
) -> DataFrame:
    """Stage all four datasets, register them in the catalog, and list their columns."""
    lake_path = new_scratch_path(spark, "lake")
    staging.stage_all(*read_tables(spark, data_dir, *_ALL_TABLES), lake_path)
    return catalog.list_columns(
        spark, database, catalog.register_lake(spark, lake_path, database)
    )


def arrival_snowflake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the open data, load and validate the snowflake schema, and return table row counts."""
    arrivals, readings, lines = read_tables(spark, data_dir, *_ALL_TABLES)
    source_tables = snowflake.FACT_SOURCES.values()
    staged = staging.stage_all(
        arrivals, readings, lines, new_scratch_path(spark, "lake"), source_tables
    )
    return count_table_rows(
        snowflake.load_snowflake(staged, lines, new_scratch_path(spark, "snowflake"))
    )


def enriched_arrivals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arrivals enriched with the port's city, its monthly temperature and its population."""
    arrivals, readings, lines = read_tables(spark, data_dir, *_ALL_TABLES)
    lake_path = new_scratch_path(spark, "lake")
    staged = staging.stage_all(arrivals, readings, lines, lake_path, enrichment.SOURCES)
    enriched = enrichment.store_enriched_arrivals(
        staged, codes.ports(codes.read_codes(lines)), lake_path
    )
    enrichment_cols = (
        "port_city",
        "port_state",
        "average_temperature",
        "total_population",
        "foreign_born",
    )
    return enriched.select(
        "cicid", "i94yr", "i94mon", "i94port", "arrdate", *enrichment_cols
    )


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup tables for country, port, mode and state codes."""
    return codes.store_code_tables(
        _read_open_data_lines(spark, data_dir), new_scratch_path(spark, "lake")
    )


def dim_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports of entry with their city, state and a placeholder flag."""
    return codes.ports(codes.read_codes(_read_open_data_lines(spark, data_dir)))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country, state and city hierarchy from the place lists."""
    return geography.build_place_hierarchy(_read_open_data_lines(spark, data_dir))


def match_city_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each US city in the temperature data to a geocoded address and state."""
    readings, lines = read_tables(
        spark, data_dir, "city_temperatures", "open_data_lines"
    )
    cities = (
        readings.filter(F.col("country").isin(*cleaning.HOME_NAMES))
        .select("city")
        .distinct()
    )
    return geography.with_states(cities, geography.read_geocoder_responses(lines))


def temperature_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US measurement locations with their signed coordinates and state."""
    readings, lines = read_tables(
        spark, data_dir, "city_temperatures", "open_data_lines"
    )
    return cleaning.extract_measurement_locations(
        readings, geography.read_geocoder_responses(lines)
    )


def airport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's coordinates, flagging airports in the US and its territories."""
    return cleaning.airport_points(
        cleaning.read_airport_records(_read_open_data_lines(spark, data_dir))
    )


def arrival_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls per arrivals column, flagging those `arrivals_without_sparse_columns` drops."""
    return profile_nulls(_read_arrivals(spark, data_dir))


def arrivals_without_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals without the columns that are over 90% null."""
    return drop_sparse_columns(_read_arrivals(spark, data_dir))


def classify_visa_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visa type found in the arrivals, or flag it as unknown."""
    visa_types = codes.read_visa_types(_read_open_data_lines(spark, data_dir))
    return reports.classify_visa_types(_read_arrivals(spark, data_dir), visa_types)


def arrivals_by_occupation_and_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by occupation and visa type."""
    return reports.count_by_occupation_and_visa(_read_arrivals(spark, data_dir))


def arrivals_by_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by country of citizenship and by country of residence."""
    countries = codes.get_numeric_codes(
        codes.read_codes(_read_open_data_lines(spark, data_dir)), codes.COUNTRIES
    )
    return reports.count_by_origin_country(_read_arrivals(spark, data_dir), countries)


def arrival_count_statistics(
    spark: SparkSession,
    data_dir: str,
    dimensions: tuple[str, ...] = ("i94port", "visatype", "gender", "biryear"),
) -> DataFrame:
    """Summarize daily, monthly and yearly arrival counts for each value of each dimension."""
    return reports.compute_count_statistics(_read_arrivals(spark, data_dir), dimensions)


def airport_arrival_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily air arrival counts per US airport."""
    airports = cleaning.clean_airports(
        cleaning.read_airport_records(_read_open_data_lines(spark, data_dir))
    )
    return reports.compute_airport_statistics(_read_arrivals(spark, data_dir), airports)


def top_airline_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most visitors in each month, including ties."""
    return reports.get_top_airline_per_month(_read_arrivals(spark, data_dir))


def state_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly arrivals per state with its average temperature and city population."""
    arrivals, readings, lines = read_tables(spark, data_dir, *_ALL_TABLES)
    return reports.build_state_month_profile(
        cleaning.clean_arrivals(arrivals),
        cleaning.clean_temperatures(readings, geography.read_geocoder_responses(lines)),
        cleaning.clean_demographics(cleaning.read_demographic_records(lines)),
    )
