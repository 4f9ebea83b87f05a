"""Staging layer of the data lake, with one directory of cleaned rows per dataset.

Arrivals are deduplicated, so each batch inserts only new records. The other datasets keep every
row, including duplicates from earlier batches. Passing a batch ID as `delivery` makes an append
idempotent across retries; file-based jobs derive the ID from a fingerprint of their input files.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.arrivals import cleaning
from starwright.plans.arrivals.geography import read_geocoder_responses
from starwright.runtime.filesystem import fingerprint
from starwright.runtime.parallel import run_concurrently
from starwright.sources.datasets import SCHEMAS
from starwright.sources.files import read_csv
from starwright.sources.packed import pack_files
from starwright.sources.sas import read_sas
from starwright.sources.tables import Table, TableSpec
from starwright.sources.warehouse import create_tables_as

ARRIVALS = "stage_arrivals"
AIRPORTS = "stage_airports"
DEMOGRAPHICS = "stage_demographics"
TEMPERATURES = "stage_temperatures"


def read_arrival_files(
    spark: SparkSession, sas_files: str, encoding: str | None = None
) -> DataFrame:
    """Read raw arrival records from a directory of monthly SAS files."""
    return read_sas(spark, sas_files, SCHEMAS["arrivals"], encoding)


def read_temperature_files(
    spark: SparkSession, temperature_files: str, one_per_line: bool = False
) -> DataFrame:
    """Read raw temperatures from CSV files with a header. `one_per_line` makes files splittable."""
    schema = SCHEMAS["city_temperatures"]
    return read_csv(spark, temperature_files, schema, line_breaks=not one_per_line)


def _append_batch(
    df: DataFrame, lake: str, table_name: str, delivery: str | None
) -> DataFrame:
    table = Table(df.sparkSession, lake, TableSpec.of(table_name, df))
    if delivery is None:
        table.append(df)
    else:
        table.append_delivery(df, delivery)
    return table.read()


def stage_arrivals(
    raw_arrivals: DataFrame,
    lake: str,
    dropped: Collection[str] = cleaning.UNINFORMATIVE_COLUMNS,
) -> DataFrame:
    """Insert new cleaned arrivals, partitioned by year and month, and return the staged table."""
    cleaned = cleaning.clean_arrivals(raw_arrivals, dropped)
    spec = TableSpec.of(
        ARRIVALS, cleaned, partition_by=("i94yr", "i94mon"), regroup=False
    )
    table = Table(raw_arrivals.sparkSession, lake, spec)
    table.insert_missing(cleaned)
    return table.read()


def stage_airports(
    records: DataFrame,
    lake: str,
    countries: Collection[str] = cleaning.HOME_CODES,
    delivery: str | None = None,
) -> DataFrame:
    """Append the cleaned airports for the given countries, and return the staged table."""
    return _append_batch(
        cleaning.clean_airports(records, countries), lake, AIRPORTS, delivery
    )


def stage_demographics(
    records: DataFrame, lake: str, delivery: str | None = None
) -> DataFrame:
    """Append the typed city demographics, and return the staged table."""
    return _append_batch(
        cleaning.clean_demographics(records), lake, DEMOGRAPHICS, delivery
    )


def stage_temperatures(
    readings: DataFrame,
    answers: DataFrame,
    lake: str,
    countries: Collection[str] = cleaning.HOME_NAMES,
    delivery: str | None = None,
) -> DataFrame:
    """Append the cleaned readings for the given countries, and return the staged table.

    Each reading's state is resolved from the geocoder responses in `answers`.
    """
    cleaned = cleaning.clean_temperatures(readings, answers, countries)
    return _append_batch(cleaned, lake, TEMPERATURES, delivery)


def load_temperatures(
    spark: SparkSession,
    temperature_files: str,
    lines: DataFrame,
    lake: str,
    countries: Collection[str] = cleaning.HOME_NAMES,
    one_per_line: bool = False,
) -> dict[str, DataFrame]:
    """Stage a batch of CSV readings and write its measurement locations to `temperature_places`.

    Staging drops the coordinates; `temperature_places` keeps them so states can be verified.
    """
    readings = read_temperature_files(spark, temperature_files, one_per_line)
    geocoder_responses = read_geocoder_responses(lines)
    locations = cleaning.extract_measurement_locations(
        readings, geocoder_responses, countries
    )
    batch_id = fingerprint(spark, temperature_files, *sorted(countries))
    staged, location_tables = run_concurrently(
        spark,
        partial(
            stage_temperatures, readings, geocoder_responses, lake, countries, batch_id
        ),
        partial(create_tables_as, spark, lake, temperature_places=locations),
    )
    return {TEMPERATURES: staged, **location_tables}


def stage_all(
    arrivals: DataFrame,
    readings: DataFrame,
    lines: DataFrame,
    lake: str,
    table_names: Collection[str] = (ARRIVALS, AIRPORTS, DEMOGRAPHICS, TEMPERATURES),
    deliveries: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Stage the datasets concurrently, reading airports and demographics from the packed files.

    `deliveries` maps table names to batch IDs.
    """

    def stage_table(table_name: str) -> DataFrame:
        batch_id = (deliveries or {}).get(table_name)
        if table_name == ARRIVALS:
            return stage_arrivals(arrivals, lake)
        if table_name == AIRPORTS:
            return stage_airports(
                cleaning.read_airport_records(lines), lake, delivery=batch_id
            )
        if table_name == DEMOGRAPHICS:
            return stage_demographics(
                cleaning.read_demographic_records(lines), lake, batch_id
            )
        if table_name == TEMPERATURES:
            return stage_temperatures(
                readings, read_geocoder_responses(lines), lake, delivery=batch_id
            )
        raise ValueError(f"The staging lake has no table {table_name}")

    staged = run_concurrently(
        lines.sparkSession,
        *(partial(stage_table, table_name) for table_name in table_names),
    )
    return dict(zip(table_names, staged))


def stage_files(
    spark: SparkSession,
    sas_files: str,
    temperature_files: str,
    small_files: str,
    lake: str,
    sas_encoding: str | None = None,
    one_per_line: bool = False,
) -> dict[str, DataFrame]:
    """Stage the open data from its source files: SAS arrivals, CSV readings and reference data.

    `small_files` is the directory with `airports.csv`, `demographics.csv` and `geocodes/`. Set
    `one_per_line` if no reading contains a line break, so large files can be split across tasks.
    """
    arrivals = read_arrival_files(spark, sas_files, sas_encoding)
    readings = read_temperature_files(spark, temperature_files, one_per_line)
    lines = pack_files(spark, small_files)
    batch_ids = {
        AIRPORTS: fingerprint(spark, f"{small_files}/airports.csv"),
        DEMOGRAPHICS: fingerprint(spark, f"{small_files}/demographics.csv"),
        TEMPERATURES: fingerprint(
            spark, temperature_files, *sorted(cleaning.HOME_NAMES)
        ),
    }
    return stage_all(arrivals, readings, lines, lake, deliveries=batch_ids)
