"""Load trip files as a full refresh or a monthly backfill."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.operators.checks import check_has_rows, enforce_checks
from starwright.runtime import filesystem
from starwright.sources.datasets import SCHEMAS
from starwright.sources.files import read_csv
from starwright.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)

TRIPS = TableSpec("trips", SCHEMAS["bike_trips"])
MONTHLY_TRIPS = TableSpec(
    "monthly_trips",
    f"{TRIPS.columns}, year int, month int",
    partition_by=("year", "month"),
    regroup=False,
)

_FILE_MONTH_PATTERN = r"(\d{4})/(?:month=)?(\d\d?)/[^/]+\z"


def read_trip_files(
    spark: SparkSession, trip_files: str | list[str], one_per_line: bool = False
) -> DataFrame:
    """Read trips from CSV files with a header. `one_per_line` makes the files splittable."""
    return read_csv(spark, trip_files, TRIPS.columns, line_breaks=not one_per_line)


def _read_validated(table: Table) -> DataFrame:
    df = table.read()
    enforce_checks(check_has_rows({table.spec.name: df}))
    return df


def reload_trips(trips: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite the `trips` table; raise `QualityError` if it is empty afterwards."""
    table = Table(trips.sparkSession, warehouse, TRIPS)
    table.replace(trips)
    return _read_validated(table)


def backfill_trips(
    spark: SparkSession,
    trip_files: str,
    warehouse: str,
    first_month: date,
    last_month: date,
    one_per_line: bool = False,
) -> DataFrame:
    """Backfill a range of months into `monthly_trips`, overwriting only those partitions.

    Input directories look like `2018/6` or `year=2018/month=6`, and only the requested ones are
    listed. Partition values come from the file path, so an out-of-range date in one month's file
    cannot overwrite another month, and an interrupted load is safe to rerun. Months without files
    are left unchanged. Raises `QualityError` if the table is empty after the load.
    Set `one_per_line` to make large files splittable if no station name contains a line break.
    """
    if month_start(first_month) > last_month:
        raise ValueError(f"The range from {first_month} to {last_month} holds no month")
    input_dirs, month = [], month_start(first_month)
    while month <= last_month:
        pattern = f"{{year=,}}{month.year}/{{month=,}}{{0,}}{month.month}"
        month_dirs = filesystem.glob_paths(spark, f"{trip_files}/{pattern}")
        if not month_dirs:
            log.warning(
                "No trip files for %d-%02d under %s",
                month.year,
                month.month,
                trip_files,
            )
        input_dirs += month_dirs
        month = month_start(month, 1)

    table = Table(spark, warehouse, MONTHLY_TRIPS)
    table.create()
    if input_dirs:
        partition_columns = {
            name: F.regexp_extract(
                "_metadata.file_path", _FILE_MONTH_PATTERN, group
            ).cast("int")
            for group, name in enumerate(MONTHLY_TRIPS.partition_by, 1)
        }
        trips = read_trip_files(spark, input_dirs, one_per_line)
        table.replace_partitions(trips.withColumns(partition_columns))
    return _read_validated(table)
