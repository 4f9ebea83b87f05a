"""Ingest payment, rental and film files, and upsert changes into the rentals table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_iso_timestamp, timestamp_literal
from starwright.sources.database_csv import read_database_csv
from starwright.sources.datasets import SCHEMAS
from starwright.sources.files import read_csv, read_gzip_parts
from starwright.sources.tables import Table, TableSpec
from starwright.sources.versioned import VersionedTable

RENTALS = TableSpec("rentals", SCHEMAS["rentals"], key=("rental_id",))
STAGING_RENTALS = TableSpec("staging_rentals", RENTALS.columns)
FILMS = TableSpec(
    "films",
    """
    film_id bigint, title string, description string, release_year int, language string,
    original_language string, rental_duration int, rental_rate decimal(4,2), length int,
    replacement_cost decimal(5,2), rating string, special_features array<string>,
    categories array<string>
    """,
)

# Payment and rental files contain only numbers and timestamps, so there are no multiline fields.
_CSV_DIALECT = {"separator": ";", "line_breaks": False}
_PAYMENT_FILE_COLUMNS = """
    payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2),
    payment_date string
"""


def read_payment_files(
    spark: SparkSession,
    payment_files: str,
    view: str = "payment",
    infer_schema: bool = False,
) -> DataFrame:
    """Read semicolon-delimited payments, parse ISO timestamps and register the temp view `view`."""
    schema = _PAYMENT_FILE_COLUMNS
    if infer_schema:
        # Keep the date as a string: schema inference would parse it in the session time zone.
        sample = read_csv(spark, payment_files, **_CSV_DIALECT)
        schema = sample.withColumn(
            "payment_date", F.lit(None).cast("string")
        ).schema.toDDL()
    raw = read_csv(spark, payment_files, schema, **_CSV_DIALECT)
    payments = raw.withColumn("payment_date", parse_iso_timestamp("payment_date"))
    payments.createOrReplaceTempView(view)
    return payments


def load_rental_parts(spark: SparkSession, prefix: str, warehouse: str) -> DataFrame:
    """Recreate `staging_rentals` from all gzip files whose path starts with `prefix`."""
    rentals = read_gzip_parts(spark, prefix, STAGING_RENTALS.columns, **_CSV_DIALECT)
    table = Table(spark, warehouse, STAGING_RENTALS)
    table.reset()
    table.append(rentals)
    return table.read()


def load_film_export(
    spark: SparkSession,
    export_files: str,
    warehouse: str,
    windows_line_ends: bool = False,
) -> DataFrame:
    """Recreate the compressed, columnar `films` table from the database's CSV export."""
    table = Table(spark, warehouse, FILMS)
    line_separator = "\r\n" if windows_line_ends else "\n"
    table.replace(read_database_csv(spark, export_files, FILMS.columns, line_separator))
    return table.read()


def merge_rentals(batch: DataFrame, warehouse: str, run_time: datetime) -> DataFrame:
    """Upsert new rentals and returns into `rentals` and return the updated table.

    Updated rows have `last_update` set to `run_time`; inserted rows keep their source value.
    """
    table = VersionedTable(batch.sparkSession, warehouse, RENTALS)
    table.upsert(batch, on_update={"last_update": timestamp_literal(run_time)})
    return table.read()
