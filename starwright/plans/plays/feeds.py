"""Readers for the raw event and catalog files, plus constants and filters shared by all jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_digits
from starwright.functions.text import truncate_text
from starwright.operators.cleaning import map_text_columns
from starwright.sources.datasets import SCHEMAS
from starwright.sources.files import read_json
from starwright.sources.tables import TableSpec

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

# Columns that uniquely identify an event and define the sort order.
EVENT_ORDER = ("ts", "session_id", "item_in_session")

# Maximum length of text columns in the scheduled load's warehouse.
TEXT_WIDTH = 256

EVENTS = TableSpec("events", SCHEMAS["play_log"])
CATALOG = TableSpec("catalog", SCHEMAS["song_catalog"])


def to_camel_case(column: str) -> str:
    """Convert a column name to the camel case used in event files: `user_id` becomes `userId`."""
    first, *rest = column.split("_")
    return first + "".join(word.title() for word in rest)


def get_event_schema() -> str:
    """Return the declared schema of the event files as a DDL string."""
    return ", ".join(
        f"{to_camel_case(field.name)} {field.dataType.simpleString()}"
        for field in EVENTS.schema
    )


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the event log recursively from the JSON Lines files under `root`."""
    return read_json(spark, root, get_event_schema()).toDF(*EVENTS.schema.names)


def read_catalog(
    spark: SparkSession, root: str, infer_schema: bool = False
) -> DataFrame:
    """Read the song catalog, filling a missing `track_id` with the source file's stem."""
    records = read_json(spark, root, None if infer_schema else CATALOG.columns)

    def get_column_or_null(name: str) -> Column:
        return F.col(name) if name in records.columns else F.lit(None)

    columns = {
        field.name: get_column_or_null(field.name).cast(field.dataType)
        for field in CATALOG.schema
    }
    file_stem = F.substring_index("_metadata.file_name", ".", 1)
    columns["track_id"] = F.coalesce(columns["track_id"], file_stem)
    return records.select(*(column.alias(name) for name, column in columns.items()))


def plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays."""
    return events.filter(F.col("page") == PLAY_PAGE)


def with_numeric_user_id(events: DataFrame) -> DataFrame:
    """Parse `user_id` as a number, yielding null for logged-out visitors and malformed ids."""
    return events.withColumn("user_id", parse_digits("user_id"))


def filter_user_plays(events: DataFrame) -> DataFrame:
    """Return the plays that have a valid `user_id`, parsed as a number."""
    return with_numeric_user_id(plays(events)).filter("user_id IS NOT NULL")


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Convert blank strings to null and truncate long ones to the warehouse's column width."""
    return map_text_columns(df, lambda name: truncate_text(name, TEXT_WIDTH))
