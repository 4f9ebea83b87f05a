"""Consolidate daily event CSV files into a narrow, fully quoted listening extract."""

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.text import empty_to_null
from starwright.operators.cleaning import drop_missing_keys, map_text_columns
from starwright.plans.plays import feeds
from starwright.sources.files import read_csv, write_csv
from starwright.sources.tables import TableSpec, claim_for_overwrite, table_path

EXTRACT = TableSpec(
    "listens",
    """
    artist string, first_name string, gender string, item_in_session int, last_name string,
    length double, level string, location string, session_id bigint, song string, user_id bigint
    """,
)


def read_daily_files(
    spark: SparkSession, root: str, one_per_line: bool = False
) -> DataFrame:
    """Read all daily CSV files, which use the event log schema without `user_agent`."""
    # Spreadsheet exports write timestamps like 1.54111E+12, so `ts` must be read as a decimal.
    schema_ddl = ", ".join(
        f"{field.name} {'decimal(19,0)' if field.name == 'ts' else field.dataType.simpleString()}"
        for field in feeds.EVENTS.schema
        if field.name != "user_agent"
    )
    events = read_csv(spark, root, schema_ddl, line_breaks=not one_per_line)
    return events.withColumn("ts", events.ts.cast("bigint"))


def listens(events: DataFrame) -> DataFrame:
    """Keep events with an artist, cast `user_id` to a number and convert empty strings to null."""
    valid_events = feeds.with_numeric_user_id(drop_missing_keys(events, "artist"))
    return map_text_columns(valid_events, empty_to_null)


def consolidate_daily_files(
    spark: SparkSession, daily_files: str, output: str, one_per_line: bool = False
) -> DataFrame:
    """Combine the daily files and overwrite the `listens` CSV extract under `output`.

    The extract is a directory of part files, each with a header, to avoid a single-task write.
    Set `one_per_line` to make large files splittable if no field contains a line break.
    """
    path = table_path(output, EXTRACT.name)
    extract = listens(read_daily_files(spark, daily_files, one_per_line)).to(
        EXTRACT.schema
    )
    claim_for_overwrite(spark, path)
    write_csv(extract, path, quote_all=True, mode="overwrite")
    return read_csv(spark, path, EXTRACT.columns, line_breaks=not one_per_line)
