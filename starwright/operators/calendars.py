"""Date and time dimensions built from the timestamps in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column
from starwright.functions.dates import WeekdayNumbering, date_key, weekday

DATE_COLUMNS = """
    date_key int, date date, year int, quarter int, month int, day int, week int,
    is_weekend boolean
"""
TIME_COLUMNS = """
    start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int
"""

_SATURDAY = 5


def build_date_dimension(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Return one row per distinct date. `week` is the ISO week, `year` the calendar year."""
    dates = (
        df.select(as_column(timestamp).cast("date").alias("date")).dropna().distinct()
    )
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        (F.weekday("date") >= _SATURDAY).alias("is_weekend"),
    )


def build_time_dimension(
    df: DataFrame, timestamp: ColumnOrName, numbering: WeekdayNumbering
) -> DataFrame:
    """Return one row per distinct timestamp. `week` is the ISO week, `year` the calendar year."""
    timestamps = df.select(as_column(timestamp).alias("start_time")).dropna().distinct()
    return timestamps.select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        F.month("start_time").alias("month"),
        F.year("start_time").alias("year"),
        weekday("start_time", numbering).alias("weekday"),
    )
