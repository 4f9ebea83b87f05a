"""Dimension tables shared by both staging loads, which keep every distinct version of a row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import WeekdayNumbering
from starwright.operators.calendars import TIME_COLUMNS, build_time_dimension
from starwright.operators.profiling import count_table_rows
from starwright.plans.plays.dimensions import ARTIST_COLUMNS, SONG_COLUMNS, USER_COLUMNS
from starwright.plans.plays.feeds import CATALOG
from starwright.sources.tables import TableSpec

STAGING_SONGS = TableSpec("staging_songs", CATALOG.columns)
USERS = TableSpec("users", USER_COLUMNS, key=("user_id",))
SONGS = TableSpec("songs", SONG_COLUMNS, key=("song_id",))
ARTISTS = TableSpec("artists", ARTIST_COLUMNS, key=("artist_id",))
TIME = TableSpec("time", TIME_COLUMNS, key=("start_time",))
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)


def play_times(songplays: DataFrame) -> DataFrame:
    """Build the time dimension from the fact table, with Sunday as weekday 0."""
    return build_time_dimension(songplays, "start_time", WeekdayNumbering.SUNDAY_0)


def count_star_rows(
    songplays: DataFrame, other_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts for the fact table, its time dimension and `other_tables`."""
    # Matching plays to the catalog is expensive, so count the fact and time rows in one pass.
    plays_per_timestamp = songplays.groupBy("start_time").count()
    fact_and_time_counts = plays_per_timestamp.agg(
        F.zeroifnull(F.sum("count")).alias("songplays"), F.count("*").alias("time")
    )
    other_counts = count_table_rows(other_tables)
    return other_counts.union(
        fact_and_time_counts.unpivot([], None, *other_counts.columns)
    )
