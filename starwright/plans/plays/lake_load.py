"""Load the star schema into a data lake directly from the raw files, without staging tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import (
    MILLIS_PER_SECOND,
    WeekdayNumbering,
    from_epoch_millis,
)
from starwright.operators.calendars import TIME_COLUMNS, build_time_dimension
from starwright.plans.plays import dimensions, facts, feeds
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import TableSpec
from starwright.sources.warehouse import Warehouse

_BY_MONTH = ("year", "month")

SONGS = TableSpec(
    "songs", dimensions.SONG_COLUMNS, partition_by=("year",), sort_by=("song_id",)
)
ARTISTS = TableSpec("artists", dimensions.ARTIST_COLUMNS)
# `user_id` stays a string so that the row for logged-out visitors (empty id) is preserved.
USERS = TableSpec("users", f"user_id string, {dimensions.USER_DETAILS}")
TIME = TableSpec("time", TIME_COLUMNS, partition_by=_BY_MONTH)
SONGPLAYS = TableSpec(
    "songplays",
    f"start_time timestamp_ntz, year int, month int, {facts.PLAY_DETAILS}",
    partition_by=_BY_MONTH,
)


def load_catalog_lake(
    spark: SparkSession,
    song_files: str,
    lake: str,
    artist_folders: bool = False,
    infer_schema: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the lake's songs and artists tables with the latest catalog records.

    Songs are partitioned by year. `artist_folders` also partitions them by artist, which only
    suits a catalog with few artists: each (year, artist) pair gets its own file.
    """
    catalog = feeds.read_catalog(spark, song_files, infer_schema)
    songs_spec = (
        replace(SONGS, partition_by=("year", "artist_id")) if artist_folders else SONGS
    )
    tables = Warehouse(spark, lake, (songs_spec, ARTISTS))
    tables.replace(
        songs=dimensions.get_latest_songs(catalog),
        artists=dimensions.get_latest_artists(catalog),
    )
    return tables.read()


def load_event_lake(
    spark: SparkSession,
    song_files: str,
    event_files: str,
    lake: str,
    play_key: Sequence[str] = ("start_time",),
) -> dict[str, DataFrame]:
    """Overwrite the lake's users, time and songplays, partitioning the last two by year and month.

    Matched plays are deduplicated on `play_key`. The default keeps one play per second across all
    users; add `user_id` or `session_id` to keep plays that start in the same second.
    """
    raw_events = feeds.read_events(spark, event_files)
    catalog = feeds.read_catalog(spark, song_files)
    tables = Warehouse(spark, lake, (USERS, TIME, SONGPLAYS))
    with Scratch(spark, "events") as scratch:
        # JSON parsing dominates the cost, so materialize the events once for all three tables.
        events = scratch.materialize(
            raw_events.drop("auth", "length", "method", "registration", "status")
        )
        start_time = from_epoch_millis("ts", MILLIS_PER_SECOND)
        tables.replace(
            songplays=facts.deduplicate_matched_plays(events, catalog, play_key),
            users=dimensions.get_latest_users(events),
            time=build_time_dimension(events, start_time, WeekdayNumbering.SUNDAY_1),
        )
    return tables.read()
