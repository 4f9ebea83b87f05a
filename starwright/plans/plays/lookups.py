"""Three denormalized lookup tables, each keyed to serve one query with a single small read."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.operators.numbering import number_rows
from starwright.plans.plays.extract import listens, read_daily_files
from starwright.plans.plays.feeds import EVENT_ORDER
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch
from starwright.sources.keyed import KeyedSpec, KeyedTable

# Look up the song played at a given position in a session.
SESSION_HISTORY = KeyedSpec(
    "session_history",
    "session_id bigint, item_in_session int, artist string, song string, length float",
    group_by=("session_id",),
    sort_by=("item_in_session",),
)
# Look up the songs a user played in a session, in play order.
SESSION_PLAYLIST = KeyedSpec(
    "session_playlist",
    """
    user_id bigint, session_id bigint, item_in_session int, artist string, song string,
    user_name string
    """,
    group_by=("user_id", "session_id"),
    sort_by=("item_in_session",),
)
# Look up the users who listened to a song.
SONG_LISTENERS = KeyedSpec(
    "song_listeners",
    "song string, user_id bigint, user_name string",
    group_by=("song",),
    sort_by=("user_id",),
)
LOOKUP_TABLES = (SESSION_HISTORY, SESSION_PLAYLIST, SONG_LISTENERS)


def build_lookup_table(
    events: DataFrame, warehouse: str, spec: KeyedSpec
) -> KeyedTable:
    """Overwrite a lookup table with the latest listen per key, dropping rows with null keys."""
    name_parts = (F.coalesce(name, F.lit("")) for name in ("first_name", "last_name"))
    listen_events = listens(events).withColumn(
        "user_name", F.concat_ws(" ", *name_parts)
    )
    table = KeyedTable(events.sparkSession, warehouse, spec)
    table.replace(
        listen_events.dropna(subset=[*spec.group_by, *spec.sort_by]),
        newest_by=EVENT_ORDER,
    )
    return table


def load_lookup_tables(
    spark: SparkSession, daily_files: str, warehouse: str
) -> dict[str, DataFrame]:
    """Rebuild the session history, session playlist and song listener tables from daily CSVs."""
    with Scratch(spark, "listens") as scratch:
        events = scratch.materialize(read_daily_files(spark, daily_files))
        build_tasks = (
            partial(build_lookup_table, events, warehouse, spec)
            for spec in LOOKUP_TABLES
        )
        return {
            table.spec.name: table.read()
            for table in run_concurrently(spark, *build_tasks)
        }


def get_most_frequent_key(
    table: KeyedTable, key_columns: Sequence[str]
) -> tuple | None:
    """Return the key with the most rows (the smallest on a tie), or None if the table is empty."""
    top_row = (
        table.read()
        .groupBy(*key_columns)
        .count()
        .orderBy(F.desc("count"), *key_columns)
        .first()
    )
    return top_row and top_row[:-1]


def lookup_by_keys(
    table: KeyedTable, key_columns: Sequence[str], keys: Iterable[tuple]
) -> DataFrame:
    """Return the rows for the given keys, adding a `position` column for session playlists."""

    def lookup_key(key: tuple) -> DataFrame:
        matches = table.lookup(**dict(zip(key_columns, key)))
        if table.spec != SESSION_PLAYLIST:
            return matches
        scratch = Scratch(matches.sparkSession, "playlist")
        numbered = number_rows(matches, "position", scratch, SESSION_PLAYLIST.sort_by)
        return numbered.withColumn("position", F.col("position").cast("int"))

    return union_all(map(lookup_key, keys))
