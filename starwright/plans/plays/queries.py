"""Music service reports over a data directory containing `play_log` and `song_catalog`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.operators.profiling import describe_columns
from starwright.plans.plays import (
    catalog_reports,
    clickstream,
    credits,
    dimensions,
    feeds,
    lookups,
)
from starwright.plans.plays.warehouse_load import expected_row_counts
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import new_scratch_path
from starwright.sources.datasets import read_table
from starwright.sources.jdbc import Database
from starwright.sources.keyed import KeyedSpec
from starwright.sources.tables import TableSpec

_TRACKS = TableSpec(
    "tracks", f"track_id string, {dimensions.SONG_COLUMNS}", key=("track_id",)
)


def _read_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def _read_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def _load_lookup_table(
    spark: SparkSession, data_dir: str, spec: KeyedSpec
) -> DataFrame:
    warehouse = new_scratch_path(spark, "lookups")
    return lookups.build_lookup_table(
        _read_play_log(spark, data_dir), warehouse, spec
    ).read()


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each song."""
    return dimensions.get_latest_songs(_read_song_catalog(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each artist."""
    return dimensions.get_latest_artists(_read_song_catalog(spark, data_dir))


def dim_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct version of each user with plays, e.g. one per subscription level."""
    return dimensions.get_user_versions(
        feeds.filter_user_plays(_read_play_log(spark, data_dir))
    )


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of user names and levels, for point-in-time joins to plays."""
    return dimensions.build_user_history(
        feeds.filter_user_plays(_read_play_log(spark, data_dir))
    )


def session_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of songs played at each position in each session."""
    return _load_lookup_table(spark, data_dir, lookups.SESSION_HISTORY)


def session_playlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of songs per user and session, in play order."""
    return _load_lookup_table(spark, data_dir, lookups.SESSION_PLAYLIST)


def song_listeners_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of users who listened to each song."""
    return _load_lookup_table(spark, data_dir, lookups.SONG_LISTENERS)


def keyed_table_lookups(
    spark: SparkSession,
    data_dir: str,
    session_and_item: tuple[int, int] = (338, 4),
    user_and_session: tuple[int, int] = (10, 182),
    song: str = "All Hands Against His Own",
) -> DataFrame:
    """Build the three lookup tables and query each by the given key and its most frequent key."""

    def build_and_query(lookup_name: str, spec: KeyedSpec, key: tuple) -> DataFrame:
        table = lookups.build_lookup_table(
            _read_play_log(spark, data_dir), warehouse, spec
        )
        key_columns = (*spec.group_by, *spec.sort_by)[: len(key)]
        keys = {tuple(key), lookups.get_most_frequent_key(table, key_columns)} - {None}
        return lookups.lookup_by_keys(table, key_columns, keys).withColumn(
            "lookup", F.lit(lookup_name)
        )

    warehouse = new_scratch_path(spark, "lookups")
    results = run_concurrently(
        spark,
        partial(
            build_and_query, "session_item", lookups.SESSION_HISTORY, session_and_item
        ),
        partial(
            build_and_query,
            "session_playlist",
            lookups.SESSION_PLAYLIST,
            user_and_session,
        ),
        partial(build_and_query, "song_listeners", lookups.SONG_LISTENERS, (song,)),
    )
    result_key = "lookup", "user_id", "session_id", "item_in_session", "song"
    return union_all(results).select(
        *result_key, "artist", "length", "user_name", "position"
    )


def database_round_trip(
    spark: SparkSession, data_dir: str, connections: int | None = None
) -> DataFrame:
    """Write the catalog's tracks to the session's JDBC database and read them back."""
    database = Database.of_session(spark, connections)
    database.replace(_TRACKS, _read_song_catalog(spark, data_dir))
    return database.read(spark, _TRACKS.name, split_by="track_id")


def play_star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse load's expected row count for each staging and star schema table."""
    return expected_row_counts(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def plays_by_song_and_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched plays per song, including the title and artist name."""
    return catalog_reports.plays_by_song(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC hour of the day."""
    return clickstream.query_log(
        _read_play_log(spark, data_dir), clickstream.PLAYS_BY_HOUR
    )


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with the number of downgrades its user submitted at or after that time."""
    return clickstream.assign_phases(_read_play_log(spark, data_dir))


def downgrade_phase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, events and plays per downgrade phase and subscription level."""
    return clickstream.activity_by_phase(_read_play_log(spark, data_dir))


def home_visit_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and home visits with a per-user running count of home visits, newest first."""
    return clickstream.assign_home_visit_periods(_read_play_log(spark, data_dir))


def plays_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of songs played between home page visits."""
    return clickstream.plays_between_home_visits(_read_play_log(spark, data_dir))


def songs_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of songs per session."""
    return clickstream.songs_per_session(_read_play_log(spark, data_dir))


def pages_not_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each user never visited, treating logged-out visitors as one user."""
    return clickstream.pages_not_visited(_read_play_log(spark, data_dir))


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct user count per gender."""
    return clickstream.count_users_by(_read_play_log(spark, data_dir), "gender")


def most_played_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played artist, including ties."""
    return clickstream.most_played_artists(_read_play_log(spark, data_dir))


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per song title."""
    return clickstream.song_play_counts(_read_play_log(spark, data_dir))


def listening_time_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total listening time per artist, in seconds."""
    return clickstream.listening_time(_read_play_log(spark, data_dir))


def describe_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each play log column."""
    return describe_columns(_read_play_log(spark, data_dir))


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per day, per month and overall."""
    return clickstream.approximate_listeners(_read_play_log(spark, data_dir))


def catalog_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of plays matching the catalog under three increasingly strict rules."""
    return catalog_reports.match_rates(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played artists and songs that are missing from the catalog."""
    return catalog_reports.unmatched_names(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def artist_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged artist names that are spelling variants of catalog names."""
    return catalog_reports.artist_name_anomalies(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def recoverable_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays that are unmatched only due to spelling, with the corresponding catalog song."""
    return catalog_reports.recoverable_plays(
        _read_play_log(spark, data_dir), _read_song_catalog(spark, data_dir)
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids by shared names to find artists with multiple ids."""
    return catalog_reports.artist_identity_groups(_read_song_catalog(spark, data_dir))


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track's artist name into individual credited artists with their catalog ids."""
    return credits.artist_credits(_read_song_catalog(spark, data_dir))
