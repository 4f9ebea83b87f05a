"""Song, artist and user dimensions.

The source feeds repeat IDs with changing attributes. Depending on the load, a dimension keeps
either the latest row per ID or every distinct version.
"""

from pyspark.sql import DataFrame

from starwright.functions.dates import MILLIS_PER_HOUR, from_epoch_millis
from starwright.operators.history import build_scd2_history
from starwright.operators.merging import get_latest_per_key
from starwright.operators.skew import Link, join_chain
from starwright.plans.plays.feeds import EVENT_ORDER

SONG_COLUMNS = (
    "song_id string, title string, artist_id string, year int, duration double"
)
ARTIST_COLUMNS = (
    "artist_id string, name string, location string, latitude double, longitude double"
)
USER_DETAILS = "first_name string, last_name string, gender string, level string"
USER_COLUMNS = f"user_id bigint, {USER_DETAILS}"

_USER_COLUMN_NAMES = ("user_id", "first_name", "last_name", "gender", "level")


def select_song_records(catalog: DataFrame) -> DataFrame:
    """Select the song attributes and `track_id` from each catalog row."""
    return catalog.select(
        "song_id", "title", "artist_id", "year", "duration", "track_id"
    )


def select_artist_records(catalog: DataFrame) -> DataFrame:
    """Select the artist attributes and `track_id` from each catalog row."""
    return catalog.selectExpr(
        "artist_id",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
        "track_id",
    )


def get_latest_songs(catalog: DataFrame) -> DataFrame:
    """Return the latest record per song by `track_id`, the load order of the catalog files."""
    records = select_song_records(catalog).filter("song_id IS NOT NULL")
    return get_latest_per_key(records, ["song_id"], ["track_id"]).drop("track_id")


def get_latest_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, with all attributes from the artist's last catalog file."""
    records = select_artist_records(catalog).filter("artist_id IS NOT NULL")
    return get_latest_per_key(records, ["artist_id"], ["track_id"]).drop("track_id")


def join_songs_to_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add artist attributes to songs, dropping songs with no matching artist."""
    artist_columns = "name", "location", "latitude", "longitude"
    joined = join_chain(songs, Link.to(artists, "artist_id", *artist_columns))
    return joined.select(
        "song_id", "title", "year", "duration", "artist_id", *artist_columns
    )


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return one row per non-null user ID, with all attributes from the user's latest event."""
    records = events.filter("user_id IS NOT NULL").select(
        *_USER_COLUMN_NAMES, *EVENT_ORDER
    )
    return get_latest_per_key(records, ["user_id"], EVENT_ORDER).drop(*EVENT_ORDER)


def get_song_versions(catalog: DataFrame) -> DataFrame:
    """Return all distinct song records, including those with a null ID."""
    return select_song_records(catalog).drop("track_id").distinct()


def get_artist_versions(catalog: DataFrame) -> DataFrame:
    """Return all distinct artist records, including those with a null ID."""
    return select_artist_records(catalog).drop("track_id").distinct()


def get_user_versions(events: DataFrame) -> DataFrame:
    """Return all distinct records of each user, such as one per subscription level."""
    return events.select(*_USER_COLUMN_NAMES).distinct()


def build_user_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 user history, with `valid_from` and `valid_to` timestamps."""
    records = events.select(*_USER_COLUMN_NAMES, *EVENT_ORDER)
    history = build_scd2_history(records, "user_id", EVENT_ORDER, MILLIS_PER_HOUR)
    return history.withColumns(
        {c: from_epoch_millis(c) for c in ("valid_from", "valid_to")}
    )
