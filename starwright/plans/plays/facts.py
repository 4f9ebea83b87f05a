"""Transformations that build the songplays fact table.

The event log identifies a song only by title, artist and length, so each load defines its own
rule for looking up ids in the catalog. Popular songs skew all of these joins: the catalog side is
broadcast when it is small enough; otherwise plays with a hot key are split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import MILLIS_PER_SECOND, from_epoch_millis
from starwright.functions.keys import md5_key
from starwright.functions.numbers import round_half_up
from starwright.operators.abbreviations import Abbreviations
from starwright.operators.joins import prepare_for_skew_join
from starwright.operators.merging import get_latest_per_key
from starwright.operators.skew import Link, join_chain
from starwright.plans.plays.dimensions import join_songs_to_artists
from starwright.plans.plays.feeds import EVENT_ORDER, plays, with_numeric_user_id

PLAY_DETAILS = """
    user_id bigint, level string, song_id string, artist_id string, session_id bigint,
    location string, user_agent string
"""
# Event log columns that identify the recording played.
RECORDING = ("song", "artist", "length")
# Long text columns that account for most of a row's size but have few frequent values.
LONG_DETAILS = ("location", "user_agent")

_DETAILS = (
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)
_NAMES = ("song", "artist")
_IDS = ("song_id", "artist_id")
_UNABBREVIATED = Abbreviations({})


def recordings(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the ids for each (`song`, `artist`, `length`), keeping the smallest song id."""
    joined = join_songs_to_artists(songs, artists).selectExpr(
        "title AS song", "name AS artist", "duration AS length", *_IDS
    )
    min_ids = (
        joined.dropna().groupBy(*RECORDING).agg(F.min(F.struct(*_IDS)).alias("ids"))
    )
    return min_ids.select(*RECORDING, "ids.*")


def with_recording_ids(user_plays: DataFrame, recording_lookup: DataFrame) -> DataFrame:
    """Left-join song and artist ids on an exact recording match, keeping one row per play."""
    joined = join_chain(user_plays, Link(recording_lookup, RECORDING, "left"))
    return joined.withColumn("start_time", from_epoch_millis("ts")).drop(*RECORDING)


def get_distinct_matched_plays(
    staged_events: DataFrame,
    catalog: DataFrame,
    encoder: Abbreviations = _UNABBREVIATED,
) -> DataFrame:
    """Join plays to the catalog on title and artist and return the distinct rows.

    The events must already be typed: `ts` is a timestamp and `user_id` is numeric. `encoder`
    encodes long values to reduce row size during the join.
    """
    catalog_join = Link(
        prepare_for_skew_join(_build_catalog_lookup(catalog).distinct()), _NAMES
    )
    joined = encoder.restore(
        join_chain(encoder.shorten(plays(staged_events)), catalog_join)
    )
    return joined.select(F.col("ts").alias("start_time"), *_DETAILS).distinct()


def deduplicate_matched_plays(
    events: DataFrame, catalog: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest play per `key` among those matching the catalog on title and artist.

    `start_time` is truncated to seconds; `year` and `month` are derived from it.
    """
    # Deduplicate the catalog first: extra matches would only be dropped by `key` after the join.
    catalog_lookup = get_latest_per_key(
        _build_catalog_lookup(catalog), [*_NAMES, *(c for c in _IDS if c in key)]
    )
    joined = join_chain(
        with_numeric_user_id(plays(events)),
        Link(prepare_for_skew_join(catalog_lookup), _NAMES),
    )
    start_time = from_epoch_millis("ts", MILLIS_PER_SECOND)
    timestamped_plays = joined.withColumn("start_time", start_time).selectExpr(
        "start_time",
        "year(start_time) AS year",
        "month(start_time) AS month",
        *_DETAILS,
        "ts",
        "item_in_session",
    )
    return get_latest_per_key(timestamped_plays, key, EVENT_ORDER).drop(
        "ts", "item_in_session"
    )


def hashed_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join plays to the catalog on title, artist and length rounded to whole seconds.

    A play appears once per matching catalog row; unmatched plays have null ids. `songplay_id` is
    a hash of the session id and the start time in seconds, so no row depends on another event and
    `events` may be a streaming DataFrame.
    """
    catalog_lookup = _build_catalog_lookup(
        catalog, round_half_up("duration").alias("seconds")
    )
    timestamped_plays = with_numeric_user_id(plays(events)).withColumns(
        {
            "seconds": round_half_up("length"),
            "start_time": from_epoch_millis("ts", MILLIS_PER_SECOND),
        }
    )
    joined = join_chain(
        timestamped_plays, Link(catalog_lookup, [*_NAMES, "seconds"], "left")
    )
    songplay_id = md5_key("session_id", "start_time").alias("songplay_id")
    return joined.select(songplay_id, "start_time", *_DETAILS)


def _build_catalog_lookup(catalog: DataFrame, *extra_columns: Column) -> DataFrame:
    song = F.col("title").alias("song")
    artist = F.col("artist_name").alias("artist")
    return catalog.select(song, artist, *_IDS, *extra_columns)
