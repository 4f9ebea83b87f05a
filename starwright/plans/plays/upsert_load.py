"""Incremental star schema load: upsert dimensions by id and append a fact per known-user play."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import WeekdayNumbering, from_epoch_millis
from starwright.operators.abbreviations import Abbreviations
from starwright.operators.calendars import TIME_COLUMNS, build_time_dimension
from starwright.operators.numbering import number_rows
from starwright.plans.plays import dimensions, facts, feeds
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import Table, TableSpec
from starwright.sources.versioned import VersionedTable

# Upserted dimensions store their ordering columns so that older files cannot overwrite newer rows.
SONGS = TableSpec(
    "songs",
    f"{dimensions.SONG_COLUMNS}, track_id string",
    key=("song_id",),
    newest_by=("track_id",),
)
ARTISTS = TableSpec(
    "artists",
    f"{dimensions.ARTIST_COLUMNS}, track_id string",
    key=("artist_id",),
    newest_by=("track_id",),
)
USERS = TableSpec(
    "users",
    f"{dimensions.USER_COLUMNS}, ts bigint, session_id bigint, item_in_session int",
    key=("user_id",),
    newest_by=feeds.EVENT_ORDER,
)
TIME = TableSpec("time", TIME_COLUMNS, partition_by=("year", "month"), regroup=False)
SONGPLAYS = TableSpec(
    "songplays", f"songplay_id bigint, start_time timestamp_ntz, {facts.PLAY_DETAILS}"
)


class UpsertStar:
    """Incremental batch loader for the five star schema tables under a warehouse root."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.songs = VersionedTable(spark, warehouse, SONGS)
        self.artists = VersionedTable(spark, warehouse, ARTISTS)
        self.users = VersionedTable(spark, warehouse, USERS)
        self.time = Table(spark, warehouse, TIME)
        self.songplays = Table(spark, warehouse, SONGPLAYS)
        self.tables = (self.songplays, self.users, self.songs, self.artists, self.time)

    def reset(self) -> None:
        """Drop and recreate all five tables."""
        run_concurrently(self.spark, *(table.reset for table in self.tables))

    def add_catalog(self, catalog: DataFrame) -> None:
        """Upsert songs and artists, keeping the row with the highest track id for each key."""
        songs = dimensions.select_song_records(catalog).filter("song_id IS NOT NULL")
        artists = dimensions.select_artist_records(catalog).filter(
            "artist_id IS NOT NULL"
        )
        run_concurrently(
            self.spark,
            partial(self.songs.upsert, songs),
            partial(self.artists.upsert, artists),
        )

    def add_events(self, events: DataFrame) -> None:
        """Append the batch's plays, continuing the id sequence, and update `users` and `time`."""
        batch = feeds.filter_user_plays(events).drop(
            "auth", "method", "page", "registration", "status"
        )
        abbreviations = Abbreviations.of(batch, *facts.LONG_DETAILS)
        batch = abbreviations.shorten(batch)
        recordings = facts.recordings(self.songs.read(), self.artists.read())
        first_id = self._last_songplay_id() + 1
        with Scratch(self.spark, "plays") as scratch:
            # Materialize first, or the sort would reparse the files to sample its range boundaries.
            parsed, lookup = run_concurrently(
                self.spark,
                partial(scratch.materialize, batch),
                partial(scratch.materialize, recordings),
            )
            fact_rows = parsed.drop("first_name", "last_name", "gender")
            plays, _, _ = run_concurrently(
                self.spark,
                partial(
                    number_rows,
                    fact_rows,
                    "songplay_id",
                    scratch,
                    feeds.EVENT_ORDER,
                    first_id,
                ),
                partial(self.users.upsert, parsed),
                partial(self.add_times, parsed),
            )
            # The only non-idempotent step runs last, so an interrupted batch can be retried.
            self.songplays.append(
                abbreviations.restore(facts.with_recording_ids(plays, lookup))
            )

    def add_times(
        self,
        plays: DataFrame,
        weekday_numbering: WeekdayNumbering = WeekdayNumbering.MONDAY_0,
    ) -> None:
        """Insert new start times into the time dimension, leaving existing rows unchanged."""
        times = build_time_dimension(plays, from_epoch_millis("ts"), weekday_numbering)
        self.time.insert_missing(times, ["start_time"])

    def _last_songplay_id(self) -> int:
        if not self.songplays.has_files():
            return 0
        return self.songplays.read().agg(F.max("songplay_id")).first()[0] or 0


def load_upsert_star(
    spark: SparkSession,
    song_files: str,
    event_files: str,
    warehouse: str,
    keep: bool = False,
) -> dict[str, DataFrame]:
    """Load the catalog and then the event log into a star schema with upserted dimensions.

    A play gets song and artist ids only if title, artist and exact length match. The tables are
    recreated first unless `keep` is true, in which case the files are loaded incrementally.
    """
    catalog = feeds.read_catalog(spark, song_files)
    events = feeds.read_events(spark, event_files)
    star = UpsertStar(spark, warehouse)
    if not keep:
        star.reset()
    star.add_catalog(catalog)
    star.add_events(events)
    return {table.spec.name: table.read() for table in star.tables}
