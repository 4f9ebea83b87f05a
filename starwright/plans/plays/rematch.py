"""Backfill song and artist ids in the songplays fact table from late-arriving catalog batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import from_epoch_millis
from starwright.operators.numbering import number_rows
from starwright.operators.skew import Link, join_chain
from starwright.plans.plays import facts, feeds, upsert_load
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import TableSpec
from starwright.sources.versioned import FILE_MARK, VersionedTable

# Store the logged song, artist and length with each play so that rematching never rereads the log.
SONGPLAYS = TableSpec(
    "songplays",
    f"{upsert_load.SONGPLAYS.columns}, matched_in int, song string, artist string, length double",
    key=("songplay_id",),
)


class RematchingStar:
    """Songs, artists and plays under a warehouse root; `matched_in` is the catalog batch number."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.dimensions = upsert_load.UpsertStar(spark, warehouse)
        self.songplays = VersionedTable(spark, warehouse, SONGPLAYS)

    def first_load(self, events: DataFrame, catalog: DataFrame) -> None:
        """Load catalog batch 1 and all plays by known users, overwriting any existing data."""
        self.dimensions.songs.reset()
        self.dimensions.artists.reset()
        self.dimensions.add_catalog(catalog)
        event_columns = [
            name for name in SONGPLAYS.schema.names if name in events.columns
        ]
        plays = feeds.filter_user_plays(events).select(
            *dict.fromkeys([*feeds.EVENT_ORDER, *event_columns])
        )
        with Scratch(self.spark, "plays") as scratch:
            joined = join_chain(plays, self._recordings(1, "left", scratch))
            # Assign row numbers last so that the same sort also provides the table's sort order.
            numbered = number_rows(joined, "songplay_id", scratch, feeds.EVENT_ORDER)
            songplays = numbered.withColumn("start_time", from_epoch_millis("ts"))
            # Matched plays never change; separate files keep later batches from rewriting them.
            split_by_match = songplays.filter("song_id IS NOT NULL").union(
                songplays.filter("song_id IS NULL")
            )
            self.songplays.replace(split_by_match, arranged=True)

    def add_delivery(self, catalog: DataFrame, number: int) -> None:
        """Merge a catalog batch and backfill the ids of newly matched plays. Idempotent."""
        self.dimensions.add_catalog(catalog)
        unmatched = self.songplays.read_for_update().filter("song_id IS NULL")
        unmatched = unmatched.select(*SONGPLAYS.key, *facts.RECORDING, FILE_MARK)
        with Scratch(self.spark, "recordings") as scratch:
            newly_matched = join_chain(
                unmatched, self._recordings(number, "inner", scratch)
            )
            update_columns = newly_matched.drop(*facts.RECORDING, FILE_MARK).columns
            # Each recording maps to one pair of ids, so the join cannot duplicate a play.
            self.songplays.upsert(newly_matched, columns=update_columns, located=True)

    def read(self) -> DataFrame:
        """Read the songplays table without the recording join key columns."""
        return self.songplays.read().drop(*facts.RECORDING)

    def _recordings(self, batch_number: int, how: str, scratch: Scratch) -> Link:
        recordings = facts.recordings(
            self.dimensions.songs.read(), self.dimensions.artists.read()
        )
        recording_lookup = scratch.materialize(
            recordings.withColumn("matched_in", F.lit(batch_number))
        )
        return Link(recording_lookup, facts.RECORDING, how)


def load_rematching_star(
    spark: SparkSession, song_files: str, event_files: str, warehouse: str
) -> DataFrame:
    """Run the initial load of songs, artists and plays for later catalog batches to backfill."""
    star = RematchingStar(spark, warehouse)
    star.first_load(
        feeds.read_events(spark, event_files), feeds.read_catalog(spark, song_files)
    )
    return star.read()


def load_catalog_delivery(
    spark: SparkSession, song_files: str, warehouse: str, number: int
) -> DataFrame:
    """Merge a catalog batch into a `RematchingStar` and backfill the plays it matches."""
    star = RematchingStar(spark, warehouse)
    star.add_delivery(feeds.read_catalog(spark, song_files), number)
    return star.read()
