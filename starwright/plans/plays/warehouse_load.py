"""Bulk load: write raw files to typed staging tables, then populate the star schema from them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import from_epoch_millis
from starwright.operators.abbreviations import Abbreviations
from starwright.operators.numbering import number_rows
from starwright.plans.plays import dimensions, facts, feeds, staged_star
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch
from starwright.sources.json_paths import read_json_paths
from starwright.sources.tables import TableSpec
from starwright.sources.warehouse import Warehouse

STAGING_EVENTS = TableSpec(
    "staging_events",
    """
    artist string, auth string, first_name string, gender string, item_in_session int,
    last_name string, length double, level string, location string, method string, page string,
    registration double, session_id bigint, song string, status int, ts timestamp_ntz,
    user_agent string, user_id bigint
    """,
)
SONGPLAYS = TableSpec(
    "songplays", f"songplay_id bigint, start_time timestamp_ntz, {facts.PLAY_DETAILS}"
)
TABLES = (
    STAGING_EVENTS,
    staged_star.STAGING_SONGS,
    SONGPLAYS,
    *(replace(spec, sort_by=spec.key) for spec in staged_star.DIMENSIONS),
)


def cast_event_types(events: DataFrame) -> DataFrame:
    """Cast `ts` to a timestamp and `user_id` to a number to match the staging schema."""
    return feeds.with_numeric_user_id(events).withColumn("ts", from_epoch_millis("ts"))


def build_entity_dimensions(
    staged_events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build `users`, `songs` and `artists`, keeping every distinct version with a non-null id."""
    return {
        "users": dimensions.get_user_versions(feeds.plays(staged_events)).filter(
            "user_id IS NOT NULL"
        ),
        "songs": dimensions.get_song_versions(catalog).filter("song_id IS NOT NULL"),
        "artists": dimensions.get_artist_versions(catalog).filter(
            "artist_id IS NOT NULL"
        ),
    }


def expected_row_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the expected row count of each table, for sizing or validating a load."""
    staged = cast_event_types(events)
    other_tables = {"staging_events": staged, "staging_songs": catalog}
    other_tables |= build_entity_dimensions(staged, catalog)
    return staged_star.count_star_rows(
        facts.get_distinct_matched_plays(staged, catalog), other_tables
    )


def load_warehouse_star(
    spark: SparkSession,
    song_files: str,
    event_files: str,
    warehouse: str,
    event_paths: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Recreate the tables, stage both feeds and load the star schema with distinct matched plays.

    For an event feed with a non-standard schema, `event_paths` gives the JSON path of each staging
    column, in order. Songs are staged by field name.
    """
    paths = event_paths or [
        f"$.{feeds.to_camel_case(name)}" for name in feeds.EVENTS.schema.names
    ]
    events = read_json_paths(spark, event_files, feeds.EVENTS.columns, paths)
    catalog = feeds.read_catalog(spark, song_files)

    star = Warehouse(spark, warehouse, TABLES)
    star.reset()
    star.append(staging_events=cast_event_types(events), staging_songs=catalog)
    staged = star["staging_events"].read(), star["staging_songs"].read()

    def load_songplays_and_time() -> None:
        staged_events, staged_songs = staged
        abbreviations = Abbreviations.of(staged_events, *facts.LONG_DETAILS)
        plays = facts.get_distinct_matched_plays(
            staged_events, staged_songs, abbreviations
        )
        with Scratch(spark, "songplays") as scratch:
            star.append(songplays=number_rows(plays, "songplay_id", scratch, start=0))
        star.append(time=staged_star.play_times(star["songplays"].read()))

    run_concurrently(
        spark,
        load_songplays_and_time,
        lambda: star.append(**build_entity_dimensions(*staged)),
    )
    return star.read()
