"""Scheduled hourly reload of the star schema, with data quality checks."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.abbreviations import Abbreviations
from starwright.operators.checks import check_row_counts, enforce_checks
from starwright.plans.plays import dimensions, facts, feeds, staged_star
from starwright.runtime.parallel import run_concurrently
from starwright.sources.tables import TableSpec
from starwright.sources.warehouse import Warehouse

STAGING_EVENTS = TableSpec("staging_events", feeds.EVENTS.columns)
SONGPLAYS = TableSpec(
    "songplays", f"songplay_id string, start_time timestamp_ntz, {facts.PLAY_DETAILS}"
)
TABLES = (STAGING_EVENTS, staged_star.STAGING_SONGS, SONGPLAYS, *staged_star.DIMENSIONS)


def _build_entity_dimensions(
    events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    return {
        "users": dimensions.get_user_versions(
            feeds.with_numeric_user_id(feeds.plays(events))
        ),
        "songs": dimensions.get_song_versions(catalog),
        "artists": dimensions.get_artist_versions(catalog),
    }


def populate_star(star: Warehouse, append_dimensions: bool = False) -> None:
    """Append the staged plays to the fact table, and append to or overwrite the four dimensions."""
    _populate_tables(star, star.append if append_dimensions else star.replace)


def _populate_tables(star: Warehouse, load_dimensions: Callable[..., None]) -> None:
    events = star["staging_events"].read()
    catalog = star["staging_songs"].read()

    def load_fact_and_time() -> None:
        encoder = Abbreviations.of(events, *facts.LONG_DETAILS)
        star.append(
            songplays=encoder.restore(
                facts.hashed_plays(encoder.shorten(events), catalog)
            )
        )
        load_dimensions(time=staged_star.play_times(star["songplays"].read()))

    load_entities = partial(
        load_dimensions, **_build_entity_dimensions(events, catalog)
    )
    run_concurrently(star.spark, load_fact_and_time, load_entities)


def expected_star_counts(events: DataFrame, catalog: DataFrame) -> dict[str, int]:
    """Compute each table's expected post-load row count from the producer's copy of the data."""
    events = feeds.normalize_text_columns(events)
    catalog = feeds.normalize_text_columns(catalog)
    other_tables = {
        "staging_events": events,
        "staging_songs": catalog,
    } | _build_entity_dimensions(events, catalog)
    return dict(
        staged_star.count_star_rows(
            facts.hashed_plays(events, catalog), other_tables
        ).collect()
    )


def load_scheduled_star(
    spark: SparkSession,
    song_files: str,
    event_files: str,
    warehouse: str,
    append_dimensions: bool = False,
    expected_counts: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Recreate the tables, stage both feeds with normalized text, then load and validate the star.

    With `append_dimensions`, existing dimension rows are kept and only missing rows are inserted.
    In both modes, retrying after an interruption gives the same result as an uninterrupted run.
    Raises `QualityError` if a table's row count differs from its entry in `expected_counts`.
    """
    events = feeds.read_events(spark, event_files)
    catalog = feeds.read_catalog(spark, song_files)
    star = Warehouse(spark, warehouse, TABLES)
    star.reset(keep=[spec.name for spec in staged_star.DIMENSIONS if append_dimensions])
    star.append(
        staging_events=feeds.normalize_text_columns(events),
        staging_songs=feeds.normalize_text_columns(catalog),
    )
    _populate_tables(star, star.insert_missing if append_dimensions else star.replace)
    loaded_tables = star.read()
    if expected_counts is not None:
        enforce_checks(check_row_counts(loaded_tables, expected_counts))
    return loaded_tables
