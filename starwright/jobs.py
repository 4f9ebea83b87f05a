"""Registry of named jobs. Each takes only a Spark session, paths and options."""

import inspect
from collections.abc import Callable
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.search import search
from starwright.plans.arrivals import cleaning, codes, enrichment, snowflake, staging
from starwright.plans.arrivals import queries as arrival_queries
from starwright.plans.bikes import loads as bike_loads
from starwright.plans.bikes import queries as bike_queries
from starwright.plans.bikes import stations, trips
from starwright.plans.orders import queries as order_queries
from starwright.plans.orders.star import load_order_star
from starwright.plans.plays import extract, feeds, lake_load, lookups, rematch
from starwright.plans.plays import queries as play_queries
from starwright.plans.plays.scheduled_load import load_scheduled_star
from starwright.plans.plays.upsert_load import load_upsert_star
from starwright.plans.plays.warehouse_load import load_warehouse_star
from starwright.plans.quality import queries as quality_queries
from starwright.plans.rentals import exports, normalization, stock
from starwright.plans.rentals import loads as rental_loads
from starwright.plans.rentals import queries as rental_queries
from starwright.plans.rentals.star import load_sales_star
from starwright.plans.texts import queries as text_queries
from starwright.plans.weblogs import queries as weblog_queries
from starwright.plans.weblogs.loads import load_access_log
from starwright.runtime import filesystem
from starwright.sources.datasets import read_table, read_tables
from starwright.sources.jdbc import Database, import_tables
from starwright.sources.keyed import KeyedTable
from starwright.sources.packed import pack_files
from starwright.sources.tables import TableSpec, read_folder, table_path
from starwright.sources.versioned import read_current
from starwright.streaming import bikes as bike_streams
from starwright.streaming import plays as play_streams
from starwright.streaming import queries as stream_queries

Tables = dict[str, DataFrame]


def play_lake(
    spark: SparkSession, song_files: str, event_files: str, lake: str
) -> Tables:
    """Build all five lake tables of the songplays star schema from catalog and event files."""
    songs_and_artists = lake_load.load_catalog_lake(spark, song_files, lake)
    return songs_and_artists | lake_load.load_event_lake(
        spark, song_files, event_files, lake
    )


def rental_exports(spark: SparkSession, database_dump: str, data_dir: str) -> Tables:
    """Denormalize a rental database dump (one directory per table) into a data directory."""
    table_names = filesystem.list_subfolders(spark, database_dump)
    tables = {
        name: read_folder(spark, f"{database_dump}/{name}") for name in table_names
    }
    return exports.write_exports(tables, data_dir)


def sales_star(
    spark: SparkSession, data_dir: str, warehouse: str, load_date: date
) -> Tables:
    """Rebuild the rental chain's sales star schema from its source tables."""
    tables = read_tables(
        spark, data_dir, "payments", "rentals", "inventory", "films", "renters"
    )
    return load_sales_star(*tables, warehouse, load_date)


def normalized_films(spark: SparkSession, data_dir: str, warehouse: str) -> Tables:
    """Normalize the wide film export into film, language, actor and bridge tables."""
    return normalization.normalize_films(
        read_table(spark, data_dir, "films"), warehouse
    )


def rental_updates(
    spark: SparkSession, prefix: str, warehouse: str, run_time: datetime
) -> DataFrame:
    """Stage a batch of gzip part files and merge its new rentals and returns into `rentals`."""
    batch = rental_loads.load_rental_parts(spark, prefix, warehouse)
    return rental_loads.merge_rentals(batch, warehouse, run_time)


def station_list(spark: SparkSession, small_files: str, warehouse: str) -> Tables:
    """Reload the stations from the folder that holds `stations.csv`, and count them per city."""
    return stations.load_stations(pack_files(spark, small_files), warehouse)


def trip_facts(
    spark: SparkSession,
    trip_files: str,
    warehouse: str,
    target: str = "trip_facts",
    group: str = "bikeid",
    fact: str = "tripduration",
) -> Tables:
    """Reload trips, then rebuild the rides and per-group summary statistics for a measure."""
    trips_df = trips.read_trip_files(spark, trip_files)
    return bike_loads.load_trip_facts(trips_df, warehouse, target, group, fact)


def rider_cohorts(spark: SparkSession, trip_files: str, warehouse: str) -> DataFrame:
    """Write the trips of the oldest and youngest rider cohorts to the warehouse."""
    return bike_loads.load_rider_cohorts(
        trips.read_trip_files(spark, trip_files), warehouse
    )


def temperatures(
    spark: SparkSession,
    temperature_files: str,
    small_files: str,
    lake: str,
    countries: tuple[str, ...] = cleaning.HOME_NAMES,
    one_per_line: bool = False,
) -> Tables:
    """Stage temperature readings, adding states from the directory containing `geocodes/`."""
    lines = pack_files(spark, small_files)
    return staging.load_temperatures(
        spark, temperature_files, lines, lake, countries, one_per_line
    )


def code_tables(spark: SparkSession, small_files: str, lake: str) -> DataFrame:
    """Load the code lookup tables from the directory containing `labels.sas` into the lake."""
    return codes.store_code_tables(pack_files(spark, small_files), lake)


def arrival_model(
    spark: SparkSession, lake: str, small_files: str, warehouse: str
) -> Tables:
    """Build and validate the arrivals snowflake schema from the staging lake and label file."""
    table_names = snowflake.FACT_SOURCES.values()
    staged_tables = {name: read_folder(spark, f"{lake}/{name}") for name in table_names}
    return snowflake.load_snowflake(
        staged_tables, pack_files(spark, small_files), warehouse
    )


def enriched_arrivals(spark: SparkSession, lake: str, small_files: str) -> DataFrame:
    """Enrich arrivals with port city, temperature and population, and write them to the lake."""
    staged_tables = {
        name: read_folder(spark, f"{lake}/{name}") for name in enrichment.SOURCES
    }
    ports = codes.ports(codes.read_codes(pack_files(spark, small_files)))
    return enrichment.store_enriched_arrivals(staged_tables, ports, lake)


def database_table(
    spark: SparkSession,
    warehouse: str,
    table: str,
    split_by: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Publish a warehouse table to the session's JDBC database under the same name."""
    df = read_current(spark, table_path(warehouse, table))
    database = Database.of_session(spark, connections)
    database.replace(TableSpec.of(table, df), df)
    return database.read(spark, table, split_by)


def database_import(
    spark: SparkSession,
    lake: str,
    tables: tuple[str, ...],
    connections: int | None = None,
) -> Tables:
    """Import tables from the session's JDBC database into the lake.

    Specify a table as `table:key` to partition the read by `key` across multiple connections.
    """
    partition_keys = {
        name: key or None for name, _, key in (table.partition(":") for table in tables)
    }
    return import_tables(
        spark, Database.of_session(spark, connections), partition_keys, lake
    )


def session_history(
    spark: SparkSession, warehouse: str, session_id: int, item: int | None = None
) -> DataFrame:
    """Return the songs played in a session, optionally filtered to one `item_in_session`."""
    item_filter = {} if item is None else {"item_in_session": item}
    table = KeyedTable(spark, warehouse, lookups.SESSION_HISTORY)
    return table.lookup(session_id=session_id, **item_filter)


def session_playlist(
    spark: SparkSession, warehouse: str, user_id: int, session_id: int
) -> DataFrame:
    """Return a user's songs in one session, in play order."""
    table = KeyedTable(spark, warehouse, lookups.SESSION_PLAYLIST)
    return table.lookup(user_id=user_id, session_id=session_id)


def song_listeners(spark: SparkSession, warehouse: str, song: str) -> DataFrame:
    """Return all users who listened to a song."""
    return KeyedTable(spark, warehouse, lookups.SONG_LISTENERS).lookup(song=song)


def film_copies(
    spark: SparkSession,
    data_dir: str,
    film_id: int,
    store_id: int,
    rented_out: bool = False,
) -> DataFrame:
    """Return a store's in-stock copies of a film, or its rented copies if `rented_out` is set."""
    inventory, rentals = read_tables(spark, data_dir, "inventory", "rentals")
    return stock.copies(inventory, rentals, film_id, store_id, in_stock=not rented_out)


def film_search(spark: SparkSession, data_dir: str, words: str) -> DataFrame:
    """Return films whose title and description together contain all the search terms."""
    return search(rental_queries.film_term_index(spark, data_dir), "film_id", words)


def live_songplays(
    spark: SparkSession,
    song_files: str,
    event_files: str,
    warehouse: str,
    every: str | None = None,
) -> DataFrame:
    """Append plays from new event files to the songplays fact table."""
    events = play_streams.stream_events(spark, event_files)
    catalog = feeds.read_catalog(spark, song_files)
    return play_streams.maintain_songplays(events, catalog, warehouse, every)


def live_users(
    spark: SparkSession, event_files: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Upsert users from new event files into the users dimension."""
    events = play_streams.stream_events(spark, event_files)
    return play_streams.maintain_users(events, warehouse, every)


def live_hourly_plays(
    spark: SparkSession, event_files: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Update the hourly play counts from new event files."""
    events = play_streams.stream_events(spark, event_files)
    return play_streams.maintain_hourly_plays(events, warehouse, every)


def live_station_traffic(
    spark: SparkSession, trip_files: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Update the departures and arrivals per station from new trip files."""
    new_trips = bike_streams.stream_trips(spark, trip_files)
    return bike_streams.maintain_station_traffic(new_trips, warehouse, every)


LOADS: dict[str, Callable] = {
    "upsert_star": load_upsert_star,
    "warehouse_star": load_warehouse_star,
    "scheduled_star": load_scheduled_star,
    "rematching_star": rematch.load_rematching_star,
    "catalog_delivery": rematch.load_catalog_delivery,
    "play_lake": play_lake,
    "catalog_lake": lake_load.load_catalog_lake,
    "event_lake": lake_load.load_event_lake,
    "listening_extract": extract.consolidate_daily_files,
    "lookup_tables": lookups.load_lookup_tables,
    "rental_exports": rental_exports,
    "sales_star": sales_star,
    "normalized_films": normalized_films,
    "film_export": rental_loads.load_film_export,
    "rental_parts": rental_loads.load_rental_parts,
    "rental_updates": rental_updates,
    "order_star": load_order_star,
    "monthly_trips": trips.backfill_trips,
    "station_traffic": bike_loads.load_station_traffic,
    "station_list": station_list,
    "trip_facts": trip_facts,
    "rider_cohorts": rider_cohorts,
    "open_data": staging.stage_files,
    "temperatures": temperatures,
    "code_tables": code_tables,
    "arrival_model": arrival_model,
    "enriched_arrivals": enriched_arrivals,
    "access_log": load_access_log,
    "database_table": database_table,
    "database_import": database_import,
}

LOOKUPS: dict[str, Callable] = {
    "session_history": session_history,
    "session_playlist": session_playlist,
    "song_listeners": song_listeners,
    "film_copies": film_copies,
    "film_search": film_search,
}

STREAMS: dict[str, Callable] = {
    "songplays": live_songplays,
    "users": live_users,
    "hourly_plays": live_hourly_plays,
    "station_traffic": live_station_traffic,
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


CHECKS = get_public_functions(quality_queries)
REPORTS = CHECKS | get_public_functions(
    play_queries,
    stream_queries,
    rental_queries,
    order_queries,
    bike_queries,
    arrival_queries,
    weblog_queries,
    text_queries,
)
