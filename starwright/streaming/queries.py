"""Queries that run each streaming job once over the source tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starwright.runtime.scratch import new_scratch_path
from starwright.sources.datasets import read_table
from starwright.streaming import bikes, plays
from starwright.streaming.runner import stream_table


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the songplays fact table from the play log stream."""
    events = stream_table(spark, data_dir, "play_log")
    catalog = read_table(spark, data_dir, "song_catalog")
    return plays.maintain_songplays(
        events, catalog, new_scratch_path(spark, "live-songplays")
    )


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the users dimension from the play log stream, with each user's last play time."""
    events = stream_table(spark, data_dir, "play_log")
    users = plays.maintain_users(events, new_scratch_path(spark, "live-users"))
    return users.drop("session_id", "item_in_session")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct plays per hour and subscription level from the play log stream."""
    events = stream_table(spark, data_dir, "play_log")
    return plays.maintain_hourly_plays(events, new_scratch_path(spark, "live-hours"))


def stream_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station from the trip stream."""
    trips = stream_table(spark, data_dir, "bike_trips")
    return bikes.maintain_station_traffic(
        trips, new_scratch_path(spark, "live-traffic")
    )
