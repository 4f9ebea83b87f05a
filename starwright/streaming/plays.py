"""Streaming jobs that incrementally update the play tables from events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import MILLIS_PER_HOUR, from_epoch_millis
from starwright.operators.merging import filter_new_rows
from starwright.plans.plays import facts, feeds
from starwright.plans.plays.scheduled_load import SONGPLAYS
from starwright.plans.plays.upsert_load import USERS
from starwright.runtime.scratch import Scratch
from starwright.sources.files import JSON_TREE_OPTIONS
from starwright.sources.tables import Table, TableSpec
from starwright.sources.versioned import VersionedTable
from starwright.streaming.runner import (
    BATCH_BYTES,
    get_batch_name,
    run_stream,
    stream_files,
)

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    "hour_start timestamp_ntz, level string, plays bigint",
    key=("hour_start", "level"),
)
# `hour` and `week` are counted from the Unix epoch.
SEEN_PLAYS = TableSpec(
    "seen_plays",
    "ts bigint, session_id bigint, item_in_session int, level string, hour bigint, week bigint",
    partition_by=("week",),
    sort_by=("hour",),
)
_HOURS_PER_WEEK = 7 * 24


def stream_events(
    spark: SparkSession, events_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the JSON event feed as a stream with the event log's column names."""
    schema = feeds.get_event_schema()
    events = stream_files(
        spark, events_path, "json", schema, batch_bytes, **JSON_TREE_OPTIONS
    )
    return events.toDF(*feeds.EVENTS.schema.names)


def maintain_songplays(
    events: DataFrame, catalog: DataFrame, warehouse: str, every: str | None = None
) -> DataFrame:
    """Incrementally append plays to the fact table that the scheduled load builds in full.

    Existing rows are preserved. Each micro-batch is committed by name, so replays are idempotent.
    """
    table = Table(events.sparkSession, warehouse, SONGPLAYS)
    table.create()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark, "plays") as scratch:
            # Materialize the batch so that detecting hot song keys does not parse the files again.
            songplays = facts.hashed_plays(
                scratch.materialize(batch_df), feeds.normalize_text_columns(catalog)
            )
            table.append_delivery(songplays, get_batch_name(table.spark, batch_id))

    plays = feeds.plays(feeds.normalize_text_columns(events))
    run_stream(
        plays.writeStream.foreachBatch(append_batch), warehouse, SONGPLAYS.name, every
    )
    return table.read()


def maintain_users(
    events: DataFrame, warehouse: str, every: str | None = None
) -> DataFrame:
    """Upsert users from the stream's plays into the users table.

    Conflicts are resolved by event time, so late files and replays never overwrite a newer row.
    """
    table = VersionedTable(events.sparkSession, warehouse, USERS)
    writer = feeds.filter_user_plays(events).writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(writer, warehouse, USERS.name, every)
    return table.read()


def maintain_hourly_plays(
    events: DataFrame, warehouse: str, every: str | None = None
) -> DataFrame:
    """Count distinct plays per hour and level, handling duplicate and arbitrarily late events.

    A watermark would drop late plays, and without one the executors' state store would grow
    unbounded. Plays are therefore deduplicated against a table partitioned by week and sorted by
    hour. Each micro-batch appends its new plays, then reads and recounts only the affected hours.
    Both steps are idempotent.
    """
    spark = events.sparkSession
    seen_table = Table(spark, warehouse, SEEN_PLAYS)
    seen_table.create()
    counts_table = VersionedTable(spark, warehouse, HOURLY_PLAYS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(spark, "plays") as scratch:
            plays = scratch.materialize(batch_df.distinct())
            # Safe to collect: one row per hour is under 9,000 rows per year of data.
            hours = [hour for (hour,) in plays.select("hour").distinct().collect()]
            weeks = {hour // _HOURS_PER_WEEK for hour in hours}
            hour_filter = F.col("week").isin(weeks) & F.col("hour").isin(hours)
            seen_table.append(
                filter_new_rows(
                    seen_table.read().filter(hour_filter), plays, feeds.EVENT_ORDER
                )
            )
        hour_start = from_epoch_millis("ts", MILLIS_PER_HOUR).alias("hour_start")
        grouped_plays = (
            seen_table.read().filter(hour_filter).groupBy(hour_start, "level")
        )
        counts_table.upsert(grouped_plays.agg(F.count("*").alias("plays")))

    hour = F.floor(F.col("ts") / MILLIS_PER_HOUR)
    period_columns = hour.alias("hour"), F.floor(hour / _HOURS_PER_WEEK).alias("week")
    plays = feeds.plays(events).select(*feeds.EVENT_ORDER, "level", *period_columns)
    run_stream(
        plays.writeStream.foreachBatch(process_batch),
        warehouse,
        HOURLY_PLAYS.name,
        every,
    )
    return counts_table.read()
