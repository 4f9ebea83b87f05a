"""Clickstream analytics over the raw event log. Redelivered events are not deduplicated."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    truncate_millis,
    from_epoch_millis,
)
from starwright.operators.cleaning import drop_missing_keys
from starwright.operators.extension import map_reduce, register_sql_function, run_sql
from starwright.operators.joins import find_missing_pairs
from starwright.operators.ranking import top_with_ties
from starwright.operators.running import running_total
from starwright.plans.plays.feeds import (
    DOWNGRADE_PAGE,
    EVENT_ORDER,
    HOME_PAGE,
    PLAY_PAGE,
    plays,
)

PLAYS_BY_HOUR = """
    SELECT hour, count(*) AS plays
    FROM (SELECT utc_hour(ts) AS hour FROM event_log WHERE page = 'NextSong')
    GROUP BY hour
    ORDER BY hour
"""

# 2**14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_reverse_running_total = partial(
    running_total, chunk_width=MILLIS_PER_HOUR, descending=True
)


def query_log(events: DataFrame, sql: str) -> DataFrame:
    """Run SQL over the `event_log` view, with `utc_hour(ts)` and any registered function."""
    spark = events.sparkSession
    hour_expr = f"CAST(pmod(ts, {MILLIS_PER_DAY}) DIV {MILLIS_PER_HOUR} AS INT)"
    register_sql_function(spark, "utc_hour(ts BIGINT)", "INT", hour_expr)
    return run_sql(spark, sql, event_log=events)


def assign_phases(
    events: DataFrame,
    is_marker: Callable[[Column], Column] = lambda page: page == DOWNGRADE_PAGE,
) -> DataFrame:
    """Compute `phase`, the number of a logged-in user's marker events at or after each event.

    Phase 0 follows a user's last downgrade, and phase 1 leads up to it. `is_marker` is a predicate
    on the page column; wrap a plain Python predicate in `make_python_udf` to use it here.
    """
    flag = F.zeroifnull(is_marker(F.col("page")).cast("int")).alias("downgraded")
    df = drop_missing_keys(events, "user_id").select(
        "user_id", *EVENT_ORDER, "page", "level", flag
    )
    return _reverse_running_total(
        df, "user_id", ["ts"], "downgraded", "phase", ties_share=True
    )


def activity_by_phase(events: DataFrame) -> DataFrame:
    """Count active users, events and plays by phase and subscription level."""
    per_user = (
        assign_phases(events)
        .groupBy("user_id", "phase", "level")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        )
    )
    return per_user.groupBy("phase", "level").agg(
        F.count("*").alias("users"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
    )


def _filter_plays_and_home_visits(events: DataFrame, *columns: str) -> DataFrame:
    is_home = (F.col("page") == HOME_PAGE).cast("int").alias("is_home")
    return events.filter(F.col("page").isin(PLAY_PAGE, HOME_PAGE)).select(
        *columns, is_home
    )


def assign_home_visit_periods(events: DataFrame) -> DataFrame:
    """Assign a `period` to each play and home visit.

    The period is a row-based running count of the user's home visits, newest first.
    """
    df = _filter_plays_and_home_visits(events, "user_id", *EVENT_ORDER, "page")
    with_period = _reverse_running_total(
        df, "user_id", EVENT_ORDER, "is_home", "period"
    )
    return with_period.drop("is_home")


def plays_between_home_visits(events: DataFrame) -> DataFrame:
    """Compute the average number of plays between home visits, excluding periods with no plays."""
    df = _filter_plays_and_home_visits(events, "user_id", "ts")
    with_period = _reverse_running_total(
        df, "user_id", ["ts"], "is_home", "period", ties_share=True
    )
    periods = with_period.filter("is_home = 0").groupBy("user_id", "period").count()
    totals = periods.agg(
        F.zeroifnull(F.sum("count")).alias("plays"), F.count("*").alias("periods")
    )
    return totals.withColumn("average_plays", F.try_divide("plays", "periods"))


def songs_per_session(events: DataFrame) -> DataFrame:
    """Compute the average number of songs per session, including sessions with no songs."""
    sessions = events.groupBy("session_id").agg(F.count("song").alias("songs"))
    totals = sessions.agg(
        F.count("session_id").alias("sessions"),
        F.zeroifnull(F.sum("songs")).alias("songs"),
    )
    return totals.withColumn("average_songs", F.try_divide("songs", "sessions"))


def pages_not_visited(events: DataFrame) -> DataFrame:
    """Return the logged pages that each user never visited; an empty ID counts as a user."""
    return find_missing_pairs(events, "user_id", "page")


def count_users_by(events: DataFrame, segment: str) -> DataFrame:
    """Return the exact distinct user count for each value of the `segment` column."""
    return events.groupBy(segment).agg(F.count_distinct("user_id").alias("users"))


def most_played_artists(events: DataFrame) -> DataFrame:
    """Return the artist with the most plays, including ties."""
    valid_plays = plays(events).filter("artist IS NOT NULL")
    return top_with_ties(
        valid_plays.groupBy("artist").agg(F.count("*").alias("plays")), "plays"
    )


def song_play_counts(events: DataFrame) -> DataFrame:
    """Count plays per title using a map step that emits (title, 1) and a reduce step that sums."""
    valid_plays = plays(events).filter("song IS NOT NULL")
    counts = map_reduce(
        valid_plays, lambda play: F.array(F.struct(play.song, F.lit(1))), F.sum
    )
    return counts.toDF("song", "plays")


def listening_time(events: DataFrame) -> DataFrame:
    """Sum seconds played per artist, ignoring plays with a missing artist or length."""
    valid_plays = plays(events).select("artist", "length").dropna()
    return valid_plays.groupBy("artist").agg(F.sum("length").alias("seconds"))


def approximate_listeners(events: DataFrame) -> DataFrame:
    """Count plays exactly and estimate distinct listeners per UTC day, per month and `all` time.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the rollups.
    """
    user_plays = drop_missing_keys(plays(events), "user_id")
    daily = user_plays.groupBy(
        truncate_millis("ts", MILLIS_PER_DAY).alias("midnight")
    ).agg(
        F.count("*").alias("plays"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    )
    day = from_epoch_millis("midnight").cast("date").cast("string")
    period = F.explode(
        F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    ).alias("period")
    return (
        daily.select(period, "plays", "sketch")
        .groupBy("period")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )
