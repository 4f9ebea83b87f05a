"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from starwright.plans.plays.sql import LATEST_USERS, NUMERIC_USER_ID


def _normalize_text_sql(*columns: str) -> str:
    return ", ".join(
        f"if(trim({c}, ' ') <> '', left({c}, 256), NULL) AS {c}" for c in columns
    )


STREAM_FACT_LOAD = f"""
    WITH events AS (
        SELECT date_trunc('second', epoch_ms(ts)) AS start_time, session_id, length,
               {_normalize_text_sql("song", "artist", "user_id", "level", "location", "user_agent")}
        FROM play_log WHERE page = 'NextSong'
    ), songs AS (
        SELECT duration, {_normalize_text_sql("title", "artist_name", "song_id", "artist_id")} FROM song_catalog
    )
    SELECT md5(session_id || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, start_time,
           {NUMERIC_USER_ID} AS user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM events
    LEFT JOIN songs ON title = song AND artist_name = artist AND round(duration) = round(length)
"""

STREAM_USER_UPSERT = LATEST_USERS

STREAM_HOURLY_PLAYS = """
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level,
           count(DISTINCT (session_id, item_in_session, ts)) AS plays
    FROM play_log WHERE page = 'NextSong' GROUP BY ALL
"""

STREAM_STATION_TRAFFIC = """
    SELECT station_id, count(*) FILTER (leaves) AS num_departures,
           count(*) FILTER (NOT leaves) AS num_arrivals
    FROM (SELECT from_station_id AS station_id, true AS leaves FROM bike_trips
          UNION ALL SELECT to_station_id, false FROM bike_trips)
    GROUP BY ALL
"""
