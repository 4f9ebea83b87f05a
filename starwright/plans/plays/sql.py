"""DuckDB reference queries over the source tables, defining each music report's expected output."""

NUMERIC_USER_ID = (
    "CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END"
)
EVENTS_WITH_NUMERIC_USER_ID = (
    f"SELECT * REPLACE ({NUMERIC_USER_ID} AS user_id) FROM play_log"
)
PLAYS_WITH_NUMERIC_USER_ID = (
    f"SELECT * FROM ({EVENTS_WITH_NUMERIC_USER_ID}) WHERE page = 'NextSong'"
)
USER_PLAYS = f"{PLAYS_WITH_NUMERIC_USER_ID} AND user_id IS NOT NULL"
NEWEST_FIRST = "ORDER BY ts DESC, session_id DESC, item_in_session DESC"

DIM_SONGS = """
    SELECT song_id, title, artist_id, year, duration FROM song_catalog
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY track_id DESC) = 1
"""

DIM_ARTISTS = """
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY track_id DESC) = 1
"""

DIM_USERS_DISTINCT = f"""
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM ({USER_PLAYS})
"""

DIM_USERS_HISTORY = f"""
    WITH changes AS (
        SELECT *, (first_name, last_name, gender, level) AS details FROM ({USER_PLAYS})
        QUALIFY details IS DISTINCT FROM lead(details) OVER (PARTITION BY user_id {NEWEST_FIRST})
    )
    SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts) AS valid_from,
           lag(valid_from) OVER (PARTITION BY user_id {NEWEST_FIRST}) AS valid_to
    FROM changes
"""

LATEST_USERS = f"""
    SELECT user_id, first_name, last_name, gender, level, ts FROM ({USER_PLAYS})
    QUALIFY row_number() OVER (PARTITION BY user_id {NEWEST_FIRST}) = 1
"""

_LISTENS = f"""
    SELECT * REPLACE (nullif(song, '') AS song), concat(first_name, ' ', last_name) AS user_name
    FROM ({EVENTS_WITH_NUMERIC_USER_ID}) WHERE artist <> ''
"""

SESSION_HISTORY_LOAD = f"""
    SELECT session_id, item_in_session, artist, song, length::FLOAT AS length FROM ({_LISTENS})
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session {NEWEST_FIRST}) = 1
"""

SESSION_PLAYLIST_LOAD = f"""
    SELECT user_id, session_id, item_in_session, artist, song, user_name FROM ({_LISTENS})
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, item_in_session {NEWEST_FIRST}) = 1
"""

SONG_LISTENERS_LOAD = f"""
    SELECT song, user_id, user_name FROM ({_LISTENS})
    WHERE user_id IS NOT NULL AND song IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song, user_id {NEWEST_FIRST}) = 1
"""


def _build_lookup_sql(lookup_name: str, table_sql: str, columns: str, key: str) -> str:
    keys_by_frequency = f"SELECT row({columns}) FROM stored GROUP BY {columns} ORDER BY -count(*), {columns}"
    return f"""(
        WITH stored AS ({table_sql}) SELECT '{lookup_name}' AS lookup, * FROM stored
        WHERE row({columns}) = row({key}) OR row({columns}) = ({keys_by_frequency} LIMIT 1)
    )"""


_SESSION_ITEM_LOOKUP = _build_lookup_sql(
    "session_item", SESSION_HISTORY_LOAD, "session_id, item_in_session", "338, 4"
)
_SESSION_PLAYLIST_LOOKUP = _build_lookup_sql(
    "session_playlist", SESSION_PLAYLIST_LOAD, "user_id, session_id", "10, 182"
)
_SONG_LISTENERS_LOOKUP = _build_lookup_sql(
    "song_listeners", SONG_LISTENERS_LOAD, "song", "'All Hands Against His Own'"
)

KEYED_TABLE_LOOKUPS = f"""
    SELECT lookup, user_id, session_id, item_in_session, song, artist, length, user_name, position
    FROM (
        FROM {_SESSION_ITEM_LOOKUP} UNION ALL BY NAME FROM {_SONG_LISTENERS_LOOKUP} UNION ALL BY NAME
        SELECT *, row_number() OVER (
            PARTITION BY user_id, session_id ORDER BY item_in_session)::INT AS position
        FROM {_SESSION_PLAYLIST_LOOKUP}
    )
"""

DATABASE_ROUND_TRIP = (
    "SELECT track_id, song_id, title, artist_id, year, duration FROM song_catalog"
)

RECORDINGS = f"""
    SELECT song_id, artist_id, title, name, duration
    FROM ({DIM_SONGS}) JOIN ({DIM_ARTISTS}) USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1
"""

DISTINCT_MATCHED_PLAYS = f"""
    SELECT DISTINCT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id,
           location, user_agent
    FROM ({PLAYS_WITH_NUMERIC_USER_ID}) JOIN song_catalog ON title = song AND artist_name = artist
"""

PLAY_STAR_ROW_COUNTS = f"""
    WITH songplays AS ({DISTINCT_MATCHED_PLAYS})
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM play_log
    UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
    UNION ALL SELECT 'songplays', count(*) FROM songplays
    UNION ALL SELECT 'time', count(DISTINCT start_time) FROM songplays
    UNION ALL SELECT 'users', count(*) FROM ({DIM_USERS_DISTINCT})
    UNION ALL SELECT 'songs', count(*) FROM (
        SELECT DISTINCT song_id, title, artist_id, year, duration
        FROM song_catalog WHERE song_id IS NOT NULL)
    UNION ALL SELECT 'artists', count(*) FROM (
        SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM song_catalog WHERE artist_id IS NOT NULL)
"""

PLAYS_BY_SONG_AND_ARTIST = f"""
    SELECT song_id, title, name, count(*) AS plays
    FROM ({USER_PLAYS}) JOIN ({RECORDINGS}) ON title = song AND name = artist AND duration = length
    GROUP BY ALL
"""

PLAYS_BY_HOUR = """
    SELECT hour(epoch_ms(ts))::INT AS hour, count(*) AS plays
    FROM play_log WHERE page = 'NextSong' GROUP BY ALL
"""

DOWNGRADE_PHASES = """
    SELECT user_id, ts, session_id, item_in_session, page, level,
           (page = 'Submit Downgrade')::INT AS downgraded,
           sum(downgraded) OVER (PARTITION BY user_id ORDER BY ts DESC)::BIGINT AS phase
    FROM play_log WHERE user_id <> ''
"""

DOWNGRADE_PHASE_ACTIVITY = f"""
    SELECT phase, level, count(DISTINCT user_id) AS users, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays
    FROM ({DOWNGRADE_PHASES}) GROUP BY ALL
"""

HOME_VISIT_RUNNING_COUNT = f"""
    SELECT user_id, ts, session_id, item_in_session, page,
           sum((page = 'Home')::INT) OVER (
               PARTITION BY user_id {NEWEST_FIRST} ROWS UNBOUNDED PRECEDING)::BIGINT AS period
    FROM play_log WHERE page IN ('NextSong', 'Home')
"""

PLAYS_BETWEEN_HOME_VISITS = """
    SELECT count(*) AS plays, count(DISTINCT (user_id, period)) AS periods,
           plays / nullif(periods, 0) AS average_plays
    FROM (
        SELECT user_id, page,
               sum((page = 'Home')::INT) OVER (PARTITION BY user_id ORDER BY ts DESC) AS period
        FROM play_log)
    WHERE page = 'NextSong'
"""

SONGS_PER_SESSION = """
    SELECT count(DISTINCT session_id) AS sessions, count(song) AS songs,
           songs / nullif(sessions, 0) AS average_songs
    FROM play_log
"""

PAGES_NOT_VISITED = """
    SELECT user_id, unnest((SELECT list(DISTINCT page) FROM play_log)) AS page
    FROM (SELECT DISTINCT user_id FROM play_log WHERE user_id IS NOT NULL)
    EXCEPT SELECT user_id, page FROM play_log
"""

USERS_BY_GENDER = (
    "SELECT gender, count(DISTINCT user_id) AS users FROM play_log GROUP BY ALL"
)

MOST_PLAYED_ARTISTS = """
    SELECT artist, count(*) AS plays FROM play_log
    WHERE page = 'NextSong' AND artist IS NOT NULL
    GROUP BY artist QUALIFY rank() OVER (ORDER BY plays DESC) = 1
"""

SONG_PLAY_COUNTS = """
    SELECT song, count(*) AS plays FROM play_log
    WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL
"""

LISTENING_TIME_BY_ARTIST = """
    SELECT artist, sum(length) AS seconds FROM play_log
    WHERE page = 'NextSong' AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL
"""

_NUMERIC_COLUMNS = "item_in_session length registration session_id status ts".split()
_TEXT_COLUMNS = (
    "artist auth first_name gender last_name level location method page song user_agent user_id"
).split()

DESCRIBE_PLAY_LOG = " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
                   stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min_value,
                   max({name})::DOUBLE AS max_value, NULL::TEXT AS min_text, NULL::TEXT AS max_text
            FROM play_log"""
        for name in _NUMERIC_COLUMNS
    ]
    + [
        f"""SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name})
            FROM play_log"""
        for name in _TEXT_COLUMNS
    ]
)

EXACT_DISTINCT_LISTENERS = """
    SELECT period, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM (
        SELECT user_id, epoch_ms(ts) AS moment,
               unnest([strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m'), 'all']) AS period
        FROM play_log WHERE page = 'NextSong' AND user_id <> '')
    GROUP BY ALL
"""

CATALOG_MATCH_RATE = " UNION ALL ".join(
    f"""SELECT '{rule}' AS match_on, count(*) AS plays, count(*) FILTER (known) AS matched,
               matched / nullif(plays, 0) AS match_rate
        FROM (SELECT EXISTS (FROM song_catalog WHERE {condition}) AS known
              FROM play_log WHERE page = 'NextSong')"""
    for rule, condition in {
        "artist": "artist_name = artist",
        "artist_title": "artist_name = artist AND title = song",
        "artist_title_duration": "artist_name = artist AND title = song AND duration = length",
    }.items()
)

UNMATCHED_NAMES = """
    SELECT artist, song, count(*) AS plays,
           EXISTS (FROM song_catalog WHERE artist_name = artist) AS artist_known
    FROM play_log
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
      AND NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song)
    GROUP BY artist, song
"""

ARTIST_IDENTITY_GROUPS = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_id IS NOT NULL
    ), reached(artist_id, other_id) AS (
        SELECT artist_id, artist_id FROM credits
        UNION
        SELECT reached.artist_id, namesake.artist_id
        FROM reached
        JOIN credits own ON own.artist_id = other_id AND own.artist_name <> ''
        JOIN credits namesake ON namesake.artist_name = own.artist_name
    )
    SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT artist_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
"""

ARTIST_CREDITS = r"""
    WITH parts AS (
        SELECT track_id, artist_id, trim(unnest(names), ' ') AS credited_name,
               generate_subscripts(names, 1) AS place
        FROM (
            SELECT *,
                regexp_split_to_array(artist_name, '(?i);| (/|feat\.|featuring|with) ') AS names
            FROM song_catalog
        )
    ), credits AS (
        SELECT track_id, artist_id, credited_name, count(*) OVER (PARTITION BY track_id) AS singers,
               row_number() OVER (PARTITION BY track_id ORDER BY min(place))::INT AS position
        FROM parts WHERE credited_name <> '' GROUP BY track_id, artist_id, credited_name
    ), own_ids AS (
        SELECT credited_name, artist_id AS credited_artist_id FROM credits
        WHERE singers = 1 AND artist_id IS NOT NULL GROUP BY credited_name, artist_id
        QUALIFY row_number() OVER (PARTITION BY credited_name ORDER BY -count(*), artist_id) = 1
    )
    SELECT track_id, position, credited_name, credited_artist_id
    FROM credits LEFT JOIN own_ids USING (credited_name)
"""
