"""DuckDB SQL equivalents of the data quality reports, written against the source tables."""

from starwright.plans.arrivals.sql import CODE_DIMENSIONS

QUALITY_GATE = """
    SELECT check_name, observed, expected::BIGINT AS expected,
           if(expected = 1, observed >= 1, observed = 0) AS passed
    FROM (
        SELECT 'play_log_has_rows' AS check_name, count(*) AS observed, 1 AS expected FROM play_log
        UNION ALL SELECT 'song_catalog_has_rows', count(*), 1 FROM song_catalog
        UNION ALL SELECT 'bike_trips_has_rows', count(*), 1 FROM bike_trips
        UNION ALL SELECT 'tracks_without_id', count(*) - count(track_id), 0 FROM song_catalog
        UNION ALL SELECT 'songs_without_id', count(*) - count(song_id), 0 FROM song_catalog
        UNION ALL SELECT 'plays_without_user', count(*) - count(nullif(user_id, '')), 0
                  FROM play_log WHERE page = 'NextSong')
"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM {table}) - coalesce(sum(n), 0)::BIGINT AS null_key_rows,
               count(*) FILTER (n > 1) AS repeated_keys,
               (SELECT count(*) FROM {table}) = count(*) AS passed
        FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {table})
              WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})"""
    for table, key in {
        "play_log": "session_id, item_in_session",
        "song_catalog": "song_id",
        "arrivals": "i94yr, i94mon, cicid",
        "bike_trips": "trip_id",
        "payments": "payment_id",
        "rentals": "rental_id",
    }.items()
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}.{column}' AS child, count(*) AS orphan_rows,
               count(DISTINCT {column}) AS orphan_keys, count(*) = 0 AS passed
        FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_values})"""
    for child, column, parent_values in (
        ("payments", "rental_id", "rental_id FROM rentals"),
        ("payments", "customer_id", "customer_id FROM renters"),
        ("rentals", "customer_id", "customer_id FROM renters"),
        ("rentals", "inventory_id", "inventory_id FROM inventory"),
        ("inventory", "film_id", "film_id FROM films"),
        (
            "arrivals",
            "i94port",
            f"code FROM ({CODE_DIMENSIONS}) WHERE format_name = 'i94prtl'",
        ),
        (
            "arrivals",
            "i94addr",
            f"code FROM ({CODE_DIMENSIONS}) WHERE format_name = 'i94addrl'",
        ),
    )
)

CHECK_DOMAINS = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS rule_name, count(v) AS checked,
               count(v) FILTER (NOT ({rule})) AS violations, violations = 0 AS passed
        FROM (SELECT {column} AS v FROM {table})"""
    for table, column, rule in (
        ("films", "rating", "v IN ('G', 'PG', 'PG-13', 'R', 'NC-17')"),
        ("films", "release_year", "v BETWEEN 1901 AND 2155"),
        ("play_log", "level", "v IN ('free', 'paid')"),
        ("arrivals", "i94mode", "v IN (1, 2, 3, 9)"),
        ("arrivals", "i94visa", "v IN (1, 2, 3)"),
        ("arrivals", "arrdate", "isfinite(v) AND v = trunc(v)"),
        ("arrivals", "depdate", "isfinite(v) AND v = trunc(v)"),
    )
)
