"""DuckDB reference queries that compute the bike-share job results from the source tables."""

from starwright.sources.packed_sql import csv_fields_sql

BIKE_TRIP_FACTS_LOAD = """
    SELECT bikeid, count(*) AS rides, max(tripduration) AS max_tripduration,
           min(tripduration) AS min_tripduration, avg(tripduration) AS average_tripduration
    FROM bike_trips GROUP BY ALL
"""

RIDER_COHORTS_LOAD = """
    SELECT 'older_riders' AS cohort, count(*) AS trips, min(birthyear) AS birthyear
    FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
    UNION ALL
    SELECT 'younger_riders', count(*), max(birthyear) FROM bike_trips WHERE birthyear > 2000
"""

STATIONS_LOAD = rf"""
    SELECT f[3] AS city, count(*) AS stations FROM ({csv_fields_sql("stations.csv")})
    WHERE len(f) = 7 AND list_count(f) = 7
      AND regexp_full_match(f[1], '[+-]?\d+') AND regexp_full_match(f[6], '[+-]?\d+')
      AND isfinite(try_cast(f[4] AS DOUBLE)) AND isfinite(try_cast(f[5] AS DOUBLE))
      AND try_strptime(f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY ALL
"""

ALL_STATION_TRAFFIC = """
    SELECT station_id, station_name, coalesce(departures, 0) AS num_departures,
           coalesce(arrivals, 0) AS num_arrivals
    FROM (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name,
                 count(*) OVER (PARTITION BY from_station_id) AS departures FROM bike_trips)
    FULL JOIN (SELECT to_station_id AS station_id, count(*) AS arrivals FROM bike_trips GROUP BY 1)
    USING (station_id)
"""

SORTED_TRIP_DURATIONS = """
    SELECT from_station_id AS station_id, list(tripduration ORDER BY tripduration) AS durations
    FROM bike_trips GROUP BY ALL
"""
