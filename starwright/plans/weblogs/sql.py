"""DuckDB reference queries for the traffic reports, run against the source table."""

# Common Log Format. DuckDB's `\s` does not match vertical tabs, so use POSIX character classes.
_LINE_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'.replace(
    r"\S", "[^[:space:]]"
).replace(
    r"\s", "[[:space:]]"
)

PARSED_LINES = rf"""
    SELECT f.host, f.client_identd, f.user_id,
           try_strptime(f.stamp[:-7], '%d/%b/%Y:%H:%M:%S') - to_minutes(
               (f.stamp[-5] || '1')::INT * (f.stamp[-4:-3]::INT * 60 + f.stamp[-2:]::INT)
           ) AS request_time,
           f.method, f.endpoint, f.protocol, f.code::INT AS response_code,
           CASE WHEN f.size = '-' THEN 0
                WHEN regexp_full_match(f.size, '\d{{1,18}}') THEN f.size::BIGINT
           END AS content_size,
           if(f IS NULL, line, NULL) AS rejected_line
    FROM (
        SELECT line, if(regexp_matches(line, '{_LINE_PATTERN}'), regexp_extract(line, '{_LINE_PATTERN}', [
            'host', 'client_identd', 'user_id', 'stamp', 'method', 'endpoint', 'protocol', 'code',
            'size']), NULL) AS f
        FROM access_log)
"""

ACCESS_LOG_TOP = " UNION ALL ".join(
    f"""(SELECT '{field}' AS field, {field} AS value, count(*) AS requests FROM ({PARSED_LINES})
         WHERE rejected_line IS NULL GROUP BY ALL ORDER BY requests DESC, value LIMIT 10)"""
    for field in ("host", "endpoint")
)

ACCESS_LOG_LARGEST = f"""
    SELECT endpoint, content_size FROM ({PARSED_LINES}) WHERE content_size IS NOT NULL
    ORDER BY content_size DESC, endpoint LIMIT 10
"""

ACCESS_LOG_DAILY_TRAFFIC = f"""
    SELECT request_time::DATE AS day, response_code, count(*) AS lines,
           sum(content_size)::DECIMAL(38,0) AS bytes
    FROM ({PARSED_LINES}) GROUP BY ALL
"""

EXACT_ENDPOINT_COUNTS = f"""
    SELECT endpoint, count(*) AS requests FROM ({PARSED_LINES})
    WHERE rejected_line IS NULL GROUP BY ALL
"""
