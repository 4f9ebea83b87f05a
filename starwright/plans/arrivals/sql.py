"""DuckDB reference queries that reproduce the arrival jobs and reports from the source tables."""

from starwright.functions.places import US_STATES
from starwright.sources.packed_sql import csv_fields_sql, json_values_sql

_RECORD_COUNT = "count(DISTINCT (i94yr, i94mon, cicid))"
_SUMMARY_STATS = """
    avg(n) AS mean, median(n) AS median, stddev_samp(n) AS stddev, min(n) AS min_count,
    max(n) AS max_count
"""


def _cast_integer(expr: str, data_type: str = "INT") -> str:
    return f"try_cast(trunc(try_cast({expr} AS DOUBLE)) AS {data_type})"


def _cast_finite_double(expr: str) -> str:
    return f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def _null_if_out_of_range(date_expr: str) -> str:
    return f"if(year(try({date_expr})) BETWEEN 1 AND 9999, try({date_expr}), NULL)"


def _from_sas_days(days_expr: str) -> str:
    return _null_if_out_of_range(f"DATE '1960-01-01' + {_cast_integer(days_expr)}")


def _parse_compact_date(expr: str, date_format: str) -> str:
    quarter_date = (
        f"make_date({expr}[5:8]::INT, {expr}[2]::INT * 3 - 2, 1) + {expr}[3:4]::INT"
    )
    calendar_date = f"strptime({expr}, '{date_format}')::DATE"
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN {_null_if_out_of_range(calendar_date)}
             WHEN regexp_full_match({expr}, 'Q[1-4][0-9]{{6}}') AND {expr}[5:8] <> '0000'
             THEN {_null_if_out_of_range(quarter_date)} END
    """


def _replace_null_strings(records_sql: str) -> str:
    return f"SELECT [nullif(field, 'null') FOR field IN f] AS f FROM ({records_sql})"


STAGE_ARRIVALS = f"""
    SELECT DISTINCT {_cast_integer("cicid", "BIGINT")} AS cicid, {_cast_integer("i94yr")} AS i94yr,
           {_cast_integer("i94mon")} AS i94mon, {_cast_integer("i94cit")} AS i94cit,
           {_cast_integer("i94res")} AS i94res, i94port, {_from_sas_days("arrdate")} AS arrdate,
           {_cast_integer("i94mode")} AS i94mode, i94addr, {_from_sas_days("depdate")} AS depdate,
           {_cast_integer("i94bir")} AS i94bir, {_cast_integer("i94visa")} AS i94visa,
           {_parse_compact_date("dtadfile", "%Y%m%d")} AS dtadfile, visapost, entdepa, entdepd, matflag,
           {_cast_integer("biryear")} AS biryear, {_parse_compact_date("dtaddto", "%m%d%Y")} AS dtaddto, gender,
           airline, {_cast_integer("admnum", "BIGINT")} AS admnum, fltno, visatype
    FROM arrivals
"""

_AIRPORT_FIELDS = _replace_null_strings(csv_fields_sql("airports.csv"))

STAGE_AIRPORTS = f"""
    SELECT f[1] AS ident, f[2] AS type, f[3] AS name, f[6] AS iso_country, f[7] AS iso_region,
           f[8] AS municipality, f[9] AS iata_code, f[10] AS coordinates,
           CASE WHEN regexp_extract(f[7], '-(.*)', 1) IN {tuple(US_STATES)}
                THEN regexp_extract(f[7], '-(.*)', 1)
                WHEN f[7][:2] IN ('PR', 'GU', 'VI') THEN split_part(f[7], '-', 1) END AS state,
           {_cast_integer("f[4]")} AS elevation
    FROM ({_AIRPORT_FIELDS}) WHERE f[6] = 'US'
"""

AIRPORT_POINTS = rf"""
    SELECT f[1] AS ident, f[6] AS iso_country, split_part(pair, ',', 1)::DOUBLE AS longitude,
           split_part(pair, ',', 2)::DOUBLE AS latitude,
           coalesce(f[6] IN ('US', 'PR', 'GU', 'VI'), false) AS is_us
    FROM (SELECT f, if(regexp_full_match(f[10] || ',', '( *[+-]?(\d+\.?\d*|\.\d+) *,){{2}}'),
                       f[10], NULL) AS pair
          FROM ({_AIRPORT_FIELDS}))
"""

STAGE_DEMOGRAPHICS = f"""
    SELECT f[1] AS city, f[2] AS state, {_cast_finite_double("f[3]")} AS median_age,
           {_cast_integer("f[4]")} AS male_population, {_cast_integer("f[5]")} AS female_population,
           {_cast_integer("f[6]")} AS total_population, {_cast_integer("f[7]")} AS number_of_veterans,
           {_cast_integer("f[8]")} AS foreign_born, {_cast_finite_double("f[9]")} AS average_household_size,
           f[10] AS state_code, f[11] AS race, {_cast_integer("f[12]")} AS count
    FROM ({_replace_null_strings(csv_fields_sql("demographics.csv", ";"))})
"""

MATCH_CITY_STATES = rf"""
    WITH candidates AS (
        SELECT path[10:-6] AS city, place, text AS address, lower(city) AS wanted,
               lower(split_part(text, ',', 1)) AS offered,
               list_sort(list_distinct(regexp_extract_all(wanted, '[\pL\p{{Nd}}]+'))) AS ours,
               list_sort(list_distinct(regexp_extract_all(offered, '[\pL\p{{Nd}}]+'))) AS theirs,
               array_to_string(ours, ' ') AS our_text, array_to_string(theirs, ' ') AS their_text,
               array_to_string([
                   CASE rtrim(piece, '.') WHEN 'st' THEN 'saint' WHEN 'ft' THEN 'fort'
                                          WHEN 'mt' THEN 'mount' ELSE piece END
                   FOR piece IN regexp_extract_all(offered, '[\pL\p{{Nd}}]+\.?|.')], '') AS expanded
        FROM ({json_values_sql("geocodes/.*[.]json", "$.results[*].formatted_address")})
    ), fitting AS (
        SELECT city, arg_min(address, place) AS address FROM candidates
        WHERE contains(offered, wanted) OR contains(expanded, wanted)
           OR (len(ours) > 0 AND ours <@ theirs) OR (len(theirs) > 0 AND theirs <@ ours)
           OR levenshtein(our_text, their_text) * 10 < greatest(len(our_text), len(their_text))
        GROUP BY ALL
    )
    SELECT city, address, CASE
        WHEN city NOT IN (SELECT city FROM candidates)
            THEN CASE lower(city) WHEN 'corona' THEN 'CA' WHEN 'nuevo laredo' THEN 'TX' END
        WHEN split(address, ',')[-2] = 'Washington' THEN 'DC'
        ELSE nullif(regexp_extract(split(address, ',')[-2], '[A-Z].*[A-Z]'), '') END AS state
    FROM (SELECT DISTINCT city FROM city_temperatures WHERE country = 'United States')
    LEFT JOIN fitting USING (city)
"""

_READINGS_WITH_STATE = rf"""
    city_temperatures JOIN ({MATCH_CITY_STATES}) USING (city)
    WHERE country = 'United States' AND regexp_full_match(latitude, '\d+(\.\d+)?[NSEW]')
      AND regexp_full_match(longitude, '\d+(\.\d+)?[NSEW]')
"""

STAGED_TEMPERATURES = f"""
    SELECT dt, average_temperature, average_temperature_uncertainty, nullif(city, '') AS city,
           state, country
    FROM {_READINGS_WITH_STATE}
"""

TEMPERATURE_PLACES = f"""
    SELECT DISTINCT city, country,
           latitude[:-2]::DOUBLE * if(latitude[-1] IN ('S', 'W'), -1, 1) AS latitude,
           longitude[:-2]::DOUBLE * if(longitude[-1] IN ('S', 'W'), -1, 1) AS longitude, state
    FROM {_READINGS_WITH_STATE}
"""

CODE_ENTRIES = r"""
    SELECT format_name, trim(entry.code, '''') AS code,
           replace(entry.label, '''''', '''') AS label, line_no
    FROM (
        SELECT line_no,
               regexp_extract(line, $re$^\s*(\d+|'[^']*')\s*=\s*'((?:[^']|'')*)'\s*;?\s*\z$re$,
                              ['code', 'label']) AS entry,
               last_value(nullif(regexp_extract(line, '^\s*value\s+\$?(\w+)\s*$', 1), '')
                          IGNORE NULLS) OVER (ORDER BY line_no) AS format_name
        FROM open_data_lines WHERE path = 'labels.sas')
    WHERE format_name IS NOT NULL AND entry.code <> ''
"""

CODE_DIMENSIONS = f"""
    SELECT format_name, code, arg_max(label, line_no) AS label FROM ({CODE_ENTRIES}) GROUP BY ALL
"""

DIM_PORT = f"""
    SELECT code, label,
           CASE WHEN is_placeholder THEN NULL WHEN len(parts) = 1 THEN label
                ELSE trim(array_to_string(parts[:-2], ','), ' ') END AS city,
           if(NOT is_placeholder AND len(parts) > 1 AND regexp_full_match(word, '[A-Z][A-Z]'),
              word, NULL) AS state,
           is_placeholder
    FROM (
        SELECT *, split(label, ',') AS parts, split_part(trim(parts[-1], ' '), ' ', 1) AS word,
               label LIKE 'No PORT Code%' OR label LIKE 'Collapsed%' AS is_placeholder
        FROM (SELECT code, trim(label, ' ') AS label
              FROM ({CODE_DIMENSIONS}) WHERE format_name = 'i94prtl'))
"""

ENRICHED_ARRIVALS_LOAD = f"""
    WITH weather AS (
        SELECT upper(city) AS place, state, year(dt) AS i94yr, month(dt) AS i94mon,
               avg(average_temperature) AS average_temperature
        FROM ({STAGED_TEMPERATURES}) GROUP BY ALL
    ), people AS (
        SELECT upper(city) AS place, state_code AS state,
               max(total_population) AS total_population, max(foreign_born) AS foreign_born
        FROM ({STAGE_DEMOGRAPHICS}) GROUP BY 1, 2
    ), ports AS (SELECT code AS i94port, city, upper(city) AS place, state FROM ({DIM_PORT}))
    SELECT cicid, i94yr, i94mon, i94port, arrdate, city AS port_city, state AS port_state,
           average_temperature, total_population, foreign_born
    FROM ({STAGE_ARRIVALS}) LEFT JOIN ports USING (i94port)
    LEFT JOIN weather USING (place, state, i94yr, i94mon) LEFT JOIN people USING (place, state)
"""

DIM_GEOGRAPHY = f"""
    SELECT DISTINCT replace(s.path[8:-13], '_', ' ') AS country, s.text AS state, c.text AS city
    FROM ({json_values_sql("places/[^/]+_states[.]json", "$[*].state_name")}) s
    LEFT JOIN ({json_values_sql("places/.*_cities[.]json", "$[*].city_name")}) c
           ON c.path = s.path[:-13] || '/' || s.text || '_cities.json'
"""

ARRIVAL_SNOWFLAKE_LOAD = f"""
    WITH visits AS ({STAGE_ARRIVALS}), readings AS ({STAGED_TEMPERATURES}),
         people AS ({STAGE_DEMOGRAPHICS}), codes AS ({CODE_DIMENSIONS})
    SELECT 'fact_arrival' AS table_name, count(*) AS row_count FROM visits
    UNION ALL SELECT 'fact_temperature', count(*) FROM readings
    UNION ALL SELECT 'fact_demographic', count(*) FROM people
    UNION ALL SELECT 'dim_country', count(*) FROM codes WHERE format_name = 'i94cntyl'
    UNION ALL SELECT 'dim_port', count(*) FROM codes WHERE format_name = 'i94prtl'
    UNION ALL SELECT 'dim_mode', count(*) FROM codes WHERE format_name = 'i94model'
    UNION ALL SELECT 'dim_visa_type', count(DISTINCT visatype) FROM visits
    UNION ALL SELECT 'dim_airline', count(DISTINCT airline) FROM visits
    UNION ALL SELECT 'dim_person', count(DISTINCT (gender, biryear)) FROM visits
    UNION ALL SELECT 'dim_time', count(dt) FROM (
        SELECT dt FROM readings UNION SELECT arrdate FROM visits UNION SELECT depdate FROM visits)
    UNION ALL SELECT 'dim_geography', count(state || city) FROM (
        SELECT state, upper(city) AS city FROM readings
        UNION SELECT state_code, upper(city) FROM people
        UNION SELECT state, upper(city) FROM ({DIM_PORT}))
"""

REGISTER_LAKE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                ELSE lower(column_type) END AS data_type,
               (SELECT count(*) FROM ({query})) AS row_count
        FROM (DESCRIBE {query})"""
    for table, query in {
        "stage_arrivals": STAGE_ARRIVALS,
        "stage_airports": STAGE_AIRPORTS,
        "stage_demographics": STAGE_DEMOGRAPHICS,
        "stage_temperatures": STAGED_TEMPERATURES,
    }.items()
)

ARRIVAL_NULL_PROFILE = """
    SELECT column_name, total - filled AS null_count,
           (100 * null_count // nullif(total, 0))::INT AS null_percent,
           10 * null_count > 9 * total AS is_sparse
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM arrivals)
          ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled)
"""

CLASSIFY_VISA_TYPES = f"""
    SELECT visatype, coalesce(visa_class, 'unknown') AS visa_class, f[2] AS label, row_count
    FROM (SELECT visatype, count(*) AS row_count FROM arrivals GROUP BY ALL)
    LEFT JOIN (
        SELECT *, 'nonimmigrant' AS visa_class FROM ({csv_fields_sql("visas/nonimmigrant.csv")})
        UNION ALL SELECT *, 'immigrant' FROM ({csv_fields_sql("visas/immigrant.csv")})
    ) known ON f[1] = visatype
    QUALIFY row_number() OVER (
        PARTITION BY visatype ORDER BY known.visa_class DESC, line_no DESC) = 1
"""

ARRIVALS_BY_OCCUPATION_AND_VISA = f"""
    SELECT occup, visatype, {_RECORD_COUNT} AS records FROM arrivals GROUP BY ALL
"""

ARRIVALS_BY_ORIGIN_COUNTRY = f"""
    SELECT code, country, {_RECORD_COUNT} FILTER (is_citizen) AS citizens,
           {_RECORD_COUNT} FILTER (NOT is_citizen) AS residents
    FROM (SELECT *, {_cast_integer("i94cit")} AS code, true AS is_citizen FROM arrivals
          UNION ALL SELECT *, {_cast_integer("i94res")}, false FROM arrivals)
    LEFT JOIN (SELECT try_cast(code AS INT) AS code, arg_max(label, line_no) AS country
               FROM ({CODE_ENTRIES}) WHERE format_name = 'i94cntyl' GROUP BY 1) USING (code)
    WHERE code IS NOT NULL GROUP BY ALL
"""

ARRIVAL_COUNT_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, value, '{period}' AS period, count(*) AS periods,
               {_SUMMARY_STATS}
        FROM (SELECT {value_expr} AS value, date_trunc('{period}', {_from_sas_days("arrdate")}) AS start,
                     {_RECORD_COUNT} AS n
              FROM arrivals WHERE start IS NOT NULL GROUP BY ALL)
        GROUP BY value"""
    for dimension, value_expr in {
        "i94port": "i94port",
        "visatype": "visatype",
        "gender": "gender",
        "biryear": f"{_cast_integer('biryear', 'BIGINT')}::TEXT",
    }.items()
    for period in ("day", "month", "year")
)

AIRPORT_ARRIVAL_STATISTICS = f"""
    SELECT iata_code, ident, name, state, count(*) AS days, {_SUMMARY_STATS}
    FROM (SELECT i94port AS iata_code, {_from_sas_days("arrdate")} AS day, {_RECORD_COUNT} AS n
          FROM arrivals WHERE i94mode = 1 AND day IS NOT NULL GROUP BY ALL)
    JOIN (SELECT * FROM ({STAGE_AIRPORTS}) WHERE ident IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY iata_code ORDER BY ident, name NULLS LAST, state NULLS LAST) = 1)
    USING (iata_code) GROUP BY ALL
"""

# Detect NaN by string comparison: DuckDB evaluates `isnan` from Parquet statistics, which omit NaN.
TOP_AIRLINE_PER_MONTH = f"""
    SELECT {_cast_integer("i94yr")} AS year, {_cast_integer("i94mon")} AS month, airline, {_RECORD_COUNT} AS visitors
    FROM arrivals WHERE airline <> '' AND concat(i94yr, i94mon) NOT LIKE '%nan%'
    GROUP BY year, month, airline
    QUALIFY rank() OVER (PARTITION BY year, month ORDER BY visitors DESC) = 1
"""

STATE_MONTH_PROFILE = f"""
    SELECT state, year, month, arrivals, average_temperature, population, foreign_born
    FROM (SELECT i94addr AS state, i94yr AS year, i94mon AS month, count(*) AS arrivals
          FROM ({STAGE_ARRIVALS}) WHERE i94addr IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT state, year(dt) AS year, month(dt) AS month,
                      avg(average_temperature) AS average_temperature
               FROM ({STAGED_TEMPERATURES}) GROUP BY ALL) USING (state, year, month)
    LEFT JOIN (SELECT state, sum(total)::BIGINT AS population, sum(born)::BIGINT AS foreign_born
               FROM (SELECT state_code AS state, max(total_population) AS total,
                            max(foreign_born) AS born
                     FROM ({STAGE_DEMOGRAPHICS}) GROUP BY state_code, city)
               GROUP BY ALL) USING (state)
"""
