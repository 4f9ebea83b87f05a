"""DuckDB SQL builders for reading packed files in the reports' reference queries."""


def csv_fields_sql(path: str, separator: str = ",") -> str:
    """Build SQL that parses a packed CSV file into `line_no` and list `f`; empty fields are null."""
    field_pattern = f'("(?:[^"]|"")*"|[^{separator}]*){separator}'
    return f"""
        SELECT line_no, [
            nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || '{separator}', '{field_pattern}', 1)] AS f
        FROM open_data_lines WHERE path = '{path}' AND line_no > 1 AND line <> ''
    """


def json_values_sql(path_pattern: str, json_path: str) -> str:
    """Build SQL that extracts `json_path` from matching valid JSON files as (path, place, text)."""
    return f"""
        SELECT * FROM (
            SELECT path, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
            FROM (SELECT path, if(json_valid(line), line, 'null') ->> '{json_path}' AS texts
                  FROM open_data_lines WHERE regexp_full_match(path, '{path_pattern}')))
        WHERE text IS NOT NULL
    """
