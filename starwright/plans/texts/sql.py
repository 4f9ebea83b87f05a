"""DuckDB reference queries for the text reports, run against the source table."""

WORD_COUNT = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_split_to_array(text, '[[:space:]]+')) AS word FROM documents)
    GROUP BY ALL
"""

PROPER_NOUN_COUNTS = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)
    WHERE regexp_full_match(word, '\p{Lu}\p{Ll}+') GROUP BY ALL
"""
