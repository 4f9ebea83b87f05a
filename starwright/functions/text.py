"""String cleaning, concatenation and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether `pattern` matches the entire string.

    Unlike a `$` anchor, this does not ignore a trailing newline.
    """
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def has_text(text: ColumnOrName) -> Column:
    """Return a filter condition that matches non-null, non-empty strings."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(has_text(text), as_column(text))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate a string to `max_length` characters; return null if it is empty or all spaces."""
    # Nearly all values are short and unpadded, and pass through without being copied.
    truncated = F.when(
        F.octet_length(text) > max_length, F.substring(text, 1, max_length)
    )
    return F.when(F.ltrim(text) != "", F.coalesce(truncated, text))


def concat_with_separator(
    first: ColumnOrName, separator: str, second: ColumnOrName
) -> Column:
    """Concatenate two strings with a separator; return null if either is null."""
    return F.concat(first, F.lit(separator), second)


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def sorted_array_join(texts: ColumnOrName, separator: str = ", ") -> Column:
    """Sort an array's non-null strings by code point and join them with `separator`."""
    return F.array_join(F.sort_array(texts), separator)


def group_concat(
    text: ColumnOrName, separator: str = ", ", distinct: bool = False
) -> Column:
    """Concatenate a group's non-null strings in sorted order; return null if there are none."""
    texts = F.collect_set(text) if distinct else F.collect_list(text)
    return F.when(F.size(texts) > 0, sorted_array_join(texts, separator))


def words(text: ColumnOrName) -> Column:
    """Tokenize a string into maximal runs of Unicode letters or decimal digits, in order."""
    return F.regexp_extract_all(text, F.lit(f"[{_LETTER_OR_DIGIT}]+"), 0)


def _normalize_nfkd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKD")


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name for matching: lowercase it and strip accents, whitespace and symbols.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF. Apply this to
    distinct names rather than to every row of a log.
    """
    # Mark the UDF nondeterministic so that a later filter or join cannot push it down below the
    # caller's distinct.
    decomposed = F.pandas_udf(_normalize_nfkd, "string").asNondeterministic()(text)
    return F.regexp_replace(F.lower(decomposed), f"[^{_LETTER_OR_DIGIT}]+", "")
