"""Word counts. With map-side aggregation, even frequent words are shuffled only once per task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Penn Treebank tags for singular and plural proper nouns.
PROPER_NOUN_TAGS = ("NNP", "NNPS")

# The lookbehind spans up to two code units to cover letters outside the Basic Multilingual Plane.
_CAPITALIZED_WORD = r"(?=\p{Lu})(?<!\p{L}{1,2})\p{Lu}\p{Ll}++(?!\p{L})"


def _count_occurrences(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count occurrences of each whitespace-delimited token, preserving case and punctuation.

    `column` may be a nested field path, such as `data.title`.
    """
    return _count_occurrences(
        texts.select(F.explode(F.split(column, r"\s+")).alias("word"))
    )


def tag_by_capitalization(text: Column) -> Column:
    """Tag capitalised words (one uppercase letter, then only lowercase) as proper nouns."""
    matches = F.regexp_extract_all(text, F.lit(_CAPITALIZED_WORD), 0)
    return F.transform(
        matches, lambda word: F.struct(word.alias("word"), F.lit("NNP").alias("tag"))
    )


def proper_noun_counts(
    texts: DataFrame,
    column: str = "text",
    tagger: Callable[[Column], Column] = tag_by_capitalization,
) -> DataFrame:
    """Count occurrences of each proper noun.

    `tagger` maps a text column to an array of (word, tag) structs. To use a Python tagger, wrap
    it with `make_python_udf`.
    """
    tagged = texts.select(F.inline(tagger(F.col(column))).alias("word", "tag"))
    return _count_occurrences(tagged.filter(F.col("tag").isin(*PROPER_NOUN_TAGS)))
