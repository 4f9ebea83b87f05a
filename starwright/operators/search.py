"""Build an inverted index over documents and run keyword searches against it."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.functions.text import words

# English words too common to search for.
STOP_WORDS = ("a", "an", "and", "in", "of", "the", "to")


def build_inverted_index(
    df: DataFrame,
    key_col: str,
    text_col: ColumnOrName,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return one (`term`, key, `positions`) row per document and distinct lowercase term.

    Positions are 1-based and assigned before stop words are removed, so gaps are preserved. There
    is no stemming. Tokens are sorted and grouped into runs within each row to avoid a shuffle.
    """

    def with_position(term: Column, index: Column) -> Column:
        return F.struct(term.alias("term"), (index + 1).alias("position"))

    def mark_run_end(token: Column, index: Column) -> Column:
        return F.when(~token.term.eqNullSafe(F.get("hits", index + 1).term), index + 1)

    sorted_tokens = F.sort_array(F.transform(words(F.lower(text_col)), with_position))
    # Explode a single-element array so the sort is evaluated once, however often it is referenced.
    tokens_df = df.select(key_col, F.explode(F.array(sorted_tokens)).alias("hits"))
    run_ends_df = tokens_df.withColumn(
        "ends", F.array_compact(F.transform("hits", mark_run_end))
    )
    runs_df = run_ends_df.select("*", F.posexplode_outer("ends").alias("run", "end"))

    run_start = F.zeroifnull(F.get("ends", F.col("run") - 1))
    index_df = runs_df.select(
        F.get("hits", run_start).term.alias("term"),
        key_col,
        F.slice("hits", run_start + 1, F.col("end") - run_start).position.alias(
            "positions"
        ),
    )
    return index_df.filter(F.col("term").isNotNull() & ~F.col("term").isin(*stop_words))


def search(
    index_df: DataFrame,
    key_col: str,
    query: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the key and `hits` of documents that contain every query term, most hits first."""
    stop_word_array = F.lit(list(stop_words)).cast("array<string>")
    terms = F.array_except(words(F.lower(F.lit(query))), stop_word_array)
    matches_by_key = index_df.filter(F.array_contains(terms, F.col("term"))).groupBy(
        key_col
    )
    scored_df = matches_by_key.agg(
        F.count("*").alias("terms"), F.sum(F.size("positions")).alias("hits")
    )
    return (
        scored_df.filter(F.col("terms") == F.size(terms))
        .drop("terms")
        .orderBy(F.desc("hits"), key_col)
    )
