"""Text reports over the `documents` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.layout import ensure_parallelism
from starwright.plans.texts import counting, tagging
from starwright.sources.datasets import read_table


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("text", *more)
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word."""
    return counting.word_counts(_read_documents(spark, data_dir))


def proper_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each capitalised word."""
    return counting.proper_noun_counts(_read_documents(spark, data_dir))


def part_of_speech_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each proper noun using a tagger trained on English."""
    return tagging.count_proper_nouns(_read_documents(spark, data_dir))


def word_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in each document with its position and part-of-speech tag."""
    return tagging.Tagger.for_english(spark).tag_texts(
        _read_documents(spark, data_dir, "doc_id"), "doc_id"
    )
