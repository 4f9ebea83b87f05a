"""Queries that run each corpus operator on a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import bpe, packing, quality_rules, repeats, toxicity
from starwright.llm.language import LanguageIdentifier
from starwright.llm.licenses import scan_licenses
from starwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from starwright.llm.quality_classifier import QualityClassifier
from starwright.llm.tables import (
    in_fold,
    read_documents,
    read_embeddings,
    read_training_labels,
)
from starwright.llm.tokenizer import load_tokenizer
from starwright.llm.vector_duplicates import find_vector_duplicates

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and any deviations from their reference text."""
    return scan_licenses(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the quality labels and predict the probability that each document is high quality."""
    docs = read_documents(spark, data_dir)
    classifier = QualityClassifier.train(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _predict_labels(docs, classifier.score("text"), threshold=0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with weak supervision and predict the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    classifier = toxicity.ToxicityClassifier.train(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _predict_labels(docs, classifier.score("text"), toxicity.THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents with a language label."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    prediction = LanguageIdentifier.train(docs.filter(~held_out)).identify("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and duplicate cluster at cosine similarity >= 0.9."""
    return find_vector_duplicates(read_embeddings(spark, data_dir), min_cosine=0.9)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    docs = read_documents(spark, data_dir)
    chunks = packing.pack_documents(
        docs, load_tokenizer(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(BYTE_TOKENIZER)
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the remainder."""
    deduplicated = repeats.remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's text counts against the limits for its language and source."""
    evaluated = quality_rules.evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
