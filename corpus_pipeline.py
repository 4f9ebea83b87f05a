"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
`data_dir` is the directory containing the `documents` and `labels` tables.
"""

import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.cli import main
from starwright.llm.language import UNDETERMINED, LanguageIdentifier
from starwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from starwright.llm.packing import pack_documents
from starwright.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, read_training_labels
from starwright.llm.repeats import remove_repeated_substrings
from starwright.llm.tables import read_documents
from starwright.llm.tasks import Workspace, make_text_udf
from starwright.llm.tokenizer import load_tokenizer
from starwright.llm.toxicity import THRESHOLD, ToxicityClassifier


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts."""
    classifier = ToxicityClassifier.train(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return docs.filter(classifier.score("text") < THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents identified unambiguously as one of the languages in the `lang` column.

    Null texts and texts without letters are dropped. Documents with a null `lang` are classified
    like any other. If no document has a language label to train on, all texts containing a letter
    are kept.
    """
    identifier = LanguageIdentifier.train(docs)
    if identifier.languages == [UNDETERMINED]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~identifier.identify("text")["ambiguous"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest `doc_id`.

    Texts without words are never treated as near-duplicates, and rows with a null `doc_id` are
    always kept. Other rows are also deduplicated on (`doc_id`, `text`).
    """
    duplicate_ids = (
        find_near_duplicates(docs, SimilarityConfig(percent=80))
        .filter("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return docs.filter("doc_id IS NULL").unionByName(
        retained_docs.dropDuplicates(["doc_id", "text"])
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and update `n_chars`.

    Multi-byte characters split by a removal are also dropped. All rows are kept, even if their
    text becomes empty, and null texts stay null.
    """

    def decode_utf8(text_bytes: pa.Array) -> pa.Array:
        texts = [
            (data or b"").decode(errors="ignore") for data in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())

    metadata = F.struct("*").dropFields("text").alias("doc")
    deduped_docs = remove_repeated_substrings(docs.select("doc_id", "text", metadata))
    has_repeats = F.size("spans") > 0
    remaining_text = make_text_udf(decode_utf8, "string")(
        F.when(has_repeats, F.col("kept"))
    )
    deduped_docs = deduped_docs.withColumn(
        "text", F.when(has_repeats, remaining_text).otherwise(F.col("text"))
    )
    n_chars = F.when(has_repeats, F.length("text")).otherwise(F.col("doc.n_chars"))
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_docs.select(
        *(
            updated_columns.get(name, F.col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, treating null text as empty."""
    return pack_documents(docs, load_tokenizer(WORD_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in a data directory.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the
    next stage completes.
    """
    docs = read_documents(spark, data_dir)
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.materialize(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


if __name__ == "__main__":
    sys.exit(
        main(
            groups={
                "load": ({"corpus": run}, "Turn documents into training sequences.")
            }
        )
    )
