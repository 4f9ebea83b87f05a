"""Readers for the corpus tables, each stored as `<name>.parquet` in a shared data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.layout import ensure_parallelism
from starwright.sources.datasets import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read `doc_id` and the human-annotated 0/1 `label` from `label_column` (`quality` or `toxic`)."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", labels[label_column].cast("int").alias("label"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding`, which may be single or double precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold` of a deterministic hash split on `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read the labels in `label_column`, excluding the 25% held out for evaluation."""
    return read_labels(spark, data_dir, label_column).filter(~in_fold(2, 4))
