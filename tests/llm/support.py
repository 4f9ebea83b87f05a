"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_dataframe

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "anchor band bucket copies count cut digest doc first group ids kept label limits position "
    "rare row_id row_tag score shard size spans start tag targets turn uses word words"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\0", "😀 é́ 漢字", "a" * 700, "ho " * 300]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def corpus(spark: SparkSession, rows: list[tuple], extra_schema: str = "") -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text, `extra_schema` and conflicting columns."""
    docs = make_dataframe(
        spark, f"doc_id long, text string{extra_schema}", rows
    ).repartition(3)
    return docs.withColumns(
        {
            name: F.lit("noise")
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        }
    )


def make_indexed_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return corpus(spark, list(enumerate(texts)))
