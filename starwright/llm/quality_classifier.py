"""Text quality scoring with logistic regression on hashed word unigrams and bigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.llm.hashing import hash_ngrams, tokenize_words_and_symbols
from starwright.llm.linear import (
    FtrlConfig,
    LinearModel,
    SparseRows,
    sample_texts,
    sigmoid,
    train_linear,
)
from starwright.llm.ragged import Ragged, concat_ranges
from starwright.llm.tasks import make_text_udf


@dataclass(frozen=True)
class QualityClassifier:
    model: LinearModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        ftrl: FtrlConfig = FtrlConfig(),
    ) -> "QualityClassifier":
        """Train on at most `max_examples` rows of `labels` (`doc_id` and a 0/1 `label`).

        Rows with a null id, label or text are skipped, and examples are deduplicated.
        With no training examples, every text scores 0.5.
        """
        labeled = sample_texts(docs, labels.select("doc_id", "label"), max_examples)
        examples = labeled.select(
            "text", F.array(F.col("label").cast("double")).alias("targets")
        )
        return cls(train_linear(examples, word_ngrams, ftrl))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for the untruncated text, treating null as empty."""
        model = self.model

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(model.margins(texts)[:, 0]))

        return make_text_udf(predict_proba, "double")(text)


def word_ngrams(texts: pa.Array, bits: int) -> SparseRows:
    """Build hashed unigram and bigram features, treating a run of symbols as one word.

    N-grams cannot capture repetition of unseen words, so one dense feature measures the overall
    word repetition rate.
    """
    words = tokenize_words_and_symbols(texts).hashes()
    ngrams = SparseRows.counting([words, hash_ngrams(words, 2)], bits).root_shares()
    positions = concat_ranges(0, words.sizes)
    repeats = sum(
        (words.values == np.roll(words.values, lag)) & (positions >= lag)
        for lag in (1, 2)
    )
    repeat_rate = Ragged(np.minimum(repeats, 1), words.offsets).reduce(np.add) / (
        words.sizes + 1
    )
    return ngrams.with_dense(repeat_rate, 1 / np.sqrt(words.sizes + 1))
