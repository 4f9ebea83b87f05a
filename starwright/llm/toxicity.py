"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Many cheap labelling functions (voters) run on every document. A generative label model estimates
their accuracy from their agreement and converts the votes to soft labels. A linear classifier is
trained only on those labels. It uses every word as a feature, so it generalises to abusive language
that the voters' word lists miss.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.llm.label_model import LabelModel
from starwright.llm.linear import (
    FtrlConfig,
    LinearModel,
    SparseRows,
    sample_texts,
    sigmoid,
    train_linear,
)
from starwright.llm.tasks import Workspace, make_text_udf
from starwright.llm.toxicity_voters import VOTERS, Voters, mine_voters, count_group_hits

# Minimum score to classify a text as toxic. Set low because false negatives are the costlier error.
THRESHOLD = 0.3

_VOTER_BITMASKS = 1 << np.arange(len(VOTERS))


@dataclass(frozen=True)
class ToxicityClassifier:
    label_model: LabelModel
    model: LinearModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        ftrl: FtrlConfig = FtrlConfig(),
    ) -> "ToxicityClassifier":
        """Train on the votes for all `docs`, guided by `labels` (`doc_id` and a 0/1 `label`).

        Up to `max_examples` labels are used to mine word lists and supervise the label model, and up
        to that many documents to train the classifier. Rows with a null id, label or text are skipped.
        With no labels, only the fixed voters are used; with no documents, every text scores 0.
        """
        with Workspace(docs.sparkSession, "toxicity") as scratch:
            labelled = sample_texts(
                docs, labels.select("doc_id", "label"), max_examples
            )
            labelled = scratch.materialize(labelled)
            voters = mine_voters(labelled)
            label_model = _fit_label_model(voters, docs, labelled)

        def compute_soft_labels(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(voters.vote(texts).astype(int)))

        targets = F.array(make_text_udf(compute_soft_labels, "double")("text")).alias(
            "targets"
        )
        examples = sample_texts(docs, docs.select("doc_id"), max_examples).select(
            "text", targets
        )
        return cls(
            label_model,
            train_linear(examples, partial(_extract_features, voters), ftrl),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full, untruncated text is toxic, or 0 if it is null or empty."""
        model = self.model
        is_trained = self.model.weights.any()

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(model.margins(texts)[:, 0]) * is_trained)

        score = make_text_udf(predict_proba, "double")(text)
        return F.when(F.octet_length(text) > 0, score).otherwise(0.0)


def _fit_label_model(
    voters: Voters, docs: DataFrame, labelled: DataFrame
) -> LabelModel:
    """Fit on vote pattern counts. The number of patterns is bounded by voter count, not corpus size."""
    pattern = make_text_udf(
        lambda texts: pa.array(voters.vote(texts) @ _VOTER_BITMASKS), "long"
    )("text")
    examples = labelled.select("text", "label").unionByName(docs.select("text"), True)
    pattern_counts = examples.select(
        pattern.alias("pattern"), F.col("label").cast("double")
    )
    pattern_counts = pattern_counts.groupBy("pattern", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.fit(
        (patterns[:, None] & _VOTER_BITMASKS > 0).astype(int), counts, labels
    )


def _extract_features(voters: Voters, texts: pa.Array, bits: int) -> SparseRows:
    """Extract hashed bag-of-words features, plus the hit count and hit rate of each word list group."""
    words, list_matches = voters.listed_words(texts)
    hits = count_group_hits(list_matches)
    dense_features = [
        *np.minimum(hits, 3) / 3,
        *np.minimum(100 * hits / (words.sizes + 100), 1),
    ]
    return SparseRows.counting([words], bits).root_shares().with_dense(*dense_features)
