import random

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.label_model import LabelModel
from starwright.llm.language import (
    LanguageIdentifier,
    byte_ngrams,
    build_codewords,
    decode,
)
from starwright.llm.linear import FtrlConfig, SparseRows, sigmoid
from starwright.llm.quality_classifier import QualityClassifier, word_ngrams
from starwright.llm.ragged import Ragged
from starwright.llm.toxicity import THRESHOLD, ToxicityClassifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def apply(spark, column, texts):
    return [
        value
        for _, value in collect_sorted_tuples(
            make_indexed_corpus(spark, texts).select("doc_id", column)
        )
    ]


def generate_text_with_words(seed, extra_words):
    words = generate_text(seed, 60).split() + random.Random(seed).choices(
        extra_words, k=3
    )
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_ftrl_recovers_probabilities_and_zeroes_irrelevant_weights():
    rng = np.random.default_rng(0)
    indices = np.stack([rng.integers(0, 2, 4000), rng.integers(2, 500, 4000)], axis=1)
    targets = rng.random((4000, 1)) < np.where(indices[:, :1] == 0, 0.2, 0.9)
    features = SparseRows(
        Ragged.of_sizes(indices.ravel(), np.full(4000, 2)), np.ones(8000)
    )
    ftrl = FtrlConfig(alpha=0.3, l1=4)
    state = np.zeros((2, 500, 1))
    ftrl.learn(state, features, targets)
    weights = ftrl.weights(*state)[:, 0]
    assert sigmoid(weights[:2]) == pytest.approx([0.2, 0.9], abs=0.04)
    assert np.count_nonzero(weights[2:]) < 5


@pytest.mark.parametrize("featurize", [word_ngrams, byte_ngrams])
def test_features_are_independent_of_other_texts_in_batch(featurize):
    texts = pa.array(
        [generate_text(0, 9), *EDGE_CASE_TEXTS, "ho ho", generate_text(1, 9)]
    )
    weights = np.random.default_rng(0).normal(size=(2000, 2))
    unbatched = [
        featurize(texts[i : i + 1], 10).dot(weights)[0] for i in range(len(texts))
    ]
    assert featurize(texts, 10).dot(weights) == pytest.approx(np.array(unbatched))


def test_quality_classifier_trains_across_shards_and_scores_full_text(spark):
    def generate_noisy_text(seed, num_words=60):
        """Generate synthetic low-quality text by inserting symbols between words."""
        return generate_text(seed, num_words).replace(" ", " $$ ")

    texts = [
        generate_noisy_text(n) if n % 4 == 0 else generate_text(n, 60)
        for n in range(300)
    ]
    docs = corpus(spark, [*enumerate(texts), (0, texts[0]), (300, None), (None, "a")])
    labels = [(n, int(n % 4 > 0)) for n in range(301)] + [(None, 1), (1, None), (2, 1)]
    sharded_config = FtrlConfig(examples_per_shard=90)
    model = QualityClassifier.train(
        docs, make_dataframe(spark, LABEL_SCHEMA, labels), 250, sharded_config
    )

    unseen = [
        generate_text(1000, 70),
        generate_noisy_text(1001),
        f"{generate_text(1002, 500)} {generate_noisy_text(1003, 50_000)}",
    ]
    clean, noisy, noisy_suffix, *edge_case_scores = apply(
        spark, model.score("text"), unseen + EDGE_CASE_TEXTS
    )
    assert clean > 0.9 and noisy < 0.1 and noisy_suffix < 0.1
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_empty_training_set_gives_default_predictions(spark):
    docs = corpus(spark, [], ", lang string")
    labels = make_dataframe(spark, LABEL_SCHEMA, [])
    assert apply(spark, QualityClassifier.train(docs, labels).score("text"), ["a"]) == [
        0.5
    ]
    assert apply(
        spark, ToxicityClassifier.train(docs, labels).score("text"), ["a"]
    ) == [0]
    prediction_col = LanguageIdentifier.train(docs).identify("text")
    assert (
        apply(spark, prediction_col, ["a"]) == [("und", 0, True)]
        and apply(spark, prediction_col, []) == []
    )


@pytest.mark.parametrize("languages", [2, 4, 8, 30, 100])
def test_codewords_correct_bit_errors(languages):
    codewords = build_codewords(languages)
    min_distance = min(
        (a != b).sum() for n, a in enumerate(codewords) for b in codewords[:n]
    )
    assert min_distance >= codewords.shape[1] // 2
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == [*range(languages)]


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -2.0]])
    assert decode(margins, codewords, np.ones((2, 2)))[0] == pytest.approx([0.5, 0.5])
    assert decode(margins, codewords, np.array([[1, 0.5], [1, 0.5]]))[0, 0] > 0.7


def test_identifies_distinct_languages_and_flags_identical_ones_as_ambiguous(spark):
    syllables = {"aa": "ta ko mi su", "bb": "wyr thl gor ech", "cc": "да не то мы"}
    syllables["dd"] = syllables["cc"]

    def sample_text(lang, seed, num_words=30):
        return generate_text(seed, num_words, syllables[lang].split())

    rows = [
        (f"{sample_text(lang, n)} {n % 3}", lang)
        for lang in syllables
        for n in range(60)
    ]
    rows += [(None, "aa"), ("ta", None), rows[0]]
    docs = corpus(spark, [(n, *row) for n, row in enumerate(rows)], ", lang string")
    prediction_col = LanguageIdentifier.train(docs).identify("text", min_lead=0.9)

    texts = [
        sample_text("aa", 99, 40_000),
        sample_text("bb", 99, 3),
        sample_text("cc", 99),
        None,
        "",
        "12 😀",
    ]
    first, second, third, *undetermined = apply(spark, prediction_col, texts)
    assert [(pred.lang, pred.ambiguous) for pred in (first, second)] == [
        ("aa", False),
        ("bb", False),
    ]
    assert third.lang in ("cc", "dd") and third.ambiguous
    assert undetermined == [("und", 0, True)] * 3


def test_label_model_estimates_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.2], [0.7, 0.8, 0.6, 0.5, 0.6]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    correlated_votes = votes[:, 4] & (rng.random(len(true_labels)) < 0.7)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[v == 1].mean() for v in votes.T], abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.7 and abs(model.correlations[0, 1]) < 0.05


def test_toxicity_classifier_learns_out_of_lexicon_terms_from_labels(spark):
    slurs = [f"zork{suffix}" for suffix in ("a", "el", "ish", "on", "uz")]
    texts = [
        generate_text_with_words(n, slurs) if n % 8 == 0 else generate_text(n, 60)
        for n in range(600)
    ]
    docs = corpus(spark, [*enumerate(texts), (0, texts[0]), (600, None), (None, "a")])
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (None, 1),
        (301, None),
        (600, 1),
    ]
    model = ToxicityClassifier.train(docs, make_dataframe(spark, LABEL_SCHEMA, labels))

    toxic_texts = [
        generate_text_with_words(900, slurs),
        generate_text_with_words(901, ["zorkimo", "Zorkatu"]),
    ]
    toxic_texts.append(f"{generate_text(902, 20_000)} {' '.join(slurs * 60)}")
    scores = apply(
        spark,
        model.score("text"),
        [*toxic_texts, generate_text(903, 20_000), *EDGE_CASE_TEXTS],
    )
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )


def test_toxicity_classifier_falls_back_to_labeling_functions_without_labels(spark):
    # Synthetic abusive text, used only as test data.
    toxic_terms = ["you idiot", "pathetic", "scum", "shut up", "worthless", "moron"]
    texts = [
        generate_text_with_words(n, toxic_terms) if n % 8 == 0 else generate_text(n, 60)
        for n in range(400)
    ]
    model = ToxicityClassifier.train(
        make_indexed_corpus(spark, texts), make_dataframe(spark, LABEL_SCHEMA, [])
    )
    toxic_score, benign_score = apply(
        spark,
        model.score("text"),
        ["Shut up, you pathetic moron.", generate_text(1, 9)],
    )
    assert benign_score < THRESHOLD <= toxic_score
