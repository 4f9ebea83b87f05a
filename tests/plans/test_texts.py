import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from starwright.operators.extension import make_python_udf
from starwright.plans.texts import counting, queries, tagging
from starwright.plans.texts.tagging import Tagger
from tests.support.frames import get_final_plan, make_dataframe, collect_sorted_tuples

SENTENCE_PATTERNS = (
    "NNP VBD DT JJ NN",
    "DT NN VBD RB IN NNP",
    "RB PRP VBD NNP CC NNP",
    "NN VBD IN DT NN",
    "JJ NN MD VB NNP IN CD",
)
SUFFIXES_BY_TAG = {
    "NNP": "a o us",
    "NN": "tion ment ness um",
    "VBD": "ed",
    "RB": "ly",
    "JJ": "ous ful",
    "VB": "ize",
}


def generate_tagged_texts(seed: int, count: int) -> list[list[list[tuple[str, str]]]]:
    """Generate texts as sentences of (word, tag) pairs from a seed-specific synthetic vocabulary."""
    rng = random.Random(seed)

    def generate_word(tag: str) -> str:
        stem = "".join(
            rng.choice("bdfgklmprst") + rng.choice("aeiou") for _ in range(3)
        )
        word = stem + rng.choice("dkmt") + rng.choice(SUFFIXES_BY_TAG[tag].split())
        return word.title() if tag == "NNP" else word

    words_by_tag = {
        tag: spellings.split() for tag, spellings in tagging.FUNCTION_WORDS.items()
    }
    words_by_tag |= {
        tag: [generate_word(tag) for _ in range(60)] for tag in SUFFIXES_BY_TAG
    } | {"CD": ["six", "ten"]}

    def generate_sentence() -> list[tuple[str, str]]:
        tags = rng.choice(SENTENCE_PATTERNS).split()
        (first_word, first_tag), *rest = [
            (rng.choice(words_by_tag[tag]), tag) for tag in tags
        ]
        return [(first_word.title(), first_tag), *rest]

    return [[generate_sentence() for _ in range(5)] for _ in range(count)]


def to_dataframes(spark, texts):
    """Return DataFrames of the untagged texts and their ground-truth tags by id and position."""
    text_rows, label_rows = [], []
    for text_id, sentences in enumerate(texts):
        text_rows.append(
            (
                text_id,
                ". ".join(
                    " ".join(word for word, _ in sentence) for sentence in sentences
                ),
            )
        )
        tokens = [token for sentence in sentences for token in sentence]
        label_rows += [
            (text_id, position, word, tag)
            for position, (word, tag) in enumerate(tokens, 1)
        ]
    text_rows += [(-1, None), (-2, ""), (-3, "?! \n")]
    label_schema = "id int, position int, word string, tag string"
    return make_dataframe(spark, "id int, text string", text_rows), make_dataframe(
        spark, label_schema, label_rows
    )


def test_trained_tagger_is_accurate_on_unseen_words(spark, tmp_path):
    train_texts, train_labels = to_dataframes(
        spark, generate_tagged_texts(seed=1, count=200)
    )
    train_df = tagging.extract_word_features(train_texts, "id").join(
        train_labels, ["id", "position", "word"]
    )
    Tagger.train(train_df).model.save(str(tmp_path / "tagger"))
    tagger = Tagger(PipelineModel.load(str(tmp_path / "tagger")))

    test_texts, test_labels = to_dataframes(
        spark, generate_tagged_texts(seed=2, count=100)
    )
    predicted = collect_sorted_tuples(tagger.tag_texts(test_texts, "id"))
    expected = collect_sorted_tuples(test_labels)
    assert [row[:3] for row in predicted] == [row[:3] for row in expected]
    assert len(set(predicted) & set(expected)) / len(expected) > 0.95


@pytest.fixture(scope="module")
def english(spark):
    return Tagger.for_english(spark)


def test_model_beats_capitalization_baseline_on_held_out_english(spark, english):
    sentences = spark.read.text(
        str(Path(__file__).with_name("held_out_english.txt"))
    ).toDF("text")
    words = english.tag_words(
        tagging.parse_tagged_sentences(sentences).withColumnRenamed("tag", "truth")
    )
    words = words.collect()
    model_errors = sum(
        w.tag.startswith("NNP") != w.truth.startswith("NNP") for w in words
    )
    baseline_errors = sum(
        w.word[0].isupper() != w.truth.startswith("NNP") for w in words
    )
    assert model_errors < baseline_errors / 3
    assert sum(w.tag == w.truth for w in words) > 0.8 * len(words)

    tags = {
        (w.word, w.tag)
        for w in words
        if w.word.lower() in ("bill", "apple", "italians")
    }
    proper_nouns = {("Bill", "NNP"), ("Apple", "NNP"), ("Italians", "NNPS")}
    assert tags == proper_nouns | {("bill", "NN"), ("apple", "NN")}


def test_counts_proper_nouns_without_building_feature_vectors(spark, english):
    texts = make_dataframe(spark, "text string", [("She met Ann.",)]).repartition(2)
    proper_nouns = tagging.count_proper_nouns(texts, tagger=english)
    assert not re.search("UDF|concat_ws", get_final_plan(proper_nouns))
    assert collect_sorted_tuples(proper_nouns) == [("Ann", "NNP", 1)]


@pytest.mark.parametrize("two_tags", [False, True])
def test_tags_match_model_predictions_without_building_feature_vectors(
    spark, english, two_tags
):
    sentences = spark.read.text(
        str(Path(__file__).with_name("held_out_english.txt"))
    ).toDF("text")
    train_df = tagging.parse_tagged_sentences(sentences).selectExpr(
        "clues", "if(tag = 'NNP', tag, 'NN') tag"
    )
    tagger = Tagger.train(train_df) if two_tags else english
    # Synthetic text mixing Unicode scripts and punctuation.
    unicode_df = make_dataframe(
        spark, "text string", [("İt's 3 ǅa|b, THE Straße; Σας\n東京 𝒜x’ of",)]
    )
    texts = sentences.selectExpr("regexp_replace(text, '/[A-Z$]+', '') AS text").union(
        unicode_df
    )

    predictions = tagger.model.transform(tagging.extract_word_features(texts, "text"))
    expected = collect_sorted_tuples(
        predictions, "text", "position", "word", "prediction"
    )
    labels = tagger.model.stages[0].labels
    tagged_df = tagger.tag_texts(texts, "text")
    assert collect_sorted_tuples(tagged_df) == [
        (*fields, labels[int(label_index)]) for *fields, label_index in expected
    ]
    assert not re.search("UDF|concat_ws", get_final_plan(tagged_df))


def test_scoring_uses_fewer_weight_columns_than_features(spark, english):
    texts = make_dataframe(spark, "text string", [("She met Ann.",)]).repartition(2)
    features = tagging.extract_word_features(texts).first().clues
    weight_columns = set(
        re.findall(r"_weights_\d+", get_final_plan(english.tag_texts(texts)))
    )
    assert 0 < len(weight_columns) <= len(features) / 2


def test_tags_match_predictions_when_model_lacks_some_derived_features(spark):
    sentences = spark.read.text(
        str(Path(__file__).with_name("held_out_english.txt"))
    ).toDF("text")
    words = tagging.parse_tagged_sentences(
        sentences.selectExpr("text", "text AS line"), "line"
    )
    tagger = Tagger.train(
        words.selectExpr("filter(clues, c -> crc32(c) % 3 > 0) AS clues", "tag")
    )

    expected = collect_sorted_tuples(
        tagger.model.transform(words), "line", "position", "word", "prediction"
    )
    labels = tagger.model.stages[0].labels
    tagged_df = tagger.tag_words(words.drop("tag"))
    assert collect_sorted_tuples(tagged_df) == [
        (*fields, labels[int(label_index)]) for *fields, label_index in expected
    ]


def test_filtered_out_words_still_provide_context(spark, english):
    tagged_df = english.tag_texts(
        to_dataframes(spark, generate_tagged_texts(seed=3, count=20))[0], "id"
    )
    expected = [row for row in collect_sorted_tuples(tagged_df) if row[1] % 2 == 0]
    assert (
        expected
        and collect_sorted_tuples(tagged_df.filter("position % 2 = 0")) == expected
    )


def test_function_words_keep_their_tags_among_unknown_words(spark, sample_dir):
    counts = Counter(
        collect_sorted_tuples(queries.word_tags(spark, sample_dir), "word", "tag")
    )
    expected_tags = {
        "the": "DT",
        "of": "IN",
        "and": "CC",
        "it": "PRP",
        "is": "VBZ",
        "was": "VBD",
    }
    assert {pair for pair in counts if pair[0] in expected_tags} == set(
        expected_tags.items()
    )
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert counts.total() == sum(len(re.findall(r"[^\W\d_]+", text)) for text in texts)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_only_capitalized_words_are_tagged_as_proper_nouns(spark, request, folder):
    proper_nouns = queries.part_of_speech_tagging(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert proper_nouns and all(
        row.word[0].isupper() and row.word != "The" for row in proper_nouns
    )


def test_long_text_is_not_truncated(spark, english):
    long_text_df = make_dataframe(
        spark, "text string", [("She met Ann. " * 100_000 + "It was Zoe.",)]
    )
    proper_nouns = tagging.count_proper_nouns(long_text_df, tagger=english)
    assert collect_sorted_tuples(proper_nouns) == [
        ("Ann", "NNP", 100_000),
        ("Zoe", "NNP", 1),
    ]


def test_texts_without_words_have_no_proper_nouns(spark, english):
    texts = make_dataframe(spark, "text string", [("?" * 100_000,), (None,)])
    assert tagging.count_proper_nouns(texts, tagger=english).isEmpty()


def test_counting_supports_custom_tagger_and_nested_columns(spark):
    def tag_title(title):
        return [
            (word, "NNPS" if word.endswith("s") else "DT") for word in title.split()
        ]

    posts = make_dataframe(
        spark, "data struct<title: string>", [({"title": "the alps the andes alps"},)]
    )
    tagger = make_python_udf(tag_title, "array<struct<token: string, label: string>>")
    assert collect_sorted_tuples(
        counting.proper_noun_counts(posts, "data.title", tagger)
    ) == [
        ("alps", 2),
        ("andes", 1),
    ]
    assert ("the", 2) in collect_sorted_tuples(
        counting.word_counts(posts, "data.title")
    )
