import os
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starwright.cli import main
from starwright.llm import queries, sql
from starwright.llm.__main__ import COMMANDS
from starwright.llm.quality_rules import COUNT_COLUMNS
from starwright.llm.tables import read_documents, read_labels
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support.comparison import assert_matches_sql
from tests.support.frames import make_dataframe, collect_sorted_tuples

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def test_text_counts_match_reference_sql(spark, sample_dir):
    counts_df = queries.adaptive_quality_rules(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_matches_sql(counts_df, sql.TEXT_COUNTS, sample_dir)


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    near_duplicates_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(near_duplicates_df, sql.NEAR_DUPLICATES, sample_dir)
    vector_duplicates_df = queries.vector_duplicates(spark, sample_dir)
    assert_matches_sql(vector_duplicates_df, sql.VECTOR_DUPLICATES, sample_dir)


def test_bpe_round_trip_is_lossless(spark, sample_dir):
    docs = pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist()
    expected = sorted(
        (doc["doc_id"], sha256(doc["text"].encode()).hexdigest()) for doc in docs
    )
    assert (
        collect_sorted_tuples(
            queries.bpe_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
        )
        == expected
    )


@pytest.mark.parametrize(
    "query, kind",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_on_held_out_documents(spark, larger_dir, query, kind):
    scored_df = query(spark, larger_dir).filter("held_out")
    scored_df = scored_df.join(read_labels(spark, larger_dir, kind), "doc_id")
    recall_df = scored_df.groupBy("label").agg(F.avg(F.expr("int(predicted = label)")))
    assert [recall > 0.9 for _, recall in collect_sorted_tuples(recall_df)] == [
        True,
        True,
    ]


def test_language_id_accuracy_on_held_out_documents(spark, larger_dir):
    predictions_df = queries.document_languages(spark, larger_dir).filter("held_out")
    is_correct = F.expr("int(lang_pred = lang AND NOT ambiguous)")
    joined_df = predictions_df.join(read_documents(spark, larger_dir), "doc_id")
    assert joined_df.agg(F.avg(is_correct)).first()[0] > 0.99


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, 1, int(n < 10)) for n in range(100)]
    labels = make_dataframe(spark, "doc_id long, quality int, toxic int", labels)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_pipeline_stage_takes_effect(spark, data_dir):
    # Synthetic abusive text, used only as test data.
    texts = [f"{generate_text(n, 50)} you idiot, pathetic scum" for n in range(10)]
    texts += [generate_text(n, 90) for n in range(10, 100)]
    texts += [texts[20], texts[21] + " more"]
    # Both separators end in the same UTF-8 byte, so the repeated passage starts mid-character.
    texts += [
        generate_text(501, 90) + "é" + generate_text(500, 60),
        generate_text(502, 90) + "©" + generate_text(500, 60),
    ]
    texts += ["12 34", *EDGE_CASE_TEXTS]
    rows = [
        (n, t, None if n % 9 else "xx", None, len(t or "")) for n, t in enumerate(texts)
    ]
    docs = corpus(spark, [*rows, rows[30]], EXTRA_COLUMNS)

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "packing" or docs.dtypes == input_docs.dtypes

    assert set(outputs["toxicity"]) == set(range(10, len(texts)))
    assert set(outputs["toxicity"]) - set(outputs["language_id"]) == {
        104,
        105,
        106,
        107,
        109,
    }
    assert set(outputs["language_id"]) - set(outputs["near_duplicates"]) == {100, 101}
    for doc_id, text in [
        (30, texts[30]),
        (102, generate_text(501, 90)),
        (103, generate_text(502, 90)),
    ]:
        row = outputs["repeated_passages"][doc_id]
        assert (row.text, row.n_chars, row.kept, row.spans) == (
            text,
            len(text),
            "noise",
            "noise",
        )
    assert set(outputs["packing"]) == set(outputs["near_duplicates"])


def test_pipeline_handles_empty_input(spark, data_dir):
    corpus(spark, [], EXTRA_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_all_null_columns_do_not_drop_documents(spark, data_dir):
    docs = corpus(
        spark,
        [(None, generate_text(n, 60), None, None, None) for n in range(3)],
        EXTRA_COLUMNS,
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_sorted_tuples(
            stage(spark, docs, data_dir)
        ) == collect_sorted_tuples(docs)


def test_report_runs_from_cli(spark, sample_dir, tmp_path):
    assert (
        main(
            ["report", "license_scan", sample_dir, "--save", f"{tmp_path}/out"],
            COMMANDS,
        )
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert saved_df.count() == read_documents(spark, sample_dir).count()
