import random
import struct

import pytest

from starwright.llm import bpe
from starwright.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import get_final_plan, make_dataframe, collect_sorted_tuples

FRAGMENTS = [
    *"ab  \n\n\t.,'!7é漢😀  \u0085\x1c᠎",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\U0001e4d0",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


@pytest.mark.parametrize("common_words", [0, 40, 10_000])
def test_encode_matches_tokenizer_and_round_trips(spark, tokenizer, common_words):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000)]))
    rows += [
        (None, "no id"),
        (None, "none either"),
        rows[9],
        (9, "same id, other text"),
    ]

    encoded_df = bpe.encode(corpus(spark, rows), tokenizer, common_words)
    actual = bpe.decode(encoded_df, tokenizer).collect()

    def expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return doc_id, struct.pack(f"<{len(ids)}I", *ids), text or ""

    assert sorted(map(tuple, actual), key=repr) == sorted(
        (expected_row(*r) for r in rows), key=repr
    )


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    table = bpe.build_word_table(
        make_indexed_corpus(spark, ["to be, to be", "to be."]), tokenizer
    )
    assert collect_sorted_tuples(table, "word", "uses") == [
        (" be", 3),
        (" to", 1),
        (",", 1),
        (".", 1),
        ("to", 2),
    ]


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, settings, tokenizer):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(2)
    id_lists = [rng.choices(range(300), k=20) for _ in range(40)] + [
        [],
        [50256, 99_999, 5],
    ]
    df = make_dataframe(
        spark,
        "n int, ids array<int>, text int",
        [(n, x, 0) for n, x in enumerate(id_lists)],
    )
    decoded_df = bpe.decode(df, tokenizer)
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_sorted_tuples(decoded_df) == list(enumerate(expected))
    assert "BroadcastHashJoin" in get_final_plan(
        decoded_df
    ) and "hashpart" not in get_final_plan(decoded_df)


def test_decode_skips_null_ids(spark, tokenizer):
    df = make_dataframe(spark, "ids array<int>", [(None,), ([None, 64],)])
    assert collect_sorted_tuples(bpe.decode(df, tokenizer)) == [("",), ("a",)]


def test_empty_input(spark, tokenizer):
    assert bpe.decode(
        bpe.encode(make_indexed_corpus(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_indexed_corpus(spark, ["a"]), load_tokenizer("word_bpe_49k.json")
        )
