import random
import re
from collections import Counter

from starwright.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_text_counts,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support.frames import get_final_plan, collect_sorted_tuples


def make_grouped_corpus(spark, rows):
    return corpus(
        spark, [(n, *row) for n, row in enumerate(rows)], ", lang string, source string"
    )


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_text_with_symbols(seed):
    return " # ".join(
        generate_text(seed + offset, 4) for offset in range(0, 20_000, 1000)
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("a#😀   \n\r\x0b", k=n)) for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 150_000),
        "one two " * 20_000,
    ]
    counts_df = compute_text_counts(
        make_grouped_corpus(spark, [(text, "en", "web") for text in texts])
    )
    assert collect_sorted_tuples(counts_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force(text or "")) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Pandas|InArrow", get_final_plan(counts_df))


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(generate_text(n, 100), "en", "news") for n in range(400)]
    rows += [
        (generate_text_with_symbols(n), lang, "code")
        for n in range(60)
        for lang in ("en", None)
    ]
    test_groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "tiny"),
        (None, None),
        ("rare", "tiny"),
    ]
    result_df = evaluate_quality(
        make_grouped_corpus(
            spark,
            [(generate_text_with_symbols(99), *group) for group in test_groups] + rows,
        )
    )
    assert [kept for _, kept in collect_sorted_tuples(result_df, "doc_id", "kept")] == [
        *(False, True, False, True, False),
        *[True] * len(rows),
    ]
    assert collect_sorted_tuples(result_df.where("doc_id = 0"), "broken_rules") == [
        (["symbols"],)
    ]


def test_base_rule_boundary_values(spark):
    def make_distinct_words(prefix, num_words):
        return " ".join(f"{prefix}{n:03}" for n in range(num_words))

    half_repeated = f"{make_distinct_words('a', 25)} {make_distinct_words('b', 50)} {make_distinct_words('a', 25)}"
    texts = [
        None,
        make_distinct_words("a", 49),
        make_distinct_words("a", 50),
        half_repeated,
        half_repeated.replace(" b007", ""),
    ]
    result_df = evaluate_quality(
        make_grouped_corpus(spark, [(text, None, None) for text in texts])
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept")
    ] == [(failed, not failed) for failed in (True, True, False, False, True)]


def test_duplicate_null_rows_and_empty_input(spark):
    rows = [(None, None, None, None)] * 2
    assert collect_sorted_tuples(
        evaluate_quality(corpus(spark, rows, ", lang string, source string")), "kept"
    ) == [
        (False,),
        (False,),
    ]
    assert evaluate_quality(make_grouped_corpus(spark, [])).isEmpty()
