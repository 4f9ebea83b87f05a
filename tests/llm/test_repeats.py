import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import bwt
from starwright.llm.ragged import Ragged
from starwright.llm.repeats import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import collect_sorted_tuples

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes), min_size=1
)


def transform(strings, origin=0):
    return bwt.transform(Ragged.of_bytes(pa.array(strings, pa.binary())), origin)


def merged(shards, max_lcp):
    origins = [
        sum(len(b"".join(shard)) for shard in shards[:n]) for n in range(len(shards))
    ]
    return bwt.merge_transforms(list(map(transform, shards, origins)), max_lcp)


@settings(deadline=None, database=None)
@given(BYTE_STRING_LISTS)
def test_bwt_matches_naive_suffix_sort(strings):
    suffixes, origin = [], 0
    for string_id, string in enumerate(strings):
        for i in range(len(string) + 1):
            suffixes.append(
                (string[i:], string_id, origin + i, string[i - 1] + 1 if i else 0)
            )
        origin += len(string)
    sorted_suffixes, _, positions, symbols = zip(*sorted(suffixes))
    lcp = (
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    )
    assert [tuple(field) for field in transform(strings)] == [symbols, lcp, positions]


@settings(deadline=None, database=None)
@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4), st.integers(1, 6))
def test_merged_bwt_matches_unsharded_bwt(shards, length):
    expected = transform([string for shard in shards for string in shard])
    assert [list(field) for field in merged(shards, 31)] == [
        list(field) for field in expected
    ]
    assert sorted(merged(shards, length).repeated(length)) == sorted(
        expected.repeated(length)
    )


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = [False] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_substrings(
        corpus(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans], row.kept) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)
    assert all(row.doc == row.row_id == "noise" for row in result)


def test_repeated_passages_duplicate_documents_and_edge_cases(spark):
    passage = generate_text(0, 200)
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "é" + long_text[70_000:70_333] + "è",
        passage[:120],
        passage[120:240],
    ]
    texts += [
        f"{generate_text(size, 50)}<{generate_text(size + 9, 60)[:size]}>"
        for size in (199, 200, 201)
    ]
    texts += [f"[{generate_text(size + 9, 60)[:size]}]" for size in (199, 200, 201)]
    texts += [
        f"{passage[300:700]} {generate_text(2, 9)} {passage[300:700]}",
        generate_text(3, 90),
        generate_text(3, 90),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(4, 90)),
        (None, generate_text(4, 95)),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (90, generate_text(5, 70)),
            (90, generate_text(5, 70)),
            (90, generate_text(6, 70)),
        ],
        200,
    )


def test_subdivides_groups_skewed_by_shared_boilerplate(spark):
    boilerplate = generate_text(0, 30)
    texts = [
        f"{generate_text(n, 8)} {boilerplate[: 20 + n]} {generate_text(-n, 8)}"
        for n in range(1, 120)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 48, crowd=3)


def test_overlapping_repeats_with_binary_alphabet(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(400))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 30, crowd=100)


def test_large_periodic_text_yields_single_span(spark):
    texts = ["<" + "-" * 3_000_000 + ">", "(" + "ho " * 1_000_000 + ")"]
    result_df = remove_repeated_substrings(make_indexed_corpus(spark, texts))
    assert collect_sorted_tuples(result_df, "kept", "spans") == [
        (retained, [(1, 3_000_001)]) for retained in (b"()", b"<>")
    ]


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_empty_or_short_input_yields_no_spans(spark, texts):
    assert remove_repeated_substrings(make_indexed_corpus(spark, texts)).filter(
        "size(spans) = 0"
    ).count() == len(texts)
