import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    prune_candidate_pairs,
)
from starwright.llm.shingles import compute_minhashes, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import collect_sorted_tuples


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(texts, threshold_pct):
    shingle_sets = list(map(shingles, texts))
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile_bytes", [2**21, 5000])
def test_components_match_brute_force(spark, tile_bytes):
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 30_000)
    variants = [apply_random_edits(base_text, seed, seed % 5) for seed in range(60)]
    edited_variants = [
        apply_random_edits(text, 100 + seed, 1) for seed, text in enumerate(variants)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 6)
    ]
    short_texts = ["One two", "one\tTWO ", "two one", "É", "é", "a b c d", "a b c d e"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *edited_variants,
        *sliding_windows,
        *short_texts,
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        make_indexed_corpus(spark, texts), SimilarityConfig(85), tile_bytes
    )
    assert collect_sorted_tuples(result_df) == brute_force(texts, 85)


def test_similarity_threshold_is_inclusive(spark):
    def make_distinct_words(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = [
        make_distinct_words("a", 104),
        make_distinct_words("a", 84),
        make_distinct_words("b", 104),
        make_distinct_words("b", 83),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(make_indexed_corpus(spark, texts))
    ) == brute_force(texts, 80)
    assert [row[2] for row in brute_force(texts, 80)] == [0, 0, 2, 3]


def test_duplicate_and_null_ids(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (5, text),
        (2**40, text + " end"),
        (None, text),
        (7, "a"),
        (7, "b"),
    ]
    result_df = find_near_duplicates(corpus(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (5, 5),
        (7, 7),
        (2**40, 5),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_indexed_corpus(spark, [])).isEmpty()


def test_minhash_matches_have_binomial_mean_and_variance():
    texts = [
        " ".join(f"{n}w{i}" for i in range(size))
        for n in range(300)
        for size in (104, 84)
    ]
    signatures = compute_minhashes(build_shingle_sets(pa.array(texts), 5), 200)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(160, abs=1.5)
    assert matches.var() == pytest.approx(200 * 0.8 * 0.2, rel=0.3)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    tail = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig(80).posterior(32)[24] == pytest.approx(tail, abs=1e-4)


def test_pruning_drops_dissimilar_pairs_and_respects_miss_probability():
    config = SimilarityConfig(80, miss_probability=0.02)
    rng = np.random.default_rng(0)

    def estimate_retention_rate(similarity):
        mismatches = rng.random((20_000, config.hashes)) > similarity
        return len(
            prune_candidate_pairs(
                mismatches, np.zeros_like(mismatches), config.checkpoints()
            )
        ) / len(mismatches)

    assert estimate_retention_rate(0.8) >= 0.99
    assert estimate_retention_rate(0.5) <= 0.01
