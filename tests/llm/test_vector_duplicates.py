import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.vector_duplicates import Pivots, find_vector_duplicates
from tests.support.frames import make_dataframe, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(embeddings):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = np.arange(len(embeddings))
    while (
        component_ids
        != (
            min_ids := np.where(adjacency, component_ids, len(component_ids)).min(
                axis=1
            )
        )
    ).any():
        component_ids = min_ids
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(embeddings))
    ]


@pytest.mark.parametrize(
    "size, block_rows, max_pivots", [(5, 16, 99), (5, 16, 2), (64, 2048, 9)]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, size, block_rows, max_pivots
):
    rng = np.random.default_rng(size)
    random_vectors = rng.normal(size=(300, size))
    cluster = random_vectors[0] + 0.3 * rng.normal(size=(150, size))
    embeddings = rng.permutation(
        np.concatenate(
            [random_vectors, cluster, random_vectors[:20], 3 * random_vectors[:9]]
        )
    )
    df = make_dataframe(
        spark, SCHEMA, list(enumerate(embeddings.tolist()))
    ).repartition(3)
    df = df.withColumns(
        {name: F.lit("noise") for name in ("cell", "digest", "kept", "point")}
    )
    assert collect_sorted_tuples(
        find_vector_duplicates(df, 0.9, block_rows, max_pivots)
    ) == brute_force(embeddings)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate([*invalid_vectors, [1.0, 1.0, 0.0]]))
    rows += [(20, [1e300, 1e300]), *[(21, [1e-300, 1e-300])] * 2, (None, [1.0, 1.0])]
    expected = [(n, 0, n, True) for n in range(13)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert (
        collect_sorted_tuples(
            find_vector_duplicates(make_dataframe(spark, SCHEMA, rows))
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (0, [1.0, 0.0, 0.0, 0.0]),
        (1, [9.0, 3.0, 3.0, 1.0]),
        (2, [7.0, 0.0, 0.0, 0.0]),
    ]
    assert (
        collect_sorted_tuples(
            find_vector_duplicates(make_dataframe(spark, SCHEMA, rows)), "n_links"
        )
        == [(2,)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_embedding(spark, rows):
    assert find_vector_duplicates(make_dataframe(spark, SCHEMA, rows)).filter(
        "kept"
    ).count() == len(rows)


def test_clustered_vectors_are_not_replicated_across_cells():
    points = np.repeat(np.eye(8), 20, axis=0) + np.random.default_rng(0).normal(
        0, 0.02, (160, 8)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows, cells, is_primary = Pivots.far_apart(unit_vectors, 8).cells(
        unit_vectors, math.sqrt(0.2)
    )
    assert len(rows) == 160 and is_primary.all() and len(set(cells)) == 8
