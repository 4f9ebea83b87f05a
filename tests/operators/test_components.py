import random

import pytest

from starwright.operators.components import connected_components
from tests.support.frames import make_dataframe, collect_sorted_tuples


def brute_force(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("one_task", [True, False])
def test_matches_brute_force_on_paths_stars_and_cycles(spark, settings, one_task):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": one_task})
    rng = random.Random(5)
    path_nodes = rng.sample([f"chain {i}" for i in range(400)], 400)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        ("😀 hub", f"spoke {i}") for i in range(200)
    ]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)]
    edges += [("alone", "alone"), ("", "\0"), ("\0", "")]
    edges_df = make_dataframe(spark, "a string, b string", [*edges, (None, "alone")])
    assert collect_sorted_tuples(
        connected_components(edges_df, "a", "b")
    ) == brute_force(edges)


def test_numeric_node_ids_and_empty_input(spark):
    edges_df = make_dataframe(spark, "a bigint, b bigint", [(10, 9), (2**40, 10)])
    assert collect_sorted_tuples(connected_components(edges_df, "a", "b")) == [
        (10, 9),
        (2**40, 9),
    ]
    assert connected_components(edges_df.limit(0), "a", "b").isEmpty()
