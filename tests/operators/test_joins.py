import random

import pytest

from starwright.operators.joins import join_null_safe, find_missing_pairs, union_all
from tests.support.frames import make_dataframe, collect_sorted_tuples


@pytest.mark.parametrize("items_per_list", [2, 100])
def test_missing_pairs_match_brute_force(spark, items_per_list):
    rng = random.Random(2)
    owners, items = ["a", "b", "", None], range(11)
    pairs = [(rng.choice(owners), rng.choice(items)) for _ in range(25)] + [("c", None)]
    distinct_items = {item for _, item in pairs} - {None}
    expected = {
        (owner, item) for owner in ("a", "b", "c", "") for item in distinct_items
    } - set(pairs)
    df = make_dataframe(spark, "owner string, item int", pairs)
    assert collect_sorted_tuples(
        find_missing_pairs(df, "owner", "item", items_per_list)
    ) == sorted(expected)


def test_join_matches_null_keys_and_union_fills_missing_columns(spark):
    left_df = make_dataframe(spark, "k int, x int", [(None, 1), (1, 2)])
    right_df = make_dataframe(spark, "k int, y int", [(None, 3)])
    assert collect_sorted_tuples(join_null_safe(left_df, right_df, ["k"], "left")) == [
        (None, 1, 3),
        (1, 2, None),
    ]
    assert collect_sorted_tuples(union_all([right_df, left_df]), "x", "y") == [
        (None, 3),
        (1, None),
        (2, None),
    ]
