import random
from itertools import groupby, zip_longest

import pytest

from starwright.operators.history import build_scd2_history
from tests.support.comparison import assert_same_rows
from tests.support.frames import make_dataframe


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_scd2_history_matches_brute_force_for_any_chunk_width(spark, chunk_width):
    rng = random.Random(4)
    events, expected = [(None, 1, 0, "free")], []
    for key in ("hot", "rare", ""):
        sort_keys = {
            (rng.randrange(-20, 60), rng.randrange(2)) for _ in range(len(key) * 20 + 1)
        }
        key_events = [
            (key, *sort_key, rng.choice(["free", "free", "paid", None]))
            for sort_key in sorted(sort_keys)
        ]
        changes = [
            next(group) for _, group in groupby(key_events, key=lambda row: row[3])
        ]
        end_times = [row[1] for row in changes[1:]]
        expected += [
            (key, row[3], row[1], end_time)
            for row, end_time in zip_longest(changes, end_times)
        ]
        events += key_events * 2
    df = make_dataframe(spark, "who string, at int, item int, level string", events)
    assert_same_rows(
        build_scd2_history(df, "who", ["at", "item"], chunk_width).collect(), expected
    )
