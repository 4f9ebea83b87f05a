import pytest

from starwright.operators.abbreviations import Abbreviations
from tests.support.frames import make_dataframe, collect_sorted_tuples

TEXTS = [
    "Rome, NY",
    "Rome, NY",
    "Zürich 𝒜",
    "x" * 5000,
    None,
    "",
    " ",
    "0",
    "1",
    "=",
    "=0",
]


@pytest.mark.parametrize("seen", [0, 3, len(TEXTS)])
def test_seen_and_unseen_values_round_trip_without_collisions(spark, seen):
    df = make_dataframe(spark, "id int, place string", list(enumerate(TEXTS)))
    encoder = Abbreviations.of(df.filter(f"id < {seen}"), "place")
    encoded_df = encoder.shorten(df)
    assert encoded_df.select("place").distinct().count() == len(set(TEXTS))
    assert collect_sorted_tuples(encoder.restore(encoded_df.repartition(2))) == list(
        enumerate(TEXTS)
    )
