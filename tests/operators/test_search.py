import pytest
from pyspark.sql import functions as F

from starwright.operators.search import search, build_inverted_index
from tests.support.frames import make_dataframe, collect_sorted_tuples


@pytest.fixture
def index(spark):
    documents = [
        (1, "The cat and the CAT's hat"),
        (2, "a hat"),
        (3, "the"),
        (4, ""),
        (5, None),
    ]
    return build_inverted_index(
        make_dataframe(spark, "id int, text string", documents), "id", "text"
    )


def test_token_positions_account_for_stop_words(index):
    assert collect_sorted_tuples(index) == [
        ("cat", 1, [2, 5]),
        ("hat", 1, [7]),
        ("hat", 2, [2]),
        ("s", 1, [6]),
    ]


def test_search_requires_all_query_terms(index):
    assert search(index, "id", "the Hat, hat").collect() == [(1, 1), (2, 1)]
    assert search(index, "id", "hat of cat").collect() == [(1, 3)]
    assert search(index, "id", "hat dog").isEmpty()
    assert search(index, "id", "the").isEmpty()


def test_long_document_is_fully_indexed(spark):
    text = " ".join(str(number % 100_000) for number in range(200_000))
    index_df = build_inverted_index(
        make_dataframe(spark, "id int, text string", [(1, text)]), "id", "text"
    )
    assert index_df.agg(F.count("*"), F.max("positions")).first() == (
        100_000,
        [100_000, 200_000],
    )
