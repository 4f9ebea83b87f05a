import pytest

from starwright.operators.joins import union_all
from starwright.operators.olap import Cube
from starwright.operators.ranking import top_k, top_with_ties
from tests.support.frames import make_dataframe, collect_sorted_tuples


@pytest.fixture
def cube(spark):
    locations = [("Lima", "Peru"), ("Cusco", "Peru"), ("Oslo", "Norway")]
    facts = [
        (month, *location, month * 10)
        for month in range(1, 6)
        for location in locations
    ]
    df = make_dataframe(
        spark, "month int, city string, country string, sales int", facts
    )
    return Cube(df, ("month", "country"), "sales", "bigint")


def test_subtotals_match_union_of_grouping_sets(cube):
    grouping_sets = [("month", "country"), ("month",), ("country",), ()]
    expected_df = union_all(
        Cube(cube.facts, dimensions, "sales", "bigint").cells()
        for dimensions in grouping_sets
    )
    assert collect_sorted_tuples(cube.subtotals()) == collect_sorted_tuples(expected_df)
    assert cube.subtotals().count() == 18


def test_subtotals_include_only_requested_grouping_sets(cube):
    assert collect_sorted_tuples(cube.subtotals([["country"]])) == [
        (None, "Norway", 150),
        (None, "Peru", 300),
    ]
    assert collect_sorted_tuples(cube.slice(month=9).subtotals()) == [
        (None, None, None)
    ]
    for grouping_sets in ([], [["city"]]):
        with pytest.raises(ValueError, match="levels"):
            cube.subtotals(grouping_sets)


def test_cube_operations_can_be_chained(cube):
    city_cube = (
        cube.dice(month=[1, 2]).slice(country="Peru").regroup("country", to="city")
    )
    assert city_cube.best_cells(3).collect() == [
        (2, "Cusco", 20),
        (2, "Lima", 20),
        (1, "Cusco", 10),
    ]
    with pytest.raises(ValueError, match="dimensions"):
        cube.regroup("city", to="country")


def test_top_k_breaks_ties_and_top_with_ties_keeps_them(spark):
    scores = [(None, 1, 5), ("b", 1, 5), ("a", 1, 4), ("c", None, 2), ("d", None, None)]
    df = make_dataframe(spark, "name string, team int, score int", scores)
    assert [row.name for row in top_k(df, "score", 3).collect()] == ["b", None, "a"]
    assert collect_sorted_tuples(top_with_ties(df, "score"), "name") == [
        (None,),
        ("b",),
    ]
    assert collect_sorted_tuples(top_with_ties(df, "score", ["team"]), "name") == [
        (None,),
        ("b",),
        ("c",),
    ]
