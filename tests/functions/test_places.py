from pyspark.sql import functions as F

from starwright.functions import places
from tests.support.frames import assert_expression_results


def test_us_states_has_fifty_states_plus_dc():
    assert len(set(places.US_STATES)) == 51


def test_parse_coordinate_negates_south_and_west(spark):
    valid = {"32.95N": 32.95, "117.77W": -117.77, "3S": -3.0, "0.5E": 0.5}
    invalid = dict.fromkeys(["32.95", "32.N", "-3N", "3n", " 3N", "N3", "", None])
    assert_expression_results(
        spark, places.parse_coordinate("x"), "string", valid | invalid
    )


def test_parse_coordinate_pair_requires_exactly_two_numbers(spark):
    cases = {" -97.5 , 30": [-97.5, 30.0]} | dict.fromkeys(
        ["1", "1, x", "1,2,3"], [None, None]
    )
    assert_expression_results(
        spark, F.array(*places.parse_coordinate_pair("x")), "string", cases
    )


def test_extract_region_state_returns_state_or_territory(spark):
    valid = {"US-CA": "CA", "PR-U-A": "PR", "GU": "GU", "XB-CA": "CA"}
    invalid = dict.fromkeys(["US-U-A", "US-ca", "US-CA-X", "US-AK,AL", "US-", "", None])
    assert_expression_results(
        spark, places.extract_region_state("x"), "string", valid | invalid
    )


def test_extract_address_state_matches_on_uppercase_in_second_to_last_part(spark):
    valid = {
        "Austin, TX 78701, USA": "TX",
        "Washington, USA": "DC",
        "A, New York, USA": "New Y",
    }
    invalid = dict.fromkeys(["A, Washington, USA", "Texas, USA", "USA", "", None])
    assert_expression_results(
        spark, places.extract_address_state("x"), "string", valid | invalid
    )


def test_matches_place_name_allows_fuzzy_matches(spark):
    matching = [
        "SAINT LOUIS PARK",
        "St. Louis Park",
        "East St Louis Parks",
        "Louis",
        "Sant Louis Park",
    ]
    non_matching = ["Sand Louis Park", "Best Louis Park", "...", ""]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_expression_results(
        spark,
        places.matches_place_name(F.lit("Saint Louis Park"), "x"),
        "string",
        cases,
    )
