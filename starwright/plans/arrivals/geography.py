"""Resolve locations from cached geocoder responses and place lists in packed JSON files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.places import extract_address_state, matches_place_name
from starwright.operators.joins import prepare_for_skew_join
from starwright.operators.skew import Link, join_chain
from starwright.sources.packed import extract_json_items

# Fallback states for cities with no geocoder results, keyed by lowercase city name.
STATE_OVERRIDES = {"corona": "CA", "nuevo laredo": "TX"}


def read_geocoder_responses(lines_df: DataFrame) -> DataFrame:
    """Parse `geocodes/<city>.json` files into (`city`, `position`, `address`) rows."""
    geocodes_df = extract_json_items(
        lines_df, r"geocodes/(.*)\.json", ["city"], "$.results", "formatted_address"
    )
    return geocodes_df.withColumnRenamed("formatted_address", "address")


def with_states(
    df: DataFrame,
    geocodes_df: DataFrame,
    overrides: Mapping[str, str] = STATE_OVERRIDES,
) -> DataFrame:
    """Add the first geocoded `address` that matches each row's `city`, along with its `state`.

    Fuzzy matching runs once per geocoder result, regardless of the input size. Results are keyed
    by city name, so cities with the same name get the same state. An override applies only when
    a city has no results, not when it has results and none of them match.
    """
    is_match = matches_place_name("city", F.substring_index("address", ",", 1))
    first_match = F.min_by("address", F.when(is_match, F.col("position"))).alias(
        "address"
    )
    matches_df = geocodes_df.groupBy("city").agg(
        first_match, F.lit(True).alias("answered")
    )
    resolved_df = matches_df.withColumn("state", extract_address_state("address"))

    state = F.when(F.col("answered"), F.col("state"))
    for city_name, override in overrides.items():
        state = state.when(F.lower("city") == city_name, override)
    joined_df = join_chain(
        df, Link(prepare_for_skew_join(resolved_df), ["city"], "left")
    )
    return joined_df.select(*df.columns, "address", state.alias("state"))


def build_place_hierarchy(lines_df: DataFrame) -> DataFrame:
    """Return the distinct (`country`, `state`, `city`) combinations in the place lists.

    Only states in a country's state list are kept; one without cities gets a row with a null city.
    """
    states_df = extract_json_items(
        lines_df, r"places/([^/]+)_states\.json", ["country"], "$", "state_name"
    )
    cities_df = extract_json_items(
        lines_df,
        r"places/([^/]+)/(.*)_cities\.json",
        ["country", "state_name"],
        "$",
        "city_name",
    )
    distinct_states_df = states_df.select("country", "state_name").distinct()
    places_df = distinct_states_df.join(cities_df, ["country", "state_name"], "left")
    return places_df.selectExpr(
        "replace(country, '_', ' ') AS country",
        "state_name AS state",
        "city_name AS city",
    ).distinct()
