"""Parsing and matching for coordinates, regions and postal addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column
from starwright.functions.numbers import DECIMAL_NUMBER
from starwright.functions.text import empty_to_null, is_full_match, words

# Postal codes of the 50 states and the District of Columbia.
US_STATES = (
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

# Country codes of Puerto Rico, Guam and the US Virgin Islands.
US_TERRITORIES = ("PR", "GU", "VI")

# Abbreviations that geocoders use in place names.
_ABBREVIATIONS = {"st": "saint", "ft": "fort", "mt": "mount"}


def parse_coordinate(text: ColumnOrName) -> Column:
    """Parse a coordinate such as `96.05W` to decimal degrees; south and west are negative."""
    degrees = F.btrim(text, F.lit("NSEW")).try_cast("double")
    sign = F.when(F.substring(text, -1, 1).isin("S", "W"), -1).otherwise(1)
    return F.when(is_full_match(text, r"\d+(?:\.\d+)?[NSEW]"), degrees * sign)


def parse_coordinate_pair(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse `"longitude, latitude"` into two doubles; both are null if either is malformed."""
    pattern = rf"\A *({DECIMAL_NUMBER}) *, *({DECIMAL_NUMBER}) *\z"
    longitude, latitude = (F.regexp_extract(text, pattern, group) for group in (1, 2))
    return longitude.try_cast("double"), latitude.try_cast("double")


def extract_region_state(region: ColumnOrName) -> Column:
    """Extract the state (`US-CA`) or territory (`PR-U-A`) code from an ISO region."""
    parts = F.split(region, "-", 2)
    country = F.get(parts, 0)
    subdivision = F.get(parts, 1)
    is_territory = F.substring(region, 1, 2).isin(*US_TERRITORIES)
    is_state = F.find_in_set(subdivision, F.lit(",".join(US_STATES))) > 0
    return F.when(is_state, subdivision).when(is_territory, country)


def extract_address_state(address: ColumnOrName) -> Column:
    """The state of `Austin, TX 78701, USA`. A bare `Washington, USA` is the capital."""
    state_part = F.try_element_at(F.split(address, ","), F.lit(-2))
    state_code = F.regexp_extract(state_part, r"(?s)[A-Z].*[A-Z]", 0)
    return F.when(state_part == "Washington", "DC").otherwise(empty_to_null(state_code))


def matches_place_name(city: ColumnOrName, candidate: ColumnOrName) -> Column:
    """Return whether a geocoder's `candidate` name is a case-insensitive fuzzy match for `city`.

    The names match if any of the following holds:

    - The candidate contains the city, before or after expanding its abbreviations.
    - One name's words are a non-empty subset of the other's.
    - The Levenshtein distance between their sorted, distinct words, joined by spaces, is under
      10% of the longer string's length.
    """
    city_lower = F.lower(as_column(city))
    candidate_lower = F.lower(as_column(candidate))
    city_words, candidate_words = (
        F.sort_array(F.array_distinct(words(name)))
        for name in (city_lower, candidate_lower)
    )
    shared_count = F.size(F.array_intersect(city_words, candidate_words))
    is_subset = (shared_count > 0) & (
        shared_count == F.least(F.size(city_words), F.size(candidate_words))
    )
    left = F.array_join(city_words, " ")
    right = F.array_join(candidate_words, " ")
    is_similar = F.levenshtein(left, right) * 10 < F.greatest(
        F.length(left), F.length(right)
    )
    return (
        candidate_lower.contains(city_lower)
        | _expand_abbreviations(candidate_lower).contains(city_lower)
        | is_subset
        | is_similar
    )


def _expand_abbreviations(name: Column) -> Column:
    word_character = r"[\p{L}\p{Nd}]"
    for abbreviation, expansion in _ABBREVIATIONS.items():
        name = F.regexp_replace(
            name,
            rf"(?<!{word_character}){abbreviation}(?!{word_character})\.?",
            expansion,
        )
    return name
