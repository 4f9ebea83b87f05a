"""Lossless decomposition of the denormalized exports into normalized tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.normalizing import extract_dimension
from starwright.operators.skew import Link, join_chain
from starwright.plans.rentals.films import ACTOR_COLUMNS, distinct_actors
from starwright.sources.warehouse import create_tables_as

LANGUAGE_ROLES = ("language", "original_language")

_ADDRESS_COLUMNS = (
    "address",
    "address2",
    "district",
    "city_key",
    "postal_code",
    "phone",
)


def normalize_films(films: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Write the film export as `films`, `languages`, `actors` and a `film_actors` bridge table."""
    extra_roles = {"original_language_key": ["original_language"]}
    details, languages = extract_dimension(
        films.drop("actors"), "language_key", ["language"], extra_roles
    )
    exploded_actors = films.select(
        "film_id", F.explode(distinct_actors()).alias("actor")
    )
    film_actors, actors = extract_dimension(exploded_actors, "actor_key", ["actor"])
    return create_tables_as(
        films.sparkSession,
        warehouse,
        films=details,
        languages=languages.withColumnRenamed("language", "name"),
        actors=actors.select("actor_key", "actor.*"),
        film_actors=film_actors,
    )


def denormalize_films(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the tables from `normalize_films` into one row per film and actor."""
    films = with_languages(tables["films"], tables["languages"], "key")
    film_actors = join_chain(
        tables["film_actors"], Link(tables["actors"], ["actor_key"])
    )
    return films.join(film_actors, "film_id", "left").select(
        "film_id", "title", *LANGUAGE_ROLES, *ACTOR_COLUMNS
    )


def with_languages(films: DataFrame, languages: DataFrame, suffix: str) -> DataFrame:
    """Join `languages` twice: for the required language and the optional original language.

    `suffix` is the join key suffix, such as `id` in `language_id`.
    """
    language_names = languages.select(f"language_{suffix}", "name")
    links = (
        Link(language_names.toDF(f"{role}_{suffix}", role), [f"{role}_{suffix}"], how)
        for role, how in zip(LANGUAGE_ROLES, ("inner", "left"))
    )
    return join_chain(films, *links)


def normalize_renters(renters: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Write the customer export as `customers`, `addresses`, `cities` and `countries`."""
    customers, countries = extract_dimension(renters, "country_key", ["country"])
    customers, cities = extract_dimension(
        customers, "city_key", ["city", "country_key"]
    )
    customers, addresses = extract_dimension(customers, "address_key", _ADDRESS_COLUMNS)
    return create_tables_as(
        renters.sparkSession,
        warehouse,
        customers=customers,
        addresses=addresses,
        cities=cities,
        countries=countries,
    )


def denormalize_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the tables from `normalize_renters` into one row per customer."""
    join_keys = {
        "addresses": "address_key",
        "cities": "city_key",
        "countries": "country_key",
    }
    links = (Link(tables[name], [key], "left") for name, key in join_keys.items())
    return join_chain(tables["customers"], *links).drop(*join_keys.values())
