"""Listings built from the denormalized film export, which stores categories and actors as arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import (
    capitalize_first,
    group_concat,
    concat_with_separator,
    sorted_array_join,
)

ACTOR_COLUMNS = ("actor_id", "first_name", "last_name")


def distinct_categories() -> Column:
    """Return the `categories` array with nulls and duplicates removed."""
    return F.array_distinct(F.array_compact("categories"))


def distinct_actors() -> Column:
    """Return the `actors` array with nulls and duplicates removed."""
    return F.array_distinct(F.array_compact("actors"))


def build_film_listing(films: DataFrame) -> DataFrame:
    """Return one row per film and category, with actor names concatenated in two formats.

    Films with no category or no actor with a full name are excluded. Requires no shuffle.
    """

    def has_full_name(actor: Column) -> Column:
        return actor.first_name.isNotNull() & actor.last_name.isNotNull()

    def format_full_name(actor: Column) -> Column:
        return concat_with_separator(actor.first_name, " ", actor.last_name)

    def format_title_case(actor: Column) -> Column:
        return F.concat(
            capitalize_first(actor.first_name), capitalize_first(actor.last_name)
        )

    films_with_actors = films.withColumn(
        "members", F.filter(distinct_actors(), has_full_name)
    )
    listing = films_with_actors.filter(F.size("members") > 0).withColumns(
        {
            "actors": sorted_array_join(F.transform("members", format_full_name)),
            "actors_title_case": sorted_array_join(
                F.transform("members", format_title_case)
            ),
        }
    )
    return listing.select(
        "film_id",
        F.explode(distinct_categories()).alias("category"),
        "title",
        "description",
        F.col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
        "actors_title_case",
    )


def actor_portfolios(films: DataFrame) -> DataFrame:
    """Aggregate each actor's films into one string: `category: title, title, category: title`.

    The output holds all of an actor's titles in a single value. Titles are concatenated per
    category first, so the final aggregation handles only a few strings per actor.
    """
    film_actors = films.select("title", "categories", F.inline(distinct_actors()))
    exploded = film_actors.withColumn(
        "category", F.explode_outer(distinct_categories())
    )
    titles = group_concat(F.when(F.isnotnull("category"), F.col("title"))).alias(
        "titles"
    )
    titles_by_category = exploded.groupBy(*ACTOR_COLUMNS, "category").agg(titles)
    film_info = group_concat(concat_with_separator("category", ": ", "titles")).alias(
        "film_info"
    )
    return titles_by_category.groupBy(*ACTOR_COLUMNS).agg(film_info)


def searchable_text() -> Column:
    """Concatenate a film's title and description for full-text search."""
    return F.concat_ws(" ", "title", "description")
