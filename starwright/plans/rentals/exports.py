"""Denormalize the rental database into the wide tables used by the reports.

`database` maps table names, such as `customer` and `address`, to DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import concat_with_separator
from starwright.operators.skew import Link, join_chain
from starwright.plans.rentals.films import ACTOR_COLUMNS
from starwright.plans.rentals.normalization import LANGUAGE_ROLES, with_languages
from starwright.plans.rentals.star import LOCATION_COLUMNS
from starwright.sources.datasets import write_table


def _denormalize_addresses(database: Mapping[str, DataFrame]) -> DataFrame:
    links = (Link(database[name], [f"{name}_id"]) for name in ("city", "country"))
    return join_chain(database["address"], *links).select(
        "address_id",
        "address",
        "address2",
        "district",
        "city",
        "country",
        "postal_code",
        "phone",
    )


def export_renters(database: Mapping[str, DataFrame]) -> DataFrame:
    """Build `renters` from the customer, address, city and country tables."""
    customers = join_chain(
        database["customer"], Link(_denormalize_addresses(database), ["address_id"])
    )
    return customers.drop("address_id")


def export_inventory(database: Mapping[str, DataFrame]) -> DataFrame:
    """Build the `inventory` export from inventory, store, staff, address, city and country."""
    managers = database["staff"].selectExpr(
        "staff_id AS manager_staff_id",
        "first_name AS manager_first_name",
        "last_name AS manager_last_name",
    )
    store_addresses = database["store"].join(
        _denormalize_addresses(database), "address_id"
    )
    stores = store_addresses.join(managers, "manager_staff_id").select(
        "store_id",
        *(F.col(column).alias(f"store_{column}") for column in LOCATION_COLUMNS),
        "manager_first_name",
        "manager_last_name",
    )
    inventory = database["inventory"].select("inventory_id", "film_id", "store_id")
    inventory_with_stores = join_chain(inventory, Link(stores, ["store_id"]))
    return inventory_with_stores.select(*inventory.columns, *stores.columns[1:])


def export_films(database: Mapping[str, DataFrame]) -> DataFrame:
    """Build `films` from film, language, category, actor, film_category and film_actor."""

    def collect_per_film(
        bridge_table: str, entity: str, item: Column, alias: str
    ) -> DataFrame:
        joined = join_chain(
            database[bridge_table], Link(database[entity], [f"{entity}_id"])
        )
        return joined.groupBy("film_id").agg(
            F.sort_array(F.collect_set(item)).alias(alias)
        )

    categories = collect_per_film(
        "film_category", "category", F.col("name"), "categories"
    )
    actors = collect_per_film("film_actor", "actor", F.struct(*ACTOR_COLUMNS), "actors")
    films = with_languages(database["film"], database["language"], "id")
    denormalized = films.join(categories, "film_id", "left").join(
        actors, "film_id", "left"
    )
    return denormalized.drop(*(f"{role}_id" for role in LANGUAGE_ROLES))


def write_exports(
    database: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write the reports' five source tables to `data_dir`, which must not already contain them."""
    exports = {
        "payments": database["payment"],
        "rentals": database["rental"],
        "inventory": export_inventory(database),
        "films": export_films(database),
        "renters": export_renters(database),
    }
    return {name: write_table(df, data_dir, name) for name, df in exports.items()}


def staff_directory(database: Mapping[str, DataFrame]) -> DataFrame:
    """List each employee's full name and address by joining staff, address, city and country."""
    name = concat_with_separator("first_name", " ", "last_name").alias("name")
    staff = database["staff"].join(_denormalize_addresses(database), "address_id")
    return staff.select(
        "staff_id",
        name,
        "address",
        "postal_code",
        "phone",
        "city",
        "country",
        "store_id",
    )
