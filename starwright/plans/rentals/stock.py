"""Inventory availability. An item is rented out if any of its rentals has no return date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.merging import get_latest_per_key


def _filter_open_rentals(rentals: DataFrame) -> DataFrame:
    return rentals.filter("return_date IS NULL")


def inventory_status(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each item's stock status and the customer on its latest open rental, if any."""
    open_rentals = _filter_open_rentals(rentals).select(
        "inventory_id", "rental_date", "rental_id", "customer_id"
    )
    latest_rentals = get_latest_per_key(
        open_rentals, ["inventory_id"], ["rental_date", "rental_id"]
    )
    return inventory.join(latest_rentals, "inventory_id", "left").selectExpr(
        "inventory_id",
        "film_id",
        "store_id",
        "rental_id IS NULL AS in_stock",
        "customer_id AS held_by",
    )


def stock_counts(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Count in-stock and rented-out items per film and store."""
    rented_items = (
        _filter_open_rentals(rentals)
        .select("inventory_id", F.lit(True).alias("is_out"))
        .distinct()
    )
    return (
        inventory.join(rented_items, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            F.expr("count_if(is_out IS NULL) AS in_stock"),
            F.expr("count(is_out) AS rented_out"),
        )
    )


def copies(
    inventory: DataFrame,
    rentals: DataFrame,
    film_id: int,
    store_id: int,
    in_stock: bool = True,
) -> DataFrame:
    """Return a film's available inventory IDs at a store, or rented ones if `in_stock` is false."""
    store_items = inventory.filter(
        (F.col("film_id") == film_id) & (F.col("store_id") == store_id)
    )
    rented_items = _filter_open_rentals(rentals).select("inventory_id").distinct()
    join_type = "left_anti" if in_stock else "left_semi"
    return store_items.join(rented_items, "inventory_id", join_type).select(
        "inventory_id"
    )
