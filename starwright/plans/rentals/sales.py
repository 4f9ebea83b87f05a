"""Revenue reports. Payments are joined to films and stores through rentals and inventory.

Where possible, revenue is pre-aggregated by inventory item and then by film. Each aggregation
shares its shuffle with the next join and reduces a hot key to a single row before that join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.functions.dates import month_bounds
from starwright.functions.text import concat_with_separator
from starwright.operators.olap import Cube
from starwright.operators.ranking import top_k
from starwright.operators.skew import Link, join_chain
from starwright.plans.rentals.films import distinct_categories
from starwright.plans.rentals.money import MONEY_TYPE, widen_for_sum, total


def _select_revenue(payments: DataFrame) -> DataFrame:
    return payments.select(
        "rental_id",
        "customer_id",
        F.dayofmonth("payment_date").alias("day"),
        F.month("payment_date").alias("month"),
        widen_for_sum("amount").alias("revenue"),
    )


def _join_sales(
    payments: DataFrame, rentals: DataFrame, *extra_links: Link
) -> DataFrame:
    return join_chain(
        _select_revenue(payments),
        Link.to(rentals, "rental_id", "inventory_id"),
        *extra_links
    )


def _sum_revenue_by(sales: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    return sales.groupBy(*group_cols).agg(total("revenue").alias("revenue"))


def _revenue_by_inventory_item(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame
) -> DataFrame:
    return _sum_revenue_by(_join_sales(payments, rentals), "inventory_id").join(
        inventory, "inventory_id"
    )


def _revenue_by_film(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    return _sum_revenue_by(
        _revenue_by_inventory_item(payments, rentals, inventory), "film_id"
    ).join(films, "film_id")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count, total revenue and first and last payment dates."""
    return payments.agg(
        F.count("*").alias("row_count"),
        total(widen_for_sum("amount")).alias("revenue"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Sum revenue by month number across all years."""
    return _sum_revenue_by(_select_revenue(payments), "month")


def billing_months(payments: DataFrame) -> DataFrame:
    """Return the payment count, revenue and date bounds for each calendar month."""
    daily_totals = payments.groupBy(
        F.col("payment_date").cast("date").alias("day")
    ).agg(
        F.count("*").alias("payments"), total(widen_for_sum("amount")).alias("revenue")
    )
    bounds = month_bounds("day")
    by_month = daily_totals.withColumns(bounds).groupBy(*bounds)
    return by_month.agg(
        F.sum("payments").alias("payments"), total("revenue").alias("revenue")
    )


def build_customer_cube(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    renters: DataFrame,
    dimensions: tuple[str, ...] = ("day", "rating", "city"),
) -> Cube:
    """Build a revenue cube from payments with a matching film and customer.

    Available dimensions are the payment's `day` and `month`, the film's `title` and `rating`, and
    the customer's `district`, `city` and `country`.
    """
    sales = _join_sales(
        payments,
        rentals,
        Link.to(inventory, "inventory_id", "film_id"),
        Link.to(films, "film_id", "title", "rating"),
        Link.to(renters, "customer_id", "district", "city", "country"),
    )
    return Cube(sales, dimensions, "revenue", MONEY_TYPE)


def build_store_cube(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame
) -> Cube:
    """Build a revenue cube by payment `month` and the `country` of the rented item's store."""
    store_link = Link.to(
        inventory, "inventory_id", "store_city AS city", "store_country AS country"
    )
    return Cube(
        _join_sales(payments, rentals, store_link),
        ("month", "country"),
        "revenue",
        MONEY_TYPE,
    )


def top_films(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top `k` titles by revenue. Films with the same title are grouped together."""
    return top_k(
        _sum_revenue_by(_revenue_by_film(payments, rentals, inventory, films), "title"),
        "revenue",
        k,
    )


def top_cities(payments: DataFrame, renters: DataFrame, k: int) -> DataFrame:
    """Return the top `k` customer cities by revenue, grouped by name regardless of country."""
    customer_revenue = _sum_revenue_by(_select_revenue(payments), "customer_id").join(
        renters, "customer_id"
    )
    return top_k(_sum_revenue_by(customer_revenue, "city"), "revenue", k)


def first_cells_by_month(cube: Cube, k: int) -> DataFrame:
    """Return the first `k` cells by month, then revenue descending, numbered in `row_no`."""
    sort_cols = [
        "month",
        F.desc("revenue"),
        *(name for name in cube.dimensions if name != "month"),
    ]
    first_cells = cube.cells().orderBy(*sort_cols).limit(k)
    return first_cells.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def sales_by_category(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Sum revenue by category. A film's full revenue counts towards each of its categories."""
    film_revenue = _revenue_by_film(payments, rentals, inventory, films)
    exploded = film_revenue.select(
        F.explode(distinct_categories()).alias("category"), "revenue"
    )
    return _sum_revenue_by(exploded, "category").withColumnRenamed(
        "revenue", "total_sales"
    )


def sales_by_store(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Sum revenue by the rented item's store, including the store's location and manager."""
    store = concat_with_separator("store_city", ",", "store_country").alias("store")
    manager = concat_with_separator(
        "manager_first_name", " ", "manager_last_name"
    ).alias("manager")
    store_revenue = _sum_revenue_by(
        _revenue_by_inventory_item(payments, rentals, inventory),
        "store_id",
        store,
        manager,
    )
    return store_revenue.withColumnRenamed("revenue", "total_sales")
