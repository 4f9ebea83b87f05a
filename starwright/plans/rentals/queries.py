"""Film rental reports and loads that read from a data directory.

The directory contains `payments`, `rentals`, `inventory`, `films` and `renters`. Dates and
thresholds are parameters, with defaults chosen for the 2017 business year.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.calendars import build_date_dimension
from starwright.operators.olap import Cube
from starwright.operators.profiling import count_table_rows
from starwright.operators.search import build_inverted_index
from starwright.plans.rentals import accounts, films, normalization, sales, star, stock
from starwright.runtime.scratch import new_scratch_path
from starwright.sources.datasets import read_table, read_tables

LOAD_DATE = date(2018, 4, 15)

_TO_STORES = ("payments", "rentals", "inventory")
_TO_FILMS = (*_TO_STORES, "films")
_ALL_TABLES = (*_TO_FILMS, "renters")


def _build_customer_cube(spark: SparkSession, data_dir: str) -> Cube:
    return sales.build_customer_cube(*read_tables(spark, data_dir, *_ALL_TABLES))


def _load_star(
    spark: SparkSession, data_dir: str, load_date: date
) -> dict[str, DataFrame]:
    tables = read_tables(spark, data_dir, *_ALL_TABLES)
    return star.load_sales_star(
        *tables, new_scratch_path(spark, "sales-star"), load_date
    )


def rental_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each rental source table."""
    return count_table_rows(
        {name: read_table(spark, data_dir, name) for name in _ALL_TABLES}
    )


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and the date range of the payments."""
    return sales.payment_totals(read_table(spark, data_dir, "payments"))


def billing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and revenue by calendar month, with each month's start and end dates."""
    return sales.billing_months(read_table(spark, data_dir, "payments"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct payment dates."""
    return build_date_dimension(read_table(spark, data_dir, "payments"), "payment_date")


def dim_customer(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build the customer dimension, including location attributes."""
    return star.build_customer_dimension(
        read_table(spark, data_dir, "renters"), load_date
    )


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie dimension, including language and original language."""
    return star.build_movie_dimension(read_table(spark, data_dir, "films"))


def dim_store(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build the store dimension, including manager and location attributes."""
    return star.build_store_dimension(
        read_table(spark, data_dir, "inventory"), load_date
    )


def rental_star_load(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Load the sales star schema and return its fact table."""
    return _load_star(spark, data_dir, load_date)[star.FACT_SALES.name]


def star_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema and query it for revenue by quarter, rating and store country."""
    tables = _load_star(spark, data_dir, LOAD_DATE)
    return star.build_star_cube(
        tables, ("year", "quarter", "rating", "store_country")
    ).cells()


def normalize_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film export as normalized tables and return the rejoined result."""
    export = read_table(spark, data_dir, "films")
    tables = normalization.normalize_films(export, new_scratch_path(spark, "films"))
    return normalization.denormalize_films(tables)


def normalize_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer export in third normal form and return the rejoined result."""
    export = read_table(spark, data_dir, "renters")
    tables = normalization.normalize_renters(export, new_scratch_path(spark, "renters"))
    return normalization.denormalize_customers(tables).select(*export.columns)


def olap_revenue_base(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` revenue cube cells by day of month, film rating and customer city."""
    return _build_customer_cube(spark, data_dir).best_cells(k)


def olap_slice(
    spark: SparkSession, data_dir: str, rating: str = "PG-13", k: int = 20
) -> DataFrame:
    """Slice the revenue cube on one film rating and return the top `k` cells."""
    return _build_customer_cube(spark, data_dir).slice(rating=rating).best_cells(k)


def olap_dice(
    spark: SparkSession,
    data_dir: str,
    ratings: tuple[str, ...] = ("PG", "PG-13"),
    cities: tuple[str, ...] = ("Bellevue", "Lancaster"),
    days: tuple[int, ...] = (1, 15, 30),
    k: int = 20,
) -> DataFrame:
    """Dice the revenue cube on the given ratings, cities and days and return the top `k` cells."""
    return (
        _build_customer_cube(spark, data_dir)
        .dice(rating=ratings, city=cities, day=days)
        .best_cells(k)
    )


def olap_roll_up(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Roll up the revenue cube from customer city to country and return the top `k` cells."""
    return (
        _build_customer_cube(spark, data_dir)
        .regroup("city", to="country")
        .best_cells(k)
    )


def olap_drill_down(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Drill down to customer district in the revenue cube and return the top `k` cells."""
    return (
        _build_customer_cube(spark, data_dir)
        .regroup("city", to="district")
        .best_cells(k)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and store country, with all subtotals and the grand total."""
    return sales.build_store_cube(
        *read_tables(spark, data_dir, *_TO_STORES)
    ).subtotals()


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, by store country and overall in one pass, without base cells."""
    cube = sales.build_store_cube(*read_tables(spark, data_dir, *_TO_STORES))
    return cube.subtotals([["month"], ["country"], []])


def top_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` film titles by revenue."""
    return sales.top_films(*read_tables(spark, data_dir, *_TO_FILMS), k)


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` customer cities by revenue."""
    return sales.top_cities(*read_tables(spark, data_dir, "payments", "renters"), k)


def top_districts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` districts by customer count."""
    return accounts.top_districts(read_table(spark, data_dir, "renters"), k)


def revenue_film_city_month(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Sum revenue by film, customer city and month; keep the first `k` by month and revenue."""
    tables = read_tables(spark, data_dir, *_ALL_TABLES)
    return sales.first_cells_by_month(
        sales.build_customer_cube(*tables, ("title", "city", "month")), k
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by film category."""
    return sales.sales_by_category(*read_tables(spark, data_dir, *_TO_FILMS))


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by store, including its location and manager."""
    return sales.sales_by_store(*read_tables(spark, data_dir, *_TO_STORES))


def late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals returned after the film's rental period, with the number of days late."""
    priced_rentals = accounts.with_rate_and_days_late(
        *read_tables(spark, data_dir, "rentals", "inventory", "films")
    )
    return priced_rentals.filter("days_late > 0")


def customer_balance(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2017, 10, 1)
) -> DataFrame:
    """Calculate each customer's outstanding balance at `as_of`."""
    priced_rentals = accounts.with_rate_and_days_late(
        *read_tables(spark, data_dir, "rentals", "inventory", "films")
    )
    renters, payments = read_tables(spark, data_dir, "renters", "payments")
    return accounts.calculate_balances(renters, priced_rentals, payments, as_of)


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2017, 10, 15),
    min_purchases: int = 2,
    min_amount: Decimal = Decimal("10.00"),
) -> DataFrame:
    """Find customers strictly above both thresholds in the third month before `report_date`."""
    payments, renters = read_tables(spark, data_dir, "payments", "renters")
    return accounts.find_reward_customers(
        payments, renters, report_date, min_purchases, min_amount
    )


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer with their full name, address and active status."""
    return accounts.build_customer_directory(read_table(spark, data_dir, "renters"))


def film_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and category, with actor names concatenated into a string."""
    return films.build_film_listing(read_table(spark, data_dir, "films"))


def actor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each actor's films into one string, grouped by category."""
    return films.actor_portfolios(read_table(spark, data_dir, "films"))


def film_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of film titles and descriptions, including term positions."""
    return build_inverted_index(
        read_table(spark, data_dir, "films"), "film_id", films.searchable_text()
    )


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each inventory item is in stock and, if not, which customer has it."""
    return stock.inventory_status(*read_tables(spark, data_dir, "inventory", "rentals"))


def stock_by_film_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-stock and rented copies by film and store; `stock.copies` lists their ids."""
    return stock.stock_counts(*read_tables(spark, data_dir, "inventory", "rentals"))
