"""Sales star schema: one fact row per payment, with date, customer, movie and store dimensions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.calendars import DATE_COLUMNS, build_date_dimension
from starwright.operators.checks import count_key_usage
from starwright.operators.merging import get_latest_per_key
from starwright.operators.numbering import number_rows
from starwright.operators.olap import Cube
from starwright.operators.skew import Link, join_chain
from starwright.plans.rentals.money import MONEY_TYPE, widen_for_sum
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import TableSpec
from starwright.sources.warehouse import Warehouse

LOCATION_COLUMNS = ("address", "district", "city", "country")

FACT_SALES = TableSpec(
    "fact_sales",
    """
    sales_key bigint, date_key int, customer_key bigint, movie_key bigint, store_key bigint,
    sales_amount decimal(5,2)
    """,
)
DIM_DATE = TableSpec("dim_date", DATE_COLUMNS, key=("date_key",))
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    """
    customer_key bigint, customer_id bigint, first_name string, last_name string, email string,
    address string, address2 string, district string, city string, country string,
    postal_code string, phone string, active int, create_date date, start_date date, end_date date
    """,
    key=("customer_key",),
)
DIM_MOVIE = TableSpec(
    "dim_movie",
    """
    movie_key bigint, film_id bigint, title string, description string, release_year int,
    language string, original_language string, rental_duration int, length int, rating string,
    special_features array<string>
    """,
    key=("movie_key",),
)
DIM_STORE = TableSpec(
    "dim_store",
    """
    store_key bigint, store_id bigint, address string, district string, city string,
    country string, manager_first_name string, manager_last_name string, start_date date,
    end_date date
    """,
    key=("store_key",),
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_MOVIE, DIM_STORE)
ORPHAN_KEYS = TableSpec("orphan_keys", "dimension string, value bigint, sales bigint")


def _build_validity_columns(load_date: date) -> dict[str, Column]:
    return {"start_date": F.lit(load_date), "end_date": F.lit(load_date)}


def build_customer_dimension(renters: DataFrame, load_date: date) -> DataFrame:
    """Return one row per customer, with their location as of the load date."""
    dimension = renters.withColumns(
        {"customer_key": F.col("customer_id"), **_build_validity_columns(load_date)}
    )
    return dimension.to(DIM_CUSTOMER.schema)


def build_movie_dimension(films: DataFrame) -> DataFrame:
    """Return one row per film, including its language and original language."""
    return films.withColumn("movie_key", F.col("film_id")).to(DIM_MOVIE.schema)


def build_store_dimension(inventory: DataFrame, load_date: date) -> DataFrame:
    """Return one row per store, resolving conflicting attributes by highest `inventory_id`."""
    location_renames = {f"store_{name}": name for name in LOCATION_COLUMNS}
    store_cols = [
        "store_id",
        *location_renames,
        "manager_first_name",
        "manager_last_name",
    ]
    versions = inventory.groupBy(*store_cols).agg(
        F.max("inventory_id").alias("newest_copy")
    )
    stores = get_latest_per_key(
        versions, ["store_id"], ["newest_copy"]
    ).withColumnsRenamed(location_renames)
    dimension = stores.withColumns(
        {"store_key": F.col("store_id"), **_build_validity_columns(load_date)}
    )
    return dimension.to(DIM_STORE.schema)


def build_sales_fact(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build fact rows, without `sales_key`, for payments matching a rental and inventory item."""
    rental_link = Link.to(rentals, "rental_id", "inventory_id")
    inventory_link = Link.to(inventory, "inventory_id", "film_id", "store_id")
    return join_chain(payments, rental_link, inventory_link).select(
        date_key("payment_date").alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").alias("sales_amount"),
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact foreign keys with no matching dimension row, and the number of sales affected."""
    primary_keys = {spec.name: spec.key[0] for spec in DIMENSIONS}
    foreign_keys = {
        FACT_SALES.name: {key: dimension for dimension, key in primary_keys.items()}
    }
    orphans = count_key_usage(tables, primary_keys, foreign_keys).filter(
        "definitions = 0"
    )
    return orphans.selectExpr("dimension", "value", "uses AS sales")


def load_sales_star(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    renters: DataFrame,
    warehouse: str,
    load_date: date,
) -> dict[str, DataFrame]:
    """Recreate and load the sales star schema.

    Sales with an unknown customer or film stay in the fact table so that revenue is complete.
    Their keys are reported in the `orphan_keys` table.
    """
    spark = payments.sparkSession
    star = Warehouse(spark, warehouse, (FACT_SALES, *DIMENSIONS, ORPHAN_KEYS))

    def load_fact() -> None:
        with Scratch(spark, "sales") as scratch:
            sales = build_sales_fact(payments, rentals, inventory)
            star.append(fact_sales=number_rows(sales, "sales_key", scratch))

    def load_dimensions() -> None:
        star.append(
            dim_date=build_date_dimension(payments, "payment_date"),
            dim_customer=build_customer_dimension(renters, load_date),
            dim_movie=build_movie_dimension(films),
            dim_store=build_store_dimension(inventory, load_date),
        )

    star.reset()
    run_concurrently(spark, load_fact, load_dimensions)
    star.append(orphan_keys=orphan_keys(star.read()))
    return star.read()


def build_star_cube(
    tables: Mapping[str, DataFrame], dimensions: tuple[str, ...]
) -> Cube:
    """Build a revenue cube from the star schema, joining only the required dimension tables.

    Store location columns are prefixed with `store_`, as in `store_country`.
    """
    stores = tables[DIM_STORE.name].withColumnsRenamed(
        {name: f"store_{name}" for name in LOCATION_COLUMNS}
    )
    sales = tables[FACT_SALES.name].withColumn("revenue", widen_for_sum("sales_amount"))
    links = []
    for spec in DIMENSIONS:
        table = stores if spec is DIM_STORE else tables[spec.name]
        if set(dimensions) & set(table.columns):
            links.append(Link(table.drop("start_date", "end_date"), spec.key))
    return Cube(join_chain(sales, *links), dimensions, "revenue", MONEY_TYPE)
