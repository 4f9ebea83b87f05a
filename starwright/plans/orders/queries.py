"""Entry points for the wholesale order reports and loads.

`data_dir` contains `lineitem`, `orders`, `part`, `customer`, `supplier`, `nation` and `region`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.orders import reports, star
from starwright.runtime.scratch import new_scratch_path
from starwright.sources.datasets import read_tables


def lineorder_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order star schema and return its fact table."""
    return star.load_order_star(spark, data_dir, new_scratch_path(spark, "order-star"))[
        "lineorder"
    ]


def star_brand_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order star schema and query it for discount volume by year and brand."""
    warehouse = new_scratch_path(spark, "order-star")
    return star.brand_discounts(
        star.load_order_star(spark, data_dir, warehouse, "brand_report")
    )


def ssb_one_dim(spark: SparkSession, data_dir: str, year: int = 1997) -> DataFrame:
    """Sum the discount volume of one year's low-quantity, low-discount line items."""
    return reports.total_discount_volume(
        *read_tables(spark, data_dir, "lineitem", "orders"), year
    )


def ssb_two_dim(
    spark: SparkSession,
    data_dir: str,
    category: str = "STANDARD",
    region: str = "AMERICA",
) -> DataFrame:
    """Sum revenue by year and brand for one product category and one supplier region."""
    lineitem, orders, part = read_tables(spark, data_dir, "lineitem", "orders", "part")
    supplier_tables = read_tables(spark, data_dir, "supplier", "nation", "region")
    suppliers = reports.filter_suppliers_by_region(*supplier_tables, region)
    return reports.brand_revenue(
        lineitem, orders, part.filter(part.p_type == category), suppliers
    )


def ssb_drill(
    spark: SparkSession,
    data_dir: str,
    nations: tuple[str, ...] = ("NATION_8", "NATION_15"),
    month: date = date(1997, 12, 1),
) -> DataFrame:
    """Sum one month's revenue by customer nation and supplier nation, within `nations`."""
    *tables, nation = read_tables(
        spark, data_dir, "lineitem", "orders", "customer", "supplier", "nation"
    )
    return reports.revenue_between_nations(
        *tables, nation.filter(nation.n_name.isin(*nations)), month
    )


def ssb_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum discount volume by order date over line items with a matching part."""
    return reports.daily_discounts(
        *read_tables(spark, data_dir, "lineitem", "orders", "part")
    )


def top_product_averages(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(1995, 1, 1),
    last_day: date = date(1996, 1, 1),
    k: int = 20,
) -> DataFrame:
    """Return the top `k` products by average quantity within a ship date range."""
    lineitem, part = read_tables(spark, data_dir, "lineitem", "part")
    return reports.top_product_averages(lineitem, part, first_day, last_day, k)
