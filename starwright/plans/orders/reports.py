"""Star Schema Benchmark reports computed directly from the source order tables.

Without table statistics Spark joins in the order written. Each report therefore filters every
table at its scan and joins the small dimensions first, reducing the input to the orders join.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, in_time_range, month_start
from starwright.operators.ranking import top_k
from starwright.operators.skew import Link, join_chain
from starwright.plans.orders.links import build_lineitem_join
from starwright.plans.orders.measures import (
    discount_percent,
    discount_volume,
    net_revenue,
)


def total_discount_volume(
    lineitem: DataFrame,
    orders: DataFrame,
    year: int,
    discount_pct_range: tuple[int, int] = (1, 3),
    quantity_below: float = 24,
) -> DataFrame:
    """Sum the discount volume of one year's low-quantity, low-discount line items as `revenue`."""
    min_pct, max_pct = discount_pct_range
    filtered = lineitem.filter(
        (F.col("l_quantity") < quantity_below)
        # This wider range predicate can be pushed down to the Parquet scan.
        & F.col("l_discount").between((min_pct - 1) / 100, (max_pct + 1) / 100)
        & discount_percent().between(min_pct, max_pct)
    )
    year_orders = orders.filter(
        in_time_range("o_orderdate", date(year, 1, 1), date(year + 1, 1, 1))
    )
    joined = join_chain(filtered, build_lineitem_join(year_orders, "o_orderkey"))
    return joined.agg(F.sum(discount_volume()).alias("revenue"))


def brand_revenue(
    lineitem: DataFrame, orders: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Sum revenue by order year and brand for the given parts and suppliers."""
    joined = join_chain(
        lineitem,
        build_lineitem_join(suppliers, "s_suppkey"),
        build_lineitem_join(parts, "p_partkey", "p_brand AS brand"),
        build_lineitem_join(orders, "o_orderkey", "year(o_orderdate) AS year"),
    )
    return joined.groupBy("year", "brand").agg(F.sum(net_revenue()).alias("revenue"))


def filter_suppliers_by_region(
    supplier: DataFrame, nation: DataFrame, region: DataFrame, name: str
) -> DataFrame:
    """Return the suppliers in the named region."""
    regions = region.filter(F.col("r_name") == name)
    nations = nation.join(regions, F.expr("n_regionkey = r_regionkey"), "left_semi")
    return supplier.join(nations, F.expr("s_nationkey = n_nationkey"), "left_semi")


def revenue_between_nations(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    supplier: DataFrame,
    nations: DataFrame,
    month: date,
) -> DataFrame:
    """Sum one month's revenue by customer nation and supplier nation, within `nations`."""
    month_orders = orders.filter(
        in_time_range("o_orderdate", month_start(month), month_start(month, 1))
    )
    customers = customer.join(nations, F.expr("c_nationkey = n_nationkey"), "left_semi")
    suppliers = supplier.join(nations, F.expr("s_nationkey = n_nationkey"), "left_semi")
    joined = join_chain(
        lineitem,
        build_lineitem_join(suppliers, "s_suppkey", "s_nationkey"),
        build_lineitem_join(
            month_orders,
            "o_orderkey",
            "o_custkey AS c_custkey",
            "year(o_orderdate) AS year",
        ),
        Link.to(customers, "c_custkey", "c_nationkey"),
    )
    totals = joined.groupBy("c_nationkey", "s_nationkey", "year").agg(
        F.sum(net_revenue()).alias("net")
    )
    for key, alias in (
        ("c_nationkey", "customer_nation"),
        ("s_nationkey", "supplier_nation"),
    ):
        totals = totals.join(
            nations.select("n_nationkey", "n_name").toDF(key, alias), key
        )
    return totals.groupBy("customer_nation", "supplier_nation", "year").agg(
        F.sum("net").alias("revenue")
    )


def daily_discounts(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Sum discount volume by order date as `revenue`, over line items with a matching part."""
    joined = join_chain(
        lineitem.select("l_orderkey", "l_partkey", discount_volume().alias("volume")),
        build_lineitem_join(part, "p_partkey"),
        build_lineitem_join(orders, "o_orderkey", "date(o_orderdate) AS day"),
    )
    daily_totals = joined.groupBy("day").agg(F.sum("volume").alias("revenue"))
    return daily_totals.select(date_key("day").alias("order_date"), "revenue")


def top_product_averages(
    lineitem: DataFrame, part: DataFrame, first_day: date, last_day: date, k: int
) -> DataFrame:
    """Return the top `k` product names by average quantity within an inclusive ship date range."""
    shipped = lineitem.filter(
        in_time_range("l_shipdate", first_day, last_day + timedelta(days=1))
    )
    per_part = (
        shipped.filter("l_quantity IS NOT NULL")
        .groupBy("l_partkey")
        .agg(F.sum("l_quantity").alias("quantity"), F.count("*").alias("lines"))
    )
    per_name = (
        per_part.join(part, F.expr("l_partkey = p_partkey"))
        .groupBy("p_name")
        .agg((F.sum("quantity") / F.sum("lines")).alias("average_quantity"))
    )
    return top_k(per_name, "average_quantity", k)
