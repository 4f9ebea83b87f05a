"""The order star schema, with the fact table and its largest dimension bucketed by join key."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.calendars import build_date_dimension
from starwright.operators.skew import Link, build_hot_key_condition, join_chain
from starwright.plans.orders.links import build_lineitem_join
from starwright.plans.orders.measures import discount_percent, net_revenue
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.session import get_shuffle_partitions
from starwright.sources.catalog import (
    create_database,
    qualified,
    register_folder,
    write_colocated,
)
from starwright.sources.datasets import read_tables
from starwright.sources.tables import Table, TableSpec

SORT_KEYS = {
    "lineorder": "lo_orderdate",
    "part": "p_partkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "dates": "date_key",
}


def with_nation_and_region(
    df: DataFrame, prefix: str, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Add nation and region names to customers (prefix `c`) or suppliers (prefix `s`)."""
    key = f"{prefix}_nationkey"
    geo_lookup = nation.join(
        region, F.expr("n_regionkey = r_regionkey"), "left"
    ).selectExpr(
        f"n_nationkey AS {key}",
        f"n_name AS {prefix}_nation",
        f"r_name AS {prefix}_region",
    )
    return join_chain(df, Link(geo_lookup, [key], "left")).drop(key)


def build_lineorder_fact(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the fact table by inner joining line items to orders for the customer and date."""
    return join_chain(
        lineitem, build_lineitem_join(orders, "o_orderkey", "o_custkey", "o_orderdate")
    ).select(
        F.col("l_orderkey").alias("lo_orderkey"),
        F.col("l_linenumber").alias("lo_linenumber"),
        F.col("o_custkey").alias("lo_custkey"),
        F.col("l_partkey").alias("lo_partkey"),
        F.col("l_suppkey").alias("lo_suppkey"),
        date_key("o_orderdate").alias("lo_orderdate"),
        F.col("l_quantity").alias("lo_quantity"),
        F.col("l_extendedprice").alias("lo_extendedprice"),
        discount_percent().alias("lo_discount"),
        net_revenue().alias("lo_revenue"),
    )


def load_order_star(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    database: str = "order_star",
    buckets: int | None = None,
    sort_keys: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the five star schema tables and register them in a database.

    `lineorder` and `part` are bucketed on the part key, so their join needs no shuffle. `buckets`
    defaults to the number of shuffle partitions. `sort_keys` overrides the sort column per table.
    """
    lineitem, orders, part, customer, supplier, *geo_tables = read_tables(
        spark,
        data_dir,
        "lineitem",
        "orders",
        "part",
        "customer",
        "supplier",
        "nation",
        "region",
    )
    tables = {
        "lineorder": build_lineorder_fact(lineitem, orders),
        "part": part,
        "customer": with_nation_and_region(customer, "c", *geo_tables),
        "supplier": with_nation_and_region(supplier, "s", *geo_tables),
        "dates": build_date_dimension(orders, "o_orderdate"),
    }
    sort_by = {**SORT_KEYS, **(sort_keys or {})}
    bucket_count = buckets or get_shuffle_partitions(spark)

    def write(name: str) -> DataFrame:
        df = tables[name]
        table = qualified(database, name)
        path = f"{warehouse}/{name}"
        write_bucketed = partial(write_colocated, df, table, path)
        if name == "lineorder":
            part_keys = lineitem.selectExpr("l_partkey AS lo_partkey")
            is_hot_key = build_hot_key_condition(part_keys, ["lo_partkey"])
            write_bucketed("lo_partkey", [sort_by[name]], bucket_count, is_hot_key)
        elif name == "part":
            write_bucketed("p_partkey", [sort_by[name]], bucket_count)
        else:
            Table(
                spark, warehouse, TableSpec.of(name, df, sort_by=(sort_by[name],))
            ).replace(df)
            register_folder(spark, path, table)
        return spark.table(table)

    create_database(spark, database, warehouse)
    return dict(
        zip(tables, run_concurrently(spark, *(partial(write, name) for name in tables)))
    )


def brand_discounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum discount volume by order year and brand from the stored star schema.

    Line items are pre-aggregated by part and year before the join, reducing a hot key to a few
    rows. Grouping by a struct keeps Spark from reading each bucket, even a skewed one, in one task.
    """
    key = F.struct("lo_partkey", F.expr("int(lo_orderdate DIV 10000) AS year")).alias(
        "key"
    )
    volume = F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("volume")
    return (
        tables["lineorder"]
        .groupBy(key)
        .agg(volume)
        .join(tables["part"], F.expr("key.lo_partkey = p_partkey"))
        .groupBy("key.year", F.col("p_brand").alias("brand"))
        .agg(F.sum("volume").alias("discount_volume"))
    )
