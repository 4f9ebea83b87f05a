"""Join definitions from line items to orders, parts and suppliers."""

from pyspark.sql import DataFrame

from starwright.operators.skew import Link


def build_lineitem_join(table: DataFrame, key: str, *columns: str) -> Link:
    """Build an inner join on a key such as `o_orderkey`, or a semi join if `columns` is empty."""
    lineitem_key = f"l_{key[2:]}"
    renamed = table.selectExpr(f"{key} AS {lineitem_key}", *columns)
    return Link(renamed, [lineitem_key], "inner" if columns else "left_semi")
