"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"


def widen_for_sum(amount: ColumnOrName) -> Column:
    """Widen an amount so that its sum is `MONEY_TYPE`, which Spark can still compute as a long."""
    return as_column(amount).cast("decimal(8,2)")


def total(amounts: ColumnOrName) -> Column:
    """Sum widened amounts or subtotals and cast the result to `MONEY_TYPE`."""
    return F.sum(amounts).cast(MONEY_TYPE)
