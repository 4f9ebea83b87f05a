"""Column expressions for line item measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.numbers import round_half_up


def discount_percent() -> Column:
    """Return the discount as an integer percentage."""
    return round_half_up(F.col("l_discount") * 100).try_cast("int")


def net_revenue() -> Column:
    """Return the extended price after discount."""
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


def discount_volume() -> Column:
    """Return the extended price multiplied by the integer discount percentage."""
    return F.col("l_extendedprice") * discount_percent()
