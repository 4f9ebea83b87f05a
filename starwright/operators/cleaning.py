"""Cleaning rules that apply to many columns of a table at once."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_number, truncate_to_integer
from starwright.functions.text import has_text

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def map_text_columns(df: DataFrame, rule: Callable[[str], Column]) -> DataFrame:
    """Replace every string column with `rule(column_name)`."""
    return df.withColumns(
        {name: rule(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def drop_missing_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any key column is null or an empty string."""
    dtypes = dict(df.dtypes)
    for key in keys:
        df = df.filter(
            has_text(key) if dtypes[key] == "string" else F.col(key).isNotNull()
        )
    return df


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the target types. Invalid values become null and their rows are kept.

    Integer casts truncate the fractional part, so the string `12.0` becomes 12.
    """
    dtypes = dict(df.dtypes)

    def cast_column(name: str, target: str) -> Column:
        number = parse_number(name) if dtypes[name] == "string" else F.col(name)
        if target == "double":
            return number.try_cast(target)
        if target in _INTEGER_TYPES and dtypes[name] == "string":
            # Try a direct cast first, since large integers lose precision as doubles.
            return F.coalesce(
                F.col(name).try_cast(target), truncate_to_integer(number, target)
            )
        if target in _INTEGER_TYPES and dtypes[name] == "double":
            return truncate_to_integer(number, target)
        return F.col(name).try_cast(target)

    casts = {
        name: target for name, target in target_types.items() if dtypes[name] != target
    }
    return df.withColumns(
        {name: cast_column(name, target) for name, target in casts.items()}
    )
