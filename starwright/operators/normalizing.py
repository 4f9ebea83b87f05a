"""Normalize wide tables by extracting repeated values into dimension tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.keys import digest_key


def extract_dimension(
    df: DataFrame,
    key_col: str,
    columns: Sequence[str],
    roles: (
        Mapping[
            str,
            Sequence[str],
        ]
        | None
    ) = None,
) -> tuple[DataFrame, DataFrame]:
    """Replace `columns` with a surrogate key and return the fact and dimension DataFrames.

    The dimension has one row per distinct combination; an all-null combination gets a null key and
    no row. Keys are hashes of the values, so the facts need no join to look them up. `roles` maps
    additional foreign keys to column groups that share the dimension, such as a second address.
    """

    def build_surrogate_key(names: Sequence[str]) -> Column:
        return F.when(reduce(or_, map(F.isnotnull, names)), digest_key(*names))

    def to_dimension_struct(names: Sequence[str]) -> Column:
        return F.struct(
            *(F.col(name).alias(column) for name, column in zip(names, columns))
        )

    column_groups = {key_col: columns, **(roles or {})}
    keyed_df = df.withColumns(
        {name: build_surrogate_key(group) for name, group in column_groups.items()}
    )
    fact_df = keyed_df.drop(
        *(name for group in column_groups.values() for name in group)
    )
    values_df = df.select(
        F.inline(F.array(*map(to_dimension_struct, column_groups.values())))
    ).dropna(how="all")
    return fact_df, values_df.distinct().select(
        build_surrogate_key(columns).alias(key_col), *columns
    )
