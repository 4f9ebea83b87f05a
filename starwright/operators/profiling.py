"""Data profiling: row counts, summary statistics and null rates, scanning each column once."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from starwright.operators.joins import union_all

# (output column, aggregate function, applicable input type, result type)
_STATISTICS = (
    ("mean", "avg", NumericType, "double"),
    ("stddev", "stddev_samp", NumericType, "double"),
    ("min_value", "min", NumericType, "double"),
    ("max_value", "max", NumericType, "double"),
    ("min_text", "min", StringType, "string"),
    ("max_text", "max", StringType, "string"),
)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (`table_name`, `row_count`) row per table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and the statistics its type supports.

    Unlike `DataFrame.describe`, numeric results stay numeric and strings are never cast to numbers.
    """
    # Rename columns by position to keep special characters out of the SQL expressions.
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    # Strings need Spark's slower sort-based aggregation, so aggregate the other columns separately.
    summary_groups = defaultdict(list)
    for column, field in zip(renamed_df.columns, df.schema):
        summary_groups[isinstance(field.dataType, StringType)].append(
            _summarize_column(column, field)
        )
    summary_dfs = (
        renamed_df.agg(F.array(*summaries).alias("summaries"))
        for summaries in summary_groups.values()
    )
    return union_all(summary_dfs).select(F.inline("summaries"))


def _summarize_column(column: str, field: StructField) -> Column:
    def build_statistic(
        name: str, agg_func: str, input_type: type, result_type: str
    ) -> Column:
        value = (
            f"{agg_func}({column})"
            if isinstance(field.dataType, input_type)
            else "NULL"
        )
        return F.expr(f"CAST({value} AS {result_type}) AS {name}")

    base_cols = F.lit(field.name).alias("column_name"), F.count(column).alias(
        "value_count"
    )
    return F.struct(*base_cols, *starmap(build_statistic, _STATISTICS))


def profile_nulls(df: DataFrame, max_null_percent: int = 90) -> DataFrame:
    """Return null counts per column, highest first, flagging those above `max_null_percent` as sparse."""
    non_null_counts = F.array(*(F.count(f"`{name}`") for name in df.columns))
    totals_df = df.agg(
        F.count("*").alias("rows"),
        F.map_from_arrays(F.lit(df.columns), non_null_counts).alias("filled"),
    )
    counts_df = totals_df.select(
        "rows", F.explode("filled").alias("column_name", "values")
    )
    return counts_df.selectExpr(
        "column_name",
        "rows - values AS null_count",
        "CAST((rows - values) * 100 DIV nullif(rows, 0) AS int) AS null_percent",
        f"(rows - values) * 100 > rows * {max_null_percent} AS is_sparse",
    ).orderBy(F.desc("null_count"), "column_name")


def drop_sparse_columns(df: DataFrame, max_null_percent: int = 90) -> DataFrame:
    """Drop the columns that `profile_nulls` flags as sparse."""
    sparse_cols = profile_nulls(df, max_null_percent).filter("is_sparse").collect()
    return df.drop(*(row.column_name for row in sparse_cols))
