"""Data quality checks for the constraints that Parquet files do not enforce.

Each check returns a small report with a `passed` column and never raises on bad data. Use
`enforce_checks` to turn a failed report into an error.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.operators.profiling import count_table_rows


class QualityError(Exception):
    """Raised by `enforce_checks`; `failures` holds the report rows that did not pass."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        details = "; ".join(str(failure.asDict()) for failure in self.failures)
        super().__init__(f"{len(self.failures)} check(s) failed: {details}")


def enforce_checks(report: DataFrame) -> None:
    """Stop a load by raising `QualityError` unless every row of the report passed."""
    failures = report.filter("passed IS NOT TRUE").collect()
    if failures:
        raise QualityError(failures)


@dataclass(frozen=True)
class SqlCheck:
    """A query whose first row must equal `expected` or, with `at_least`, meet or exceed it."""

    name: str
    sql: str
    expected: Sequence
    at_least: bool = False


def check_queries(spark: SparkSession, checks: Sequence[SqlCheck]) -> DataFrame:
    """Run each check and report its observed and expected rows as string arrays.

    A check fails if its query returns no rows or an unexpected number of columns.
    """
    if not checks:
        raise ValueError(
            "At least one check is needed; an empty list would pass any load."
        )
    return union_all(_check_query(spark, check) for check in checks)


def _check_query(spark: SparkSession, check: SqlCheck) -> DataFrame:
    def to_string_array(values: list[Column]) -> Column:
        return F.array(*(value.cast("string") for value in values))

    result = spark.sql(check.sql)
    first_row = result.toDF(
        *(f"c{position}" for position in range(len(result.columns)))
    ).limit(1)
    observed = [F.col(name) for name in first_row.columns]
    expected = [F.lit(value) for value in check.expected]
    comparisons = [
        actual >= target if check.at_least else actual.eqNullSafe(target)
        for actual, target in zip(observed, expected)
    ]
    all_match = reduce(and_, comparisons, F.lit(len(observed) == len(expected)))
    return first_row.agg(
        F.lit(check.name).alias("check_name"),
        F.first(to_string_array(observed)).alias("observed"),
        to_string_array(expected).alias("expected"),
        (F.count_if(all_match) > 0).alias("passed"),
    )


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each table is non-empty."""
    return count_table_rows(tables).withColumn("passed", F.col("row_count") > 0)


def check_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Check that each table named in `expected` has exactly the expected row count."""
    if not expected or not set(expected) <= set(tables):
        raise ValueError(
            f"Give expected counts for one or more of the tables {sorted(tables)}"
        )
    expected_counts = F.map_from_arrays(
        F.lit(list(expected)), F.lit(list(expected.values()))
    )
    counts = count_table_rows({name: tables[name] for name in expected})
    report = counts.withColumn("expected", expected_counts[F.col("table_name")])
    return report.withColumn("passed", F.col("row_count") == F.col("expected"))


def check_primary_key(
    table_name: str, df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate keys and rows with a null in a key or `required` column."""

    def any_null(*columns: str) -> Column:
        return reduce(or_, map(F.isnull, columns))

    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        F.count_if(any_null(*key, *required)).alias("_incomplete"),
    )
    report = key_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(F.sum("_incomplete")).alias("null_key_rows"),
        F.count_if((F.col("_rows") > 1) & ~any_null(*key)).alias("repeated_keys"),
    )
    return report.withColumn(
        "passed", F.expr("null_key_rows = 0 AND repeated_keys = 0")
    )


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that each non-null `child[column]` exists in `parent[parent_column]`."""

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str

    def orphans(self) -> DataFrame:
        """Return the child values missing from the parent, as (`value`, `row_count`).

        The child is aggregated by value first, so a hot key is joined only once.
        """
        child_keys = self.child.select(F.col(self.column).alias("value")).filter(
            "value IS NOT NULL"
        )
        parent_keys = self.parent.select(F.col(self.parent_column).alias("value"))
        key_counts = child_keys.groupBy("value").agg(F.count("*").alias("row_count"))
        return key_counts.join(parent_keys, "value", "left_anti")


def check_foreign_keys(keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the orphan rows and distinct orphan values for each foreign key."""
    report = union_all(
        key.orphans().agg(
            F.lit(key.name).alias("child"),
            F.expr("coalesce(sum(row_count), 0)").alias("orphan_rows"),
            F.count("*").alias("orphan_keys"),
        )
        for key in keys
    )
    return report.withColumn("passed", F.col("orphan_keys") == 0)


def count_key_usage(
    tables: Mapping[str, DataFrame],
    dimension_keys: Mapping[str, str],
    foreign_keys: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Count the `definitions` and `uses` of each integer key `value` per star schema `dimension`.

    `dimension_keys` maps each dimension to its key column; `foreign_keys` maps each referencing
    table's columns to their dimensions. A fact table is scanned once regardless of how many foreign
    keys it has, and a single pre-aggregated shuffle replaces a join per key.
    """

    def unpivot_keys(
        table: str, columns: Mapping[str, str], is_definition: bool
    ) -> DataFrame:
        pairs = ", ".join(
            f"'{dim}', CAST(`{column}` AS bigint)" for column, dim in columns.items()
        )
        stack_expr = f"stack({len(columns)}, {pairs}) AS (dimension, value)"
        return tables[table].selectExpr(stack_expr, f"{is_definition} AS defining")

    definitions = [
        unpivot_keys(name, {key: name}, True) for name, key in dimension_keys.items()
    ]
    references = [
        unpivot_keys(name, columns, False) for name, columns in foreign_keys.items()
    ]
    return (
        union_all(definitions + references)
        .filter("defining OR value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(
            F.expr("count_if(defining) AS definitions"),
            F.expr("count_if(NOT defining) AS uses"),
        )
    )


def check_star_keys(
    tables: Mapping[str, DataFrame],
    dimension_keys: Mapping[str, str],
    foreign_keys: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Count each dimension's null or duplicate keys and the dangling foreign keys to it."""
    report = (
        count_key_usage(tables, dimension_keys, foreign_keys)
        .groupBy("dimension")
        .agg(
            F.expr("count_if(definitions > 1 OR value IS NULL)").alias(
                "ambiguous_keys"
            ),
            F.expr("count_if(definitions = 0)").alias("dangling_keys"),
        )
    )
    return report.withColumn(
        "passed", F.expr("ambiguous_keys = 0 AND dangling_keys = 0")
    )


def check_domains(
    table_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Count the non-null values that violate each column's rule, in a single scan."""
    outcomes = [
        F.struct(
            F.lit(f"{table_name}.{column}").alias("rule_name"),
            F.count(column).alias("checked"),
            F.count_if(F.col(column).isNotNull() & ~is_valid.eqNullSafe(True)).alias(
                "violations"
            ),
        )
        for column, is_valid in rules.items()
    ]
    report = df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
    return report.withColumn("passed", F.col("violations") == 0)
