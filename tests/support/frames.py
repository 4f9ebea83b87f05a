"""Helpers for building test inputs and inspecting results and query plans."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.sources.datasets import SCHEMAS


def make_dataframe(spark: SparkSession, schema_ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def source(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from `rows` using the named source table's schema."""
    return make_dataframe(spark, SCHEMAS[table_name], list(rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_expression_results(
    spark: SparkSession, expression: Column, data_type: str, cases: dict
) -> None:
    """Assert that an expression over column `x` maps each key in `cases` to its value."""
    input_df = make_dataframe(spark, f"x {data_type}", [(value,) for value in cases])
    assert (
        dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
        == cases
    )


def inject_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return a DataFrame that raises an error when evaluating a row where `column` is `value`."""
    error_expr = F.raise_error("stopped on purpose")
    return df.withColumn(
        column, F.when(F.col(column) == value, error_expr).otherwise(F.col(column))
    )


def write_json_lines(path: Path, *records: dict) -> None:
    """Write a JSON Lines file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


def read_rows_by_file(directory: str, *columns: str) -> list[list[tuple]]:
    """Read `columns` from each non-empty Parquet file under `directory`, preserving row order."""
    paths = sorted(Path(directory).rglob("*.parquet"))
    tables = (pq.read_table(path, columns=list(columns)) for path in paths)
    return [
        list(zip(*table.to_pydict().values())) for table in tables if table.num_rows
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
