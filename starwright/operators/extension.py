"""Extension points for custom SQL and Python logic."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task flushes its partial aggregates once it holds this many keys.
_KEYS_PER_FLUSH = 200_000
# A key's partial aggregates are merged by this many tasks before the final merge.
_MERGE_FAN_IN = 64


def run_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views under their keyword names and run the query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def register_sql_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    """Register a SQL UDF such as `utc_hour(ts BIGINT)`. Spark inlines it, so it has no overhead."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )


def make_python_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow-optimized UDF."""
    return F.udf(function, return_type, useArrow=True)


def register_python_function(
    spark: SparkSession, name: str, function: Callable, return_type: str
) -> None:
    """Register a scalar Python function as a UDF callable from SQL."""
    spark.udf.register(name, make_python_udf(function, return_type))


def map_reduce(
    df: DataFrame,
    mapper: Callable[[DataFrame], Column],
    reducer: Callable[[Column], Column],
) -> DataFrame:
    """Run map-reduce with column expressions and return (`key`, `value`).

    `mapper` returns each row's pairs as an array of two-field structs; `reducer` is an aggregate,
    such as `F.sum`, over a key's values. Both run in the JVM.
    """
    pairs = df.select(F.inline(mapper(df)).alias("key", "value"))
    return pairs.groupBy("key").agg(reducer(F.col("value")).alias("value"))


def map_reduce_python(
    df: DataFrame,
    mapper: Callable[[dict], Iterable[tuple[Hashable, Any]]],
    reducer: Callable[[Any, Any], Any],
    key_type: str,
    value_type: str,
) -> DataFrame:
    """Run map-reduce with Python functions and return (`key`, `value`).

    `mapper` receives a row as a dict and yields (key, value) pairs. `reducer` merges two values and
    must be associative and commutative: values are combined map-side, then merged in two stages
    using a salt, so no single task processes all values of a hot key.
    """
    schema = StructType.fromDDL(f"key {key_type}, value {value_type}")
    arrow_schema = to_arrow_schema(schema)

    def map_and_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for batch in batches:
            for row in batch.to_pylist():
                for key, value in mapper(row):
                    merged[key] = (
                        reducer(merged[key], value) if key in merged else value
                    )
            if len(merged) >= _KEYS_PER_FLUSH:
                yield pa.record_batch(
                    [list(merged), list(merged.values())], schema=arrow_schema
                )
                merged = {}
        yield pa.record_batch(
            [list(merged), list(merged.values())], schema=arrow_schema
        )

    reduce_udf = make_python_udf(lambda values: reduce(reducer, values), value_type)
    # Wrap values in a struct because collect_list drops nulls.
    merged_value = reduce_udf(F.collect_list(F.struct("value"))["value"]).alias("value")
    partial_aggregates = df.mapInArrow(map_and_combine, schema)
    salted = partial_aggregates.withColumn(
        "_share", F.spark_partition_id() % _MERGE_FAN_IN
    )
    return (
        salted.groupBy("key", "_share")
        .agg(merged_value)
        .groupBy("key")
        .agg(merged_value)
    )
