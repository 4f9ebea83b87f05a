from collections import Counter
from operator import add

from pyspark.sql import functions as F

from starwright.operators import extension
from tests.support.frames import make_dataframe, collect_sorted_tuples

LINES = [("a b a",), ("",), ("b c",), ("a",)] * 25
WORD_COUNTS = sorted(
    Counter(word for (line,) in LINES for word in line.split(" ")).items()
)


def test_run_sql_supports_sql_and_python_udfs_over_chained_views(spark):
    extension.register_sql_function(spark, "doubled(n BIGINT)", "BIGINT", "n * 2")
    extension.register_python_function(
        spark, "spelled", lambda n: {"bits": bin(n)}, "map<string,string>"
    )
    evens_df = extension.run_sql(
        spark, "SELECT doubled(id) AS n FROM numbers", numbers=spark.range(3)
    )
    result_df = extension.run_sql(
        spark, "SELECT spelled(n)['bits'] FROM evens", evens=evens_df
    )
    assert collect_sorted_tuples(result_df) == [("0b0",), ("0b10",), ("0b100",)]


def test_map_reduce_with_column_expressions(spark):
    def mapper(df):
        return F.transform(F.split(df.line, " "), lambda word: F.struct(word, F.lit(1)))

    lines_df = make_dataframe(spark, "line string", LINES)
    assert (
        collect_sorted_tuples(extension.map_reduce(lines_df, mapper, F.sum))
        == WORD_COUNTS
    )


def test_map_reduce_python_is_independent_of_partitioning(spark):
    def mapper(row):
        return ((word, 1) for word in row["line"].split(" "))

    for num_partitions in (1, 5):
        lines_df = make_dataframe(spark, "line string", LINES).repartition(
            num_partitions
        )
        counts_df = extension.map_reduce_python(
            lines_df, mapper, add, "string", "bigint"
        )
        assert collect_sorted_tuples(counts_df) == WORD_COUNTS


def test_map_reduce_python_allows_null_keys_and_values(spark):
    def mapper(row):
        return [(None, row["id"]), ("void", None)]

    def max_reducer(left, right):
        return None if left is None else max(left, right)

    result_df = extension.map_reduce_python(
        spark.range(9), mapper, max_reducer, "string", "bigint"
    )
    assert collect_sorted_tuples(result_df) == [(None, 8), ("void", None)]
