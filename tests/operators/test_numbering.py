from pyspark.sql import functions as F

from starwright.operators.numbering import number_rows
from starwright.runtime.scratch import Scratch
from tests.support.frames import collect_sorted_tuples


def test_row_numbers_follow_sort_order_across_partitions_and_ties(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 5, hash(id) % 50) AS x"
    )
    with Scratch(spark, "test") as scratch:
        row_numbers, values = zip(
            *collect_sorted_tuples(number_rows(df, "n", scratch, [F.desc("x")]))
        )
    assert list(row_numbers) == list(range(1, 3001))
    assert list(values) == sorted((row.x for row in df.collect()), reverse=True)


def test_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id >= 250 AND id NOT BETWEEN 400 AND 699"
    )
    with Scratch(spark, "test") as scratch:
        numbered_df = number_rows(df, "n", scratch, start=0)
        assert collect_sorted_tuples(numbered_df, "n") == [
            (row_number,) for row_number in range(450)
        ]
        assert number_rows(df.limit(0), "n", scratch).isEmpty()


def test_reading_numbered_rows_does_not_recompute_counts(spark):
    with Scratch(spark, "test") as scratch:
        numbered_df = number_rows(
            spark.range(100, numPartitions=4), "n", scratch, ["id"]
        )
        plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
