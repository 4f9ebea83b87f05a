import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.operators.layout import repartition_by_range_balanced
from starwright.operators.running import forward_fill, running_total
from tests.support.frames import inject_failure, make_dataframe, collect_sorted_tuples

SCHEMA = "who string, at int, step int"


def make_skewed_rows():
    """Return rows with two hot keys: null, and a key with one heavily duplicated row."""
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, None, None, "a", "b", "c", ""]
    rows = [(rng.choice(keys), rng.randrange(60)) for _ in range(600)] + [
        ("hot", 30)
    ] * 300
    return [(key, ts, None if ts % 7 == 1 else ts % 4) for key, ts in rows]


def brute_force(rows, descending, include_ties):
    sign = -1 if descending else 1
    running_tie_sums = Counter()
    totals = []
    for key, ts, step in rows:
        key_rows = [
            (other_ts, amount or 0)
            for other_key, other_ts, amount in rows
            if other_key == key
        ]
        preceding_sum = sum(
            amount for other_ts, amount in key_rows if other_ts * sign < ts * sign
        )
        running_tie_sums[key, ts] += step or 0
        tie_sum = (
            sum(amount for other_ts, amount in key_rows if other_ts == ts)
            if include_ties
            else running_tie_sums[key, ts]
        )
        totals.append((key, ts, step, preceding_sum + tie_sum))
    return Counter(totals)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("ties_share", [False, True])
@pytest.mark.parametrize("chunk_width", [10, 10_000], ids=["split", "plain"])
def test_running_total_matches_brute_force(
    spark, settings, descending, ties_share, chunk_width
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = make_skewed_rows()
    options = {
        "descending": descending,
        "ties_share": ties_share,
        "chunk_width": chunk_width,
    }
    result_df = running_total(
        make_dataframe(spark, SCHEMA, rows), "who", ["at"], "step", "total", **options
    )
    assert result_df.columns == ["who", "at", "step", "total"]
    assert Counter(map(tuple, result_df.collect())) == brute_force(
        rows, descending, ties_share
    )


def test_running_total_is_lazy_and_splits_hot_key_ties_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    ids_df = spark.range(60_000)
    df = ids_df.selectExpr("'hot' AS who", "if(id % 3 = 0, 7, id) AS at", "1 AS step")
    running_total(
        inject_failure(df, "at", 7), "who", ["at"], "step", "total", chunk_width=100
    )
    totals_df = running_total(df, "who", ["at"], "step", "total", chunk_width=100)
    partition_sizes = [
        size for _, size in totals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 6


def test_balanced_repartition_splits_duplicates_across_partitions(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 15000) AS at"
    )
    partition_sizes = (
        repartition_by_range_balanced(df, "at", parts=8)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 30_000 / 4


def test_forward_fill_propagates_across_all_null_chunks(spark):
    headings = {3: "a", 4: "b", 23: "", 25: "c"}
    df = make_dataframe(
        spark,
        "at int, heading string",
        [(index, headings.get(index)) for index in range(30)],
    )
    filled = [
        heading
        for _, heading in collect_sorted_tuples(
            forward_fill(df, "at", "heading", chunk_size=5)
        )
    ]
    assert filled == [None] * 3 + ["a"] + ["b"] * 19 + [""] * 2 + ["c"] * 5
