import pytest
from pyspark.sql import functions as F

from starwright.operators.skew import Link, join_chain
from tests.support.frames import get_final_plan

FACT_ROW_COUNT = 120_000


@pytest.fixture
def facts(spark):
    """Return skewed sales: a third of the rows are identical and a quarter have a null item."""
    return spark.range(FACT_ROW_COUNT, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 8 > 2 THEN int(id % 1100) END AS item",
        "if(id % 3 = 0, 0, id) AS amount",
    )


@pytest.fixture
def items(spark):
    """Return items with a wider join key type than the fact table and a duplicated hot key."""
    return spark.range(1001).selectExpr(
        "if(id = 1000, 5, id) AS item", "id % 500 AS brand"
    )


@pytest.fixture
def brands(spark):
    return spark.range(450).selectExpr("id AS brand", "string(id) AS name")


@pytest.fixture
def no_help_from_spark(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )


@pytest.mark.usefixtures("no_help_from_spark")
@pytest.mark.parametrize(
    ("first", "second"), [("inner", "inner"), ("left", "left"), ("inner", "left_semi")]
)
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    facts, items, brands, first, second
):
    joined_df = join_chain(
        facts, Link(items, ["item"], first), Link(brands, ["brand"], second)
    )
    expected_df = facts.join(items, "item", first).join(brands, "brand", second)
    assert joined_df.columns == expected_df.columns
    assert (
        joined_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(joined_df))
        .isEmpty()
    )

    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_small_dimensions_are_broadcast_without_salting(facts, items, brands):
    plan = get_final_plan(
        join_chain(facts, Link.to(items, "item", "brand"), Link(brands, ["brand"]))
    )
    assert plan.count("BroadcastHashJoin") == 2 and "_salt" not in plan
