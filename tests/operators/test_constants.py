import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType

from starwright.operators.constants import look_up, look_up_hash
from tests.support.frames import assert_expression_results


@pytest.mark.parametrize(
    ("key_type", "keys", "unknown"),
    [
        (LongType(), [*range(-40, 40), -(2**63), 2**63 - 1], 40),
        (StringType(), [*map(str, range(80)), "", "Zürich", "𝒜"], "zürich"),
        (StringType(), [], ""),
    ],
)
def test_lookup_matches_only_known_keys(spark, key_type, keys, unknown):
    mapping = {key: index for index, key in enumerate(keys)}
    lookup_expr = look_up(spark, F.col("x"), mapping, MapType(key_type, IntegerType()))
    assert_expression_results(
        spark,
        lookup_expr,
        key_type.simpleString(),
        mapping | {unknown: None, None: None},
    )


@pytest.mark.parametrize("count", [0, 3])
def test_hash_lookup_handles_collisions_in_first_and_last_slots(spark, count):
    keys = [(high << 40) + low for high in range(count) for low in (0, 1, -1, -(2**63))]
    mapping = {key: index for index, key in enumerate(keys)}
    lookup_expr = look_up_hash(spark, F.col("x"), mapping, IntegerType())
    assert_expression_results(
        spark,
        lookup_expr,
        "long",
        mapping | dict.fromkeys([2, 1 << 50, 2**63 - 1, None]),
    )
