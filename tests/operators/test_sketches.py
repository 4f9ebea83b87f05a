import pytest

from starwright.operators.sketches import approximate_quantiles, find_heavy_hitters

ROWS = 400_000


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    df = spark.range(ROWS, numPartitions=70).selectExpr("""
        CASE WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 335 THEN 'just heavy'
             WHEN id % 1000 < 338 THEN 'light' ELSE string(id) END AS path
        """)
    heavy_hitters = dict(
        find_heavy_hitters(df, "path", min_share=0.005, tolerance=0.001).collect()
    )
    assert heavy_hitters == pytest.approx(
        {"hot": ROWS * 0.33, "just heavy": ROWS * 0.005}, abs=ROWS * 0.001
    )
    assert find_heavy_hitters(df.limit(0), "path", 0.005, 0.001).isEmpty()
    with pytest.raises(ValueError, match="tolerance"):
        find_heavy_hitters(df, "path", 0.001, 0.005)


def test_approximate_quantiles_are_within_rank_error(spark):
    df = spark.range(ROWS, numPartitions=9).selectExpr(
        "1 AS group", f"id * 7919 % {ROWS} AS x"
    )
    (estimates,) = approximate_quantiles(
        df, ["group"], "x", {"p50": 0.5, "p99": 0.99}
    ).collect()
    assert estimates.row_count == ROWS
    assert (estimates.p50, estimates.p99) == pytest.approx(
        (ROWS * 0.5, ROWS * 0.99), abs=ROWS * 0.002 + 1
    )
