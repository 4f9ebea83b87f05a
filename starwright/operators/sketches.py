"""Approximate aggregations that use small, mergeable sketches to avoid shuffling all values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_FAN_IN = 64
# A frequent-items sketch that tracks n items has a maximum error of this factor * total rows / n.
_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column, with a count `estimate`.

    Nulls are ignored, and both limits are fractions of the non-null count. There are no false
    negatives, no value below `min_share - tolerance` is reported, and every estimate is within
    `tolerance`.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("Shares must satisfy 0 < tolerance < min_share <= 1")
    sketch_size = math.ceil(2 * _ERROR_FACTOR / tolerance)
    max_candidates = math.ceil(1 / (min_share - tolerance))
    values_df = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    bucketed_df = values_df.withColumn("share", F.spark_partition_id() % _MERGE_FAN_IN)
    sketches_df = bucketed_df.groupBy("share").agg(
        F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("summary"),
        F.count("*").alias("total"),
    )
    # Group by a constant, because combining fails in a task that has no sketches.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {sketch_size})").alias("summary"),
        F.sum("total").alias("total"),
    )
    top_items = F.expr(
        f"approx_top_k_estimate(summary, {min(max_candidates, sketch_size)})"
    )
    candidates_df = merged_df.select(
        "total", F.inline(top_items).alias("value", "estimate")
    )
    is_heavy_hitter = F.col("estimate") >= F.col("total") * (min_share - tolerance / 2)
    return candidates_df.filter(is_heavy_hitter).select(
        F.col("value").alias(column), "estimate"
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    relative_error: float = 0.002,
) -> DataFrame:
    """Return each group's `row_count` and one column per named quantile.

    Each estimate is a value from the group, with a rank error of at most `relative_error` times
    the group size.
    """
    accuracy = math.ceil(1 / relative_error)
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy).alias(
        "_estimates"
    )
    aggregated_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), estimates
    )
    quantile_cols = (
        F.col("_estimates")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return aggregated_df.select(*group_cols, "row_count", *quantile_cols)
