"""Traffic reports over raw log lines; each extracts only the fields it needs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.ranking import top_k
from starwright.operators.sketches import find_heavy_hitters
from starwright.plans.weblogs.parsing import (
    content_size,
    parse_custom_requests,
    parse_valid_requests,
)


def top_values_by_field(
    lines: DataFrame,
    fields: Sequence[str],
    k: int,
    parser: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each field's `k` most frequent values as (`field`, `value`, `requests`) in one scan.

    Pass a `parser` to handle another log format; see `parse_custom_requests`.
    """
    requests = (
        parse_custom_requests(lines, parser, *fields)
        if parser
        else parse_valid_requests(lines, *fields)
    )
    values = requests.unpivot([], list(fields), "field", "value")
    counts = values.groupBy("field", "value").agg(F.count("*").alias("requests"))
    # Spark keeps only each task's top k rows per field before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("requests"), "value")
    )
    return counts.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def largest_responses(lines: DataFrame, k: int) -> DataFrame:
    """Return the endpoint and size of the `k` largest responses, including duplicates."""
    requests = parse_valid_requests(lines, "endpoint", "content_size")
    response_sizes = requests.withColumn(
        "content_size", content_size("content_size")
    ).dropna()
    return top_k(response_sizes, "content_size", k)


def heavy_endpoints(lines: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Find endpoints with at least `min_share` of all requests, without counting the long tail."""
    heavy_hitters = find_heavy_hitters(
        parse_valid_requests(lines, "endpoint"), "endpoint", min_share, tolerance
    )
    return heavy_hitters.withColumnRenamed("estimate", "requests")


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate lines and bytes by UTC day and response code (both null for rejected lines)."""
    day = F.col("request_time").cast("date").alias("day")
    total_bytes = F.sum(F.col("content_size").cast("decimal(28,0)")).alias("bytes")
    return requests.groupBy(day, "response_code").agg(
        F.count("*").alias("lines"), total_bytes
    )
