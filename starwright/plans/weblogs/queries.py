"""Traffic reports over the `access_log` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.extension import make_python_udf
from starwright.plans.weblogs import parsing, reports
from starwright.sources.datasets import read_table


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def access_log_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` hosts and endpoints by request count."""
    return reports.top_values_by_field(
        _read_access_log(spark, data_dir), ["host", "endpoint"], k
    )


def access_log_largest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` largest responses."""
    return reports.largest_responses(_read_access_log(spark, data_dir), k)


def access_log_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and bytes served per UTC day and response code."""
    return reports.daily_traffic(parsing.parse_lines(_read_access_log(spark, data_dir)))


def access_log_custom_parse(
    spark: SparkSession,
    data_dir: str,
    fields: tuple[str, ...] = parsing.COMBINED_FIELDS,
) -> DataFrame:
    """Parse every line with a Python UDF, including malformed and extended lines."""
    parser = make_python_udf(parsing.split_combined_line, "map<string, string>")
    return parsing.parse_with(_read_access_log(spark, data_dir), parser, *fields)


def approx_heavy_endpoints(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the heavy-hitter endpoints with approximate request counts."""
    return reports.heavy_endpoints(
        _read_access_log(spark, data_dir), min_share, tolerance
    )
