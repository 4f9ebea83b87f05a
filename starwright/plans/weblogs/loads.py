"""Load raw access log files into a table."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.layout import ensure_parallelism
from starwright.plans.weblogs.parsing import parse_lines
from starwright.sources.files import read_lines
from starwright.sources.warehouse import create_tables_as


def load_access_log(
    spark: SparkSession, log_files: str, warehouse: str, table: str = "requests"
) -> DataFrame:
    """Parse plain and gzip log files, overwrite `table` and register it as a temp view.

    Malformed lines are stored in `rejected_line` so that no data is lost.
    """
    requests = parse_lines(ensure_parallelism(read_lines(spark, log_files)))
    table_df = create_tables_as(spark, warehouse, **{table: requests})[table]
    table_df.createOrReplaceTempView(table)
    return table_df
