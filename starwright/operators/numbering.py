"""Sequential row numbering without moving the data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType

from starwright.functions import ColumnOrName
from starwright.operators.constants import look_up
from starwright.operators.layout import sort_balanced
from starwright.runtime.scratch import Scratch


def number_rows(
    rows: DataFrame,
    name: str,
    scratch: Scratch,
    order: Sequence[ColumnOrName] = (),
    start: int = 1,
) -> DataFrame:
    """Prepend a column of consecutive row numbers from `start`, sorted by `order` if given.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    They are materialized in `scratch` in between, so a retry cannot move a row to another
    partition after the sizes are known. No shuffle of the rows is needed without `order`.
    """
    ordered_df = sort_balanced(rows, *order) if order else rows
    indexed_df = scratch.materialize(
        ordered_df.withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    # One row per partition. Collect now so that downstream actions do not recompute the counts.
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets, next_number = {}, start
    for partition_id, row_count, min_id in sorted(partition_stats):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offset = look_up(
        rows.sparkSession, F.col("_part"), offsets, MapType(IntegerType(), LongType())
    )
    return indexed_df.select((F.col("_place") + offset).alias(name), *rows.columns)
