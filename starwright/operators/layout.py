"""Partitioning and sorting helpers that distribute rows evenly across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.runtime.session import estimate_size_in_bytes, split_bytes


def repartition_by_range_balanced(
    df: DataFrame, *order: ColumnOrName, parts: int | None = None
) -> DataFrame:
    """Range-partition by `order` into partitions of roughly equal size.

    Plain range partitioning sends all tied rows to one task. Using the input partition ID as a
    tiebreaker also splits heavily duplicated values, and stays deterministic across task retries.
    """
    partition_args = [] if parts is None else [parts]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )


def sort_balanced(
    df: DataFrame, *order: ColumnOrName, parts: int | None = None
) -> DataFrame:
    """Sort globally, keeping partitions balanced even when the sort key is skewed."""
    return repartition_by_range_balanced(df, *order, parts=parts).sortWithinPartitions(
        *order
    )


def ensure_parallelism(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    """Repartition a file scan that would leave more than half of the cluster idle.

    A gzip file or Parquet row group is read by a single task, which would then also do all the
    downstream parsing. A scan with enough partitions, as any large one has, is returned unchanged.
    When repartitioning, rows with the same `partition_cols` values go to the same partition.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions <= cores and (files := df.inputFiles()):
        # Spark creates one split per core even for a small file, but only one reads each row group.
        num_partitions = min(
            num_partitions,
            len(files) + estimate_size_in_bytes(df) // split_bytes(spark),
        )
    return df if cores <= 2 * num_partitions else df.repartition(cores, *partition_cols)
