"""Tables in Spark's catalog: lake folders exposed to SQL, and tables bucketed for joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.operators.skew import compute_salt
from starwright.runtime import filesystem
from starwright.sources.tables import (
    TABLE_METADATA_FILE,
    claim_for_overwrite,
    read_table_spec,
)
from starwright.sources.versioned import get_current_files_glob, get_current_folder


def qualified(*parts: str) -> str:
    """Build a qualified SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    # The catalog would resolve a relative path against its warehouse directory.
    escaped = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create a database located at `root` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} {_location_clause(spark, root)}"
    )


def register_lake(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register each Parquet folder under `root` as a table in `database`, and return the names.

    No data is copied. Calling it again picks up new tables, partitions, columns and versions.
    """
    folders = filesystem.list_subfolders(spark, root)
    table_names = [
        name
        for name in folders
        if _is_table(spark, get_current_folder(spark, f"{root}/{name}"))
    ]
    if not table_names:
        raise FileNotFoundError(f"There are no table folders under {root}")
    create_database(spark, database, root)
    for name in table_names:
        register_folder(spark, f"{root}/{name}", qualified(database, name))
    return table_names


def _is_table(spark: SparkSession, path: str) -> bool:
    if filesystem.has_glob_match(spark, f"{path}/{{{TABLE_METADATA_FILE},*.parquet}}"):
        return True
    partitions = (
        name for name in filesystem.list_subfolders(spark, path) if "=" in name
    )
    return any(_is_table(spark, f"{path}/{name}") for name in partitions)


def register_folder(spark: SparkSession, folder: str, table: str) -> None:
    """Register a plain or versioned Parquet folder as an external table."""
    path = get_current_folder(spark, folder)
    # Without a metadata file, Spark infers the schema from the files and partition folder names.
    definition = "USING parquet"
    if spec := read_table_spec(spark, path):
        definition = f"({spec.columns}) {definition}"
        if spec.partition_by:
            definition += (
                f" PARTITIONED BY ({', '.join(map(qualified, spec.partition_by))})"
            )
    _forget(spark, table)
    location = _location_clause(spark, get_current_files_glob(spark, folder))
    spark.sql(f"CREATE TABLE {table} {definition} {location}")
    if filesystem.has_glob_match(spark, f"{path}/*=*"):
        spark.catalog.recoverPartitions(table)


def _forget(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog, leaving its data files in place."""
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} exists and is not external; dropping it could destroy data"
        )
    spark.sql(f"DROP TABLE {table}")


def list_columns(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per table and column, with the column's type and the table's row count."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(qualified(database, name))
        column_names, data_types = zip(*df.dtypes)
        types = F.map_from_arrays(F.lit(list(column_names)), F.lit(list(data_types)))
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.explode(types).alias("column_name", "data_type"),
            "row_count",
        )

    return union_all(describe_table(name) for name in table_names)


def write_colocated(
    rows: DataFrame,
    table: str,
    path: str,
    key: str,
    sort_by: Sequence[str],
    buckets: int,
    is_hot: Column | None = None,
) -> None:
    """Overwrite a table, bucketing it by `key` and sorting within each file.

    Two tables with the same number of buckets join on their keys without a shuffle. Each bucket is
    written by one task, except that rows matching `is_hot` are salted across all tasks.
    """
    spark = rows.sparkSession
    claim_for_overwrite(spark, path)
    _forget(spark, table)
    if is_hot is None:
        repartitioned_df = rows.hint("rebalance", buckets, key)
    else:
        bucket = F.pmod(F.hash(key), F.lit(buckets))
        salted_df = rows.withColumn("_task", bucket + compute_salt(is_hot, buckets))
        repartitioned_df = salted_df.repartitionById(buckets, "_task").drop("_task")
    writer = repartitioned_df.write.bucketBy(buckets, key).sortBy(*sort_by)
    writer.saveAsTable(
        table, "parquet", "overwrite", path=filesystem.qualify_path(spark, path)
    )
