"""Parquet tables with a declared schema and layout, stored under a warehouse root."""

import json
import logging
import re
import secrets
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.layout import sort_balanced
from starwright.operators.merging import get_latest_per_key, filter_new_rows
from starwright.runtime import filesystem
from starwright.runtime.scratch import Scratch
from starwright.runtime.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Preserves the exact types of partition columns and the schema of an empty table.
TABLE_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class TableSpec:
    """The schema and file layout of a table.

    Attributes:
        name: The table's folder name under the warehouse root.
        columns: The schema as a DDL string.
        key: The columns that uniquely identify a row, used as the merge key for upserts.
        newest_by: The ordering columns that determine the latest row for a key.
        partition_by: The partition columns.
        sort_by: The sort order within and across files, which enables data skipping.
        regroup: Whether to rebalance by the partition columns before writing, to avoid small files.
            The shuffle is unnecessary if rows are already clustered or span only a few partitions.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    regroup: bool = True

    @cached_property
    def schema(self) -> StructType:
        """The schema as a `StructType`."""
        return StructType.fromDDL(self.columns)

    @classmethod
    def of(cls, name: str, df: DataFrame, **layout) -> "TableSpec":
        """Build a spec from the schema of `df`, with all columns nullable."""
        return cls(name, df.schema.toNullable().toDDL(), **layout)


class Table:
    """A plain Parquet table that any engine can read. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = table_path(root, spec.name)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return filesystem.exists(self.spark, self.path)

    def has_files(self) -> bool:
        """Return whether the table has data files; a newly created table has none."""
        return _has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with its columns in the declared order."""
        schema = self.spec.schema
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.to(schema) if self.spec.partition_by else df

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._leave_note()

    def reset(self) -> None:
        """Drop and recreate the table, leaving it empty."""
        if self.exists():
            self.replace(empty_dataframe(self.spark, self.spec.schema))
        else:
            self._leave_note()

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows without deduplicating them.

        Set `arranged` to skip the shuffle when `df` already matches the table's layout.
        """
        self._require_same_columns()
        self._write(df, "append", arranged)

    def append_delivery(self, df: DataFrame, batch_name: str) -> None:
        """Append `df` unless a batch with the same name has already been committed.

        Files are staged, committed under `batch_name`, and only then moved into the table. A retry
        either starts over or moves the remaining files, so no rows are lost or duplicated.
        """
        if self.spec.partition_by:
            raise ValueError(
                f"Table {self.spec.name} has subfolders; replace those instead"
            )
        self._require_same_columns()
        self._leave_note()
        commit_path = table_path(f"{self.path}/_deliveries", batch_name)
        if attempt_id := filesystem.read_metadata_file(self.spark, commit_path):
            self._take_files_from(f"{commit_path}.{attempt_id}")
            return
        attempt_id = secrets.token_hex(16)
        staging_folder = filesystem.ManagedFolder(
            self.spark, f"{commit_path}.{attempt_id}"
        )
        self._arranged(df.to(self.spec.schema)).write.parquet(staging_folder.path)
        filesystem.write_metadata_file(self.spark, commit_path, attempt_id)
        self._take_files_from(staging_folder.path)
        staging_folder.remove()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not read from this table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._require_same_columns()
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def insert_missing(self, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Append rows that are not in the table yet, matching on `key` or else on all columns.

        With a key, only the latest new row per key is inserted. Without one, duplicates in `df`
        are preserved. The operation is idempotent and safe to retry after a partial failure.
        """
        batch_df = df.to(self.spec.schema)
        if key:
            batch_df = get_latest_per_key(batch_df, key, self.spec.newest_by)
        with Scratch(self.spark, "batch") as scratch:
            if self.has_files():
                # Materialize the batch because it is read twice and may be expensive to decode.
                batch_df = scratch.materialize(batch_df)
                target_df = self.read_partitions_of(batch_df)
                batch_df = (
                    filter_new_rows(target_df, batch_df, key)
                    if key
                    else batch_df.exceptAll(target_df)
                )
            self.append(batch_df)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table, pruning partitions by the partition column values in `df`."""
        partition_columns = self.spec.partition_by
        if not partition_columns:
            return self.read()
        # Safe to collect: one row per partition is no larger than the file listing.
        partitions = df.select(*partition_columns).distinct().collect()
        conditions = []
        for name in partition_columns:
            values = {partition[name] for partition in partitions}
            in_values = F.col(name).isin(*(values - {None}))
            conditions.append(
                in_values | F.col(name).isNull() if None in values else in_values
            )
        return self.read().filter(reduce(and_, conditions))

    def _take_files_from(self, folder: str) -> None:
        for name in filesystem.list_data_files(self.spark, folder):
            filesystem.move(self.spark, f"{folder}/{name}", f"{self.path}/{name}")

    def _require_same_columns(self) -> None:
        stored_spec = read_table_spec(self.spark, self.path)
        if stored_spec and stored_spec.schema != self.spec.schema:
            raise ValueError(
                f"{self.path} was stored with other columns: {stored_spec.schema.toDDL()}"
            )

    def _write(
        self, df: DataFrame, mode: str, arranged: bool = False, **options: str
    ) -> None:
        if mode == "overwrite":
            claim_for_overwrite(self.spark, self.path)
        df = df.to(self.spec.schema)
        writer = (
            (df if arranged else self._arranged(df)).write.mode(mode).options(**options)
        )
        # Use a unique attempt ID. By default all writes share one staging folder, so this commit
        # would also publish task output left there by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        start_time = time.monotonic()
        writer.partitionBy(*self.spec.partition_by).parquet(self.path)
        self._leave_note()
        log.info(
            "Wrote %s (%s) in %.1f s", self.path, mode, time.monotonic() - start_time
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        if spec.sort_by:
            # Writing to many table partitions is slow even with few rows, so keep full parallelism.
            num_partitions = (
                get_shuffle_partitions(self.spark) if spec.partition_by else None
            )
            return sort_balanced(
                df, *spec.partition_by, *spec.sort_by, parts=num_partitions
            )
        if spec.partition_by and spec.regroup:
            # Unlike a repartition, a rebalance splits a skewed partition across tasks.
            return df.hint("rebalance", *spec.partition_by)
        return df

    def _leave_note(self) -> None:
        metadata_path = f"{self.path}/{TABLE_METADATA_FILE}"
        if not filesystem.exists(self.spark, metadata_path):
            filesystem.write_metadata_file(
                self.spark, metadata_path, json.dumps(asdict(self.spec), indent=2)
            )


def table_path(root: str, name: str) -> str:
    """Return the table's path, validating that it is a direct child of `root`."""
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ValueError(f"{name!r} cannot name a folder under the warehouse root")
    return f"{root}/{name}"


def claim_for_overwrite(spark: SparkSession, path: str) -> None:
    """Mark a table folder as owned by this library, or raise if it holds another tool's data.

    This prevents a mistyped root from destroying unrelated files. The ownership marker is stored
    outside the folder so that it survives an interrupted overwrite.
    """
    root, name = path.rsplit("/", 1)
    marker_path = f"{root}/_claims/{name}"
    if filesystem.exists(spark, marker_path):
        return
    if _has_data(spark, path) and not filesystem.exists(
        spark, f"{path}/{TABLE_METADATA_FILE}"
    ):
        raise FileExistsError(f"{path} holds files that this library did not write")
    filesystem.write_metadata_file(spark, marker_path, "")


def _has_data(spark: SparkSession, path: str) -> bool:
    return filesystem.has_glob_match(spark, f"{path}/[^_.]*")


def read_table_spec(spark: SparkSession, path: str) -> TableSpec | None:
    """Read the spec from a table's metadata file, or return None if there is no such file."""
    metadata = filesystem.read_metadata_file(spark, f"{path}/{TABLE_METADATA_FILE}")
    return TableSpec(**json.loads(metadata)) if metadata else None


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder using its stored spec, falling back to schema inference."""
    spec = read_table_spec(spark, path)
    if spec is None:
        return spark.read.parquet(path)
    return spark.read.schema(spec.schema).parquet(path).to(spec.schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
