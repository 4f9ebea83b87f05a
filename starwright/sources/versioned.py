"""Versioned tables that support upserts and stay readable during writes.

Spark cannot overwrite a folder that it is reading. Each change is therefore written to a new
version folder, such as `<table>/v0000000007`, and committed by writing its metadata file. A failed
job leaves an uncommitted folder that readers ignore.

Files are range-partitioned by key. Merges are copy-on-write: only files with matching keys are
rewritten, and the new version references the unchanged files in a manifest.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import join_null_safe
from starwright.operators.merging import get_latest_per_key, upsert
from starwright.runtime import filesystem
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import (
    TABLE_METADATA_FILE,
    Table,
    TableSpec,
    empty_dataframe,
    read_table_spec,
    table_path,
)

# Retain the previous version for queries that started before the latest commit.
_VERSIONS_KEPT = 2

# Manifest of the files reused from earlier versions, mapping table-relative paths to sizes.
_SHARED_NOTE = "_shared.json"
# Once a table has more small files than this, the next merge also compacts them.
_MAX_SMALL_FILES = 64
_SMALL_FILE_BYTES = 4 * 1024**2

# Column holding a checksum of the row's file name. Files whose checksums collide are all rewritten.
FILE_MARK = "_file_mark"


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in filesystem.list_subfolders(spark, path)
        if re.fullmatch(r"v\d{10}", name)
    ]


def _get_current_version(spark: SparkSession, path: str) -> str | None:
    for name in reversed(_list_versions(spark, path)):
        if filesystem.exists(spark, f"{path}/{name}/{TABLE_METADATA_FILE}"):
            return name
    return None


def _read_shared_file_manifest(spark: SparkSession, folder: str) -> dict[str, int]:
    return json.loads(
        filesystem.read_metadata_file(spark, f"{folder}/{_SHARED_NOTE}") or "{}"
    )


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version, or `path` if there is none."""
    version = _get_current_version(spark, path)
    return f"{path}/{version}" if version else path


def get_current_files_glob(spark: SparkSession, path: str) -> str:
    """Return a path or glob pattern covering all current files of a plain or versioned table."""
    folder = get_current_folder(spark, path)
    shared_files = _read_shared_file_manifest(spark, folder)
    return (
        f"{path}/{{{','.join([folder.rpartition('/')[2], *shared_files])}}}"
        if shared_files
        else folder
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or versioned table using its stored spec, falling back to schema inference."""
    spec = read_table_spec(spark, get_current_folder(spark, path))
    files_glob = get_current_files_glob(spark, path)
    if spec is None:
        return spark.read.parquet(files_glob)
    return spark.read.schema(spec.schema).parquet(files_glob).to(spec.schema)


class VersionedTable:
    """A table that commits each change atomically. Assumes a single writer.

    An instance deletes the outdated versions that it wrote itself, so a long-running stream does
    not fill the disk. Versions from earlier runs are retained; `outdated_versions` lists them.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = table_path(root, spec.name)
        self._written: list[filesystem.ManagedFolder] = []

    def read(self) -> DataFrame:
        """Read the current version. The result is empty before the first write."""
        return self._read_files(self._files())

    def read_for_update(self) -> DataFrame:
        """Read the current version with a `FILE_MARK` column, for `upsert(..., located=True)`."""
        return self._read_marked(self._files())

    def reset(self) -> None:
        """Truncate the table by committing an empty version."""
        folder, version_table = self._next_version()
        version_table.create()
        self._retire_behind(folder)

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Commit `df`, which may be derived from this table, as the current version.

        Set `arranged` to skip sorting when `df` already consists of long runs of ascending keys.
        """
        self._add_version(df, {}, arranged)

    def upsert(
        self,
        df: DataFrame,
        on_update: Mapping[str, Column] | None = None,
        columns: Sequence[str] = (),
        located: bool = False,
    ) -> None:
        """Upsert `df` on the spec's key, resolving conflicts by its `newest_by` columns.

        For a partial update, pass `columns`, including the key and `newest_by`. The other columns
        keep their values in updated rows and are null in inserted rows.

        Set `located` to skip scanning the table for matching keys. The rows must then come from a
        `read_for_update` call made since the last change and retain their key and `FILE_MARK`.
        Keys must be unique in both `df` and the table.
        """
        spec = self.spec
        if not spec.key:
            raise ValueError(f"Table {spec.name} declares no key to merge by")
        column_names = columns or spec.schema.names
        if located:
            cast_columns = (
                F.col(name).cast(spec.schema[name].dataType) for name in column_names
            )
            batch_df = df.select(*cast_columns, FILE_MARK)
        else:
            batch_df = get_latest_per_key(
                df.to(spec.schema).select(*column_names), spec.key, spec.newest_by
            )
        if not (files := self._files()):
            self.replace(batch_df)
            return
        with Scratch(self.spark, "changes") as scratch:
            batch_df = scratch.materialize(batch_df)
            affected_files = self._files_to_rewrite(files, batch_df)
            target_df = self._read_files(affected_files)
            merged_df = upsert(
                target_df,
                batch_df,
                spec.key,
                spec.newest_by,
                on_update,
                columns=columns,
                unique=True,
            )
            shared_files = {name: files[name] for name in files.keys() - affected_files}
            self._add_version(merged_df, shared_files, arranged=not spec.sort_by)

    def outdated_versions(self) -> list[str]:
        """Return the paths of earlier versions that are no longer referenced, for cleanup."""
        current = _get_current_version(self.spark, self.path) or ""
        in_use = self._folders_behind([f"{self.path}/{current}"])
        older_versions = (
            name for name in _list_versions(self.spark, self.path) if name < current
        )
        return [
            path
            for name in older_versions
            if (path := f"{self.path}/{name}") not in in_use
        ]

    def _files(self) -> dict[str, int]:
        if not (version := _get_current_version(self.spark, self.path)):
            return {}
        version_files = filesystem.list_data_files(self.spark, f"{self.path}/{version}")
        shared_files = _read_shared_file_manifest(self.spark, f"{self.path}/{version}")
        return shared_files | {
            f"{version}/{name}": size for name, size in version_files.items()
        }

    def _read_files(self, relative_paths: Iterable[str]) -> DataFrame:
        if paths := [
            f"{self.path}/{relative_path}" for relative_path in relative_paths
        ]:
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        return empty_dataframe(self.spark, self.spec.schema)

    def _read_marked(self, files: dict[str, int]) -> DataFrame:
        file_name = F.col("_metadata.file_name") if files else F.lit(None)
        return self._read_files(files).withColumn(
            FILE_MARK, F.crc32(file_name.cast("binary"))
        )

    def _files_to_rewrite(self, files: dict[str, int], batch_df: DataFrame) -> set[str]:
        """Return the files containing the batch's keys, plus any small files due for compaction.

        Files are matched by `FILE_MARK` if the batch has it, otherwise by a semi join on the key.
        """
        key, matched_df = self.spec.key, batch_df
        if FILE_MARK not in batch_df.columns:
            target_df = self._read_marked(files).select(*key, FILE_MARK)
            matched_df = join_null_safe(
                target_df, batch_df.select(*key), key, "left_semi"
            )
        checksums = {
            checksum
            for (checksum,) in matched_df.select(FILE_MARK).distinct().collect()
        }
        matched_files = {
            path
            for path in files
            if crc32(path.rpartition("/")[2].encode()) in checksums
        }
        small_files = {path for path, size in files.items() if size < _SMALL_FILE_BYTES}
        return (
            matched_files | small_files
            if len(small_files) > _MAX_SMALL_FILES
            else matched_files
        )

    def _add_version(
        self, df: DataFrame, shared_files: dict[str, int], arranged: bool
    ) -> None:
        folder, version_table = self._next_version()
        if shared_files:
            filesystem.write_metadata_file(
                self.spark,
                f"{version_table.path}/{_SHARED_NOTE}",
                json.dumps(shared_files),
            )
        version_table.append(df, arranged)
        self._retire_behind(folder)

    def _next_version(self) -> tuple[filesystem.ManagedFolder, Table]:
        last_version = max(
            (int(name[1:]) for name in _list_versions(self.spark, self.path)), default=0
        )
        sort_by = self.spec.sort_by or self.spec.key
        spec = replace(
            self.spec,
            name=f"v{last_version + 1:010d}",
            partition_by=(),
            sort_by=sort_by,
        )
        version_table = Table(self.spark, self.path, spec)
        return filesystem.ManagedFolder(self.spark, version_table.path), version_table

    def _folders_behind(self, versions: list[str]) -> set[str]:
        """Return the given version folders and all folders referenced by their manifests."""
        shared_files = (
            name
            for folder in versions
            for name in _read_shared_file_manifest(self.spark, folder)
        )
        return {
            *versions,
            *(f"{self.path}/{name.partition('/')[0]}" for name in shared_files),
        }

    def _retire_behind(self, latest_folder: filesystem.ManagedFolder) -> None:
        self._written.append(latest_folder)
        in_use = self._folders_behind(
            [folder.path for folder in self._written[-_VERSIONS_KEPT:]]
        )
        for folder in [folder for folder in self._written if folder.path not in in_use]:
            self._written.remove(folder)
            folder.remove()
