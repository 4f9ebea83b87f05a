"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starwright.runtime.filesystem import ManagedFolder
from starwright.runtime.session import is_single_process

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scratch_spaces: set["Scratch"] = set()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starwright-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that
    lasts for the lifetime of the Python process.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_single_process(spark):
        return f"file://{_get_process_temp_dir().name}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for tables that must outlive the caller."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


class Scratch:
    """A private folder for intermediate tables.

    As a context manager, it is removed on exit. Otherwise it is kept, so that lazy DataFrames
    reading from it remain valid, until `releasing_scratch` or its `parent` removes it.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: "Scratch | None" = None
    ):
        path = (
            f"{parent.path}/{label}-{uuid4().hex}"
            if parent
            else new_scratch_path(spark, label)
        )
        self._folder = ManagedFolder(spark, path)
        self.path = path
        if not parent:
            _active_scratch_spaces.add(self)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage.

        Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
        """
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder, invalidating any DataFrames that read from it."""
        self._folder.remove()
        _active_scratch_spaces.discard(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, remove the scratch folders that this process created during the block.

    Consume the results inside the block: DataFrames that read from those folders become invalid.
    """
    preexisting = set(_active_scratch_spaces)
    try:
        yield
    finally:
        for scratch in _active_scratch_spaces - preexisting:
            scratch.remove()
