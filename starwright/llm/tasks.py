"""Utilities to limit the memory usage of Python tasks and the disk usage of multi-step operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName
from starwright.runtime.scratch import Scratch

# Small enough that NumPy's temporary arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# Names of the columns returned by `row_key`.
ROW_KEY = ["row_id", "row_tag"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that has Spark clean up a step's shuffle files once its result is materialized."""

    def materialize(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
            return super().materialize(df)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().materialize(df)
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


def row_key(
    doc_id: ColumnOrName = "doc_id", text: ColumnOrName = "text"
) -> list[Column]:
    """Build a non-null composite join key that distinguishes different texts with the same id."""
    row_id = F.coalesce(doc_id, F.xxhash64(text))
    return [row_id.alias("row_id"), F.hash(text).alias("row_tag")]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Spark's default suits narrow rows; with full documents it uses hundreds of MB per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to batch slices holding about `SLICE_BYTES` of `text` each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield func(batch[row_slice])

    return map_batches(df, apply, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that applies `func` to about `SLICE_BYTES` of whole texts at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply, return_type)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about `target_bytes` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]
