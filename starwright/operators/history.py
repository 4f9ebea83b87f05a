"""Build a type 2 slowly changing dimension (SCD2) from repeated observations of an entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.runtime.scratch import Scratch


def build_scd2_history(
    df: DataFrame, key: str, order_by: Sequence[str], chunk_width: int
) -> DataFrame:
    """One row for each stretch in which a non-null key's other columns stayed the same.

    `order` identifies a sighting and starts with its time, a number. A version is `valid_from` its
    first sighting and `valid_to` the next version's, which is null for the current one. A key is
    worked on in chunks of `chunk_width` time units, so a hot one is spread over many tasks.
    """
    time_col = order_by[0]
    attributes = [name for name in df.columns if name not in (key, *order_by)]
    chunked = df.distinct().withColumn("_chunk", F.floor(F.col(time_col) / chunk_width))

    with_prev = _beside(chunked, key, order_by, F.struct(*attributes), step=-1)
    changes = with_prev.filter(
        ~F.col("_beside").eqNullSafe(F.struct(*attributes))
    ).drop("_beside")
    # Materialize the changes: they are small relative to the input and are read twice.
    changes = Scratch(df.sparkSession, "changes").materialize(changes)
    with_next = _beside(changes, key, order_by, F.col(time_col), step=1)
    validity = F.col(time_col).alias("valid_from"), F.col("_beside").alias("valid_to")
    return with_next.select(key, *attributes, *validity)


def _beside(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, step: int
) -> DataFrame:
    """Add `_beside`, the per-key lag (`step` -1) or lead (`step` 1) of the non-null `value`.

    Rows at a chunk boundary get the value from a summary with one row per chunk.
    """
    chunk_keys = [key, "_chunk"]
    boundary_agg = F.min_by if step > 0 else F.max_by
    boundaries = df.groupBy(*chunk_keys).agg(
        boundary_agg(value, F.struct(*order_by)).alias("_edge")
    )
    across_chunks = F.lead("_edge", step).over(
        Window.partitionBy(key).orderBy("_chunk")
    )
    within_chunk = F.lead(value, step).over(
        Window.partitionBy(*chunk_keys).orderBy(*order_by)
    )
    joined = df.join(
        boundaries.select(*chunk_keys, across_chunks.alias("_across")), chunk_keys
    )
    return joined.withColumn("_beside", F.coalesce(within_chunk, "_across")).drop(
        "_across"
    )
