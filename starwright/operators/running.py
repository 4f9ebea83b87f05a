"""Skew-resistant running totals per key.

A window partitioned by key sends all of a key's rows to one task, which fails for hot keys such as
a shared account or a crawler. Instead, each window covers one time chunk of a key and is offset by
the total of the preceding chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Collapsed duplicates are expanded in blocks of at most this many rows, so no task is overloaded.
_COPIES_PER_BLOCK = 256


def running_total(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    *,
    chunk_width: int,
    descending: bool = False,
    ties_share: bool = False,
) -> DataFrame:
    """Add a column `name` with the cumulative sum of `value` per key, ordered by `order`.

    The first `order` column must be a numeric time, which is bucketed by `chunk_width`. With
    `ties_share`, rows that tie in `order` all get the same total, as in a RANGE frame; otherwise
    the sum grows row by row, as in a ROWS frame. Null keys form their own group and null values
    count as zero. Duplicate rows are collapsed before the window and restored after it, so they
    cannot overload a task.
    """
    direction = F.desc if descending else F.asc
    increment = F.zeroifnull(value)
    num_copies = F.col("_copies")
    # Wrapping the key in a struct makes the join null-safe, and the hash speeds up sorting.
    chunk_key = F.struct(
        F.col(key).alias("key"), F.floor(F.col(order[0]) / chunk_width).alias("time")
    )
    chunk_cols = {"_hash": F.xxhash64(chunk_key), "_chunk": chunk_key}

    key_window = Window.partitionBy("_chunk.key").orderBy(direction("_chunk.time"))
    offset = F.sum("_sum").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    chunk_totals_df = (
        rows.withColumns(chunk_cols)
        .groupBy(*chunk_cols)
        .agg(F.sum(increment).alias("_sum"))
    )
    offsets_df = chunk_totals_df.select(*chunk_cols, offset.alias("_carry")).filter(
        "_carry != 0"
    )

    chunk_window = Window.partitionBy(*chunk_cols).orderBy(*map(direction, order))
    frame_between = (
        chunk_window.rangeBetween if ties_share else chunk_window.rowsBetween
    )
    running_sum = F.sum(increment * num_copies).over(
        frame_between(Window.unboundedPreceding, Window.currentRow)
    )
    deduped_df = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumns(chunk_cols)
    )
    summed_df = deduped_df.withColumn("_last", running_sum).join(
        offsets_df, list(chunk_cols), "left"
    )

    block_starts = F.sequence(
        F.lit(0).cast("long"), num_copies - 1, F.lit(_COPIES_PER_BLOCK)
    )
    last_total = (F.col("_last") + F.zeroifnull("_carry")).alias("_last")
    blocks_df = summed_df.select(
        *rows.columns, num_copies, last_total, F.explode(block_starts).alias("_first")
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_BLOCK, num_copies) - 1
    )
    expanded_df = blocks_df.hint("rebalance").withColumn(
        "_later", F.explode(copy_indices)
    )
    total = (
        F.col("_last") if ties_share else F.col("_last") - increment * F.col("_later")
    )
    return expanded_df.select(*rows.columns, total.alias(name))


def forward_fill(
    rows: DataFrame, position_col: str, column: str, chunk_size: int = 100_000
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value, ordered by the row number `position_col`.

    Each chunk is filled independently, and only its last non-null value is carried forward.
    """
    chunked_df = rows.withColumn("_chunk", F.floor(F.col(position_col) / chunk_size))
    last_value = F.max_by(
        column, F.when(F.isnotnull(column), F.col(position_col))
    ).alias("_last")
    preceding_window = Window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_value = (
        F.last("_last", ignorenulls=True).over(preceding_window).alias("_inherited")
    )
    carry_df = (
        chunked_df.groupBy("_chunk").agg(last_value).select("_chunk", carried_value)
    )

    local_fill = F.last(column, ignorenulls=True).over(
        Window.partitionBy("_chunk").orderBy(position_col)
    )
    filled_df = chunked_df.join(carry_df, "_chunk").withColumn(
        column, F.coalesce(local_fill, "_inherited")
    )
    return filled_df.select(*rows.columns)
