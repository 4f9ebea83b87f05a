"""Key-based deduplication, upserts and filtering of existing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import join_null_safe, union_all


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values (nulls rank lowest).

    The remaining columns break ties, so the result does not depend on input partitioning. Using
    an aggregate instead of a window lets each task reduce a hot key to one row before the shuffle.
    """
    ranking_cols = [
        *order,
        *(name for name in df.columns if name not in (*key_cols, *order)),
    ]
    if not ranking_cols:
        return df.distinct()
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*ranking_cols)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_winner.{name}" for name in df.columns)
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    on_update: Mapping[str, Column] | None = None,
    *,
    columns: Sequence[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Upsert the batch into the target and return the result sorted by key.

    A batch row overwrites every column, even with null. With `version_cols`, it only overwrites a
    target row that is not newer, so batches can be replayed or applied out of order. `on_update`
    gives constants, such as the run time, to set on updated rows but not on inserted ones.

    For a partial update, pass `columns`, which must include `key_cols` and `version_cols`. Other
    columns are preserved on update and null on insert. Set `unique` to skip deduplication when
    the batch has no duplicate keys.
    """
    batch_cols = columns or target_df.columns
    changes_df = batch_df.select(*batch_cols)
    if not unique:
        changes_df = get_latest_per_key(changes_df, key_cols, version_cols)
    combined_df = union_all(
        [
            target_df.withColumn("_is_new", F.lit(False)),
            changes_df.withColumn("_is_new", F.lit(True)),
        ]
    )

    # One range shuffle both matches and sorts the rows; a join would need a second shuffle to sort.
    is_new = F.col("_is_new")
    change = F.col("_change")
    key_window = Window.partitionBy(*key_cols)
    paired_df = combined_df.repartitionByRange(*key_cols).withColumns(
        {
            "_change": F.first(
                F.when(is_new, F.struct(*batch_cols)), ignorenulls=True
            ).over(key_window),
            "_is_insert": F.min(is_new).over(key_window),
        }
    )
    is_updated = ~is_new & change.isNotNull()
    if version_cols:
        is_updated &= F.struct(*version_cols) <= F.struct(
            *(f"_change.{name}" for name in version_cols)
        )
    new_values = {name: change[name] for name in batch_cols} | dict(on_update or {})
    updates = {
        name: F.when(is_updated, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return (
        paired_df.filter(~is_new | F.col("_is_insert"))
        .withColumns(updates)
        .select(*target_df.columns)
    )


def filter_new_rows(
    target_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, using a null-safe anti join."""
    return join_null_safe(batch_df, target_df.select(*key_cols), key_cols, "left_anti")
