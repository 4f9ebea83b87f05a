"""Joins that plain `DataFrame.join` does not cover."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.runtime.session import get_shuffle_partitions, will_broadcast


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(right_keys[name])) for name in on)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a DataFrame that was just aggregated by the join key for a potentially skewed join.

    Spark splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join key is not shuffled again. Rebalancing adds that shuffle, which
    is cheap compared with the other side of the join.
    """
    return (
        aggregated_df
        if will_broadcast(aggregated_df)
        else aggregated_df.hint("rebalance")
    )


def find_missing_pairs(
    df: DataFrame, key: str, item: str, items_per_bucket: int = 10_000
) -> DataFrame:
    """Return the combinations of non-null keys and items in `df` that never occur together.

    Each key's items are subtracted from an array of all items, so only the missing pairs are
    exploded into rows. Above `items_per_bucket` items, the array is hashed into several buckets.
    """
    items = df.filter(F.col(item).isNotNull()).select(item).distinct()
    num_buckets = max(math.ceil(items.count() / items_per_bucket), 1)
    bucket_id = F.pmod(F.hash(item), F.lit(num_buckets)).alias("_list")

    all_items = items.groupBy(bucket_id).agg(F.collect_list(item).alias("_offered"))
    observed = df.filter(F.col(key).isNotNull()).select(key, item).distinct()
    entries = observed.select(key, bucket_id, item)
    num_salts = 1
    if num_buckets > 1:
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
            "_list"
        )
        entries = union_all(
            [entries, observed.select(key).distinct().select(key, all_buckets)]
        )
        # There are few buckets, so salt the join to spread the keys across all tasks.
        num_salts = math.ceil(4 * get_shuffle_partitions(df.sparkSession) / num_buckets)
    all_items = all_items.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    key_items = entries.groupBy(key, "_list").agg(F.collect_list(item).alias("_held"))
    key_items = key_items.withColumn("_copy", F.pmod(F.hash(key), F.lit(num_salts)))
    joined = key_items.join(
        all_items if num_buckets > 1 else F.broadcast(all_items), ["_list", "_copy"]
    )
    return joined.select(
        key, F.explode(F.array_except("_offered", "_held")).alias(item)
    )
