"""Hot key detection and salted fact-to-dimension joins.

Spark splits skewed joins automatically, but it measures skew in compressed bytes. Duplicate rows
compress so well that a skewed partition can look normal in size. This module detects the hottest
keys by row count and salts them, leaving milder skew to Spark.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.runtime.session import (
    estimate_size_in_bytes,
    get_file_metadata_fields,
    get_shuffle_partitions,
    will_broadcast,
)

log = logging.getLogger(__name__)

# A key with at most this many rows is faster to process in one task than to split.
MIN_HOT_ROWS = 20_000

# Hot keys are detected in a uniform sample with this row limit, drawn from about this many bytes.
_SAMPLE_ROWS = 50_000
_SAMPLE_BYTES = 4 * 1024**2
# A key's count in the sample must exceed this to rule out sampling noise.
_MIN_SIGHTINGS = 20

# File metadata fields that identify where a row was read; only Parquet has `row_index`.
_PLACE_IN_FILES = ("file_path", "file_block_start", "row_index")
# Adjacent rows share an `_origin` value so that the column compresses well in a shuffle.
_ROWS_PER_ORIGIN = 32
# Salts are hash-partitioned, so many are needed to balance even a small number of tasks.
_MIN_SALTS = 512


class Link(NamedTuple):
    """A join specification: dimension, join keys and join type (`inner`, `left` or `left_semi`)."""

    dimension: DataFrame
    on: Sequence[str]
    how: str = "inner"

    @classmethod
    def to(cls, dimension: DataFrame, key: str, *columns: str) -> "Link":
        """Create an inner join link on `key` that adds `columns`, given as SQL expressions."""
        return cls(dimension.selectExpr(key, *columns), [key])


def join_chain(facts: DataFrame, *links: Link) -> DataFrame:
    """Join the dimensions in order; a link may join on columns added by an earlier one.

    Results and predicate pushdown are the same as for plain joins. If Spark will not broadcast
    every dimension, the join keys of `facts`, which should be a direct file scan, are sampled
    once. The sample only determines which keys are salted.
    """
    non_broadcast = [
        i for i, link in enumerate(links) if not will_broadcast(link.dimension)
    ]
    hot_conditions = (
        _build_hot_key_conditions(facts, links, non_broadcast)
        if non_broadcast and not facts.isStreaming
        else {}
    )
    joined_df = facts.withColumn("_origin", _origin(facts)) if hot_conditions else facts
    for i, link in enumerate(links):
        if i in hot_conditions:
            joined_df = _salted_join(joined_df, link, hot_conditions[i])
        else:
            joined_df = joined_df.join(link.dimension, list(link.on), link.how)
    return joined_df.drop("_origin")


def build_hot_key_condition(facts: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a sample of `facts`, or None if there are none."""
    return _build_hot_key_conditions(facts, [Link(facts, key_cols)], [0]).get(0)


def compute_salt(is_hot: Column, num_salts: int) -> Column:
    """Salt hot rows by partition ID, which unlike a random salt is retry-safe. Other rows get 0."""
    return F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)


def _build_hot_key_conditions(
    facts: DataFrame, links: Sequence[Link], link_indices: Sequence[int]
) -> dict[int, Column]:
    """Return hot key predicates by link index, omitting links that have no hot keys.

    A key is hot only if it has more rows than an average shuffle partition of the facts.
    """
    join_keys = dict.fromkeys(
        name for link in links[: link_indices[-1] + 1] for name in link.on
    )
    sample_df, sample_size, fraction = _draw_sample(
        facts, [name for name in join_keys if name in facts.columns]
    )
    rows_per_partition = sample_size / get_shuffle_partitions(facts.sparkSession)
    threshold = max(rows_per_partition, MIN_HOT_ROWS * fraction, _MIN_SIGHTINGS)
    if sample_size <= threshold:
        return {}

    key_dfs, key_hashes = [], {}
    for i, link in enumerate(links[: link_indices[-1] + 1]):
        if i in link_indices:
            # Both sides must hash a join key identically, even if one uses a wider type.
            cast_keys = (
                F.col(name).try_cast(sample_df.schema[name].dataType)
                for name in link.on
            )
            key_hashes[i] = F.xxhash64(*cast_keys)
            key_dfs.append(
                sample_df.select(F.lit(i).alias("link"), key_hashes[i].alias("key"))
            )
        downstream_keys = {name for j in link_indices if j > i for name in links[j].on}
        if downstream_keys - set(sample_df.columns) and link.how != "left_semi":
            sample_df = _join_sample_to_dimension(sample_df, link)

    hot_counts_df = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .count()
        .filter(F.col("count") > threshold)
    )
    hot_keys = {}
    for i, key_hash, _ in hot_counts_df.collect():
        hot_keys.setdefault(i, []).append(key_hash)
    if hot_keys:
        log.info(
            "Splitting the rows of %d hot key(s) between tasks",
            sum(map(len, hot_keys.values())),
        )
    return {i: key_hashes[i].isin(hot_hashes) for i, hot_hashes in hot_keys.items()}


def _draw_sample(facts: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int, float]:
    """Return a bounded random sample of the key columns, its row count and the sampling fraction."""
    fraction = min(_SAMPLE_BYTES / max(estimate_size_in_bytes(facts), 1), 1.0)
    sample_df = facts.select(*keys, F.rand(0).alias("_draw")).filter(
        F.col("_draw") < fraction
    )
    arrow_table = _limit_sample(sample_df).toArrow()
    if len(arrow_table) == _SAMPLE_ROWS:
        fraction = pc.max(arrow_table["_draw"]).as_py()
    return (
        facts.sparkSession.createDataFrame(arrow_table, sample_df.schema),
        len(arrow_table),
        fraction,
    )


def _join_sample_to_dimension(sample_df: DataFrame, link: Link) -> DataFrame:
    """Join the sample to a dimension, broadcasting the sample to avoid shuffling the dimension."""
    matched_df = _limit_sample(
        F.broadcast(sample_df).join(link.dimension, list(link.on))
    )
    if link.how == "inner":
        return matched_df
    return union_all(
        [matched_df, sample_df.join(F.broadcast(matched_df), "_draw", "left_anti")]
    )


def _limit_sample(sample_df: DataFrame) -> DataFrame:
    """Cap the sample by smallest `_draw`, which unlike a plain limit keeps it uniform."""
    return sample_df.orderBy("_draw").limit(_SAMPLE_ROWS)


def _origin(facts: DataFrame) -> Column:
    """Return a salt seed that varies across duplicate rows and is stable across task retries.

    `spark_partition_id` blocks predicate pushdown, so the row's file position is used if available.
    """
    available_fields = [
        name for name in _PLACE_IN_FILES if name in get_file_metadata_fields(facts)
    ]
    if not available_fields:
        return F.spark_partition_id()
    metadata = {
        name: facts.metadataColumn("_metadata")[name] for name in available_fields
    }
    if "row_index" in metadata:
        return F.floor(metadata.pop("row_index") / _ROWS_PER_ORIGIN) + F.hash(
            *metadata.values()
        )
    return F.hash(*metadata.values())


def _salted_join(df: DataFrame, link: Link, is_hot: Column) -> DataFrame:
    num_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_SALTS)
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    fact_salt = F.when(
        is_hot, F.pmod("_origin", F.lit(num_salts)).cast("int")
    ).otherwise(0)
    replicated_df = link.dimension.withColumn("_salt", dimension_salts)
    salted_df = df.withColumn("_salt", fact_salt)
    return salted_df.join(replicated_df, [*link.on, "_salt"], link.how).drop("_salt")
