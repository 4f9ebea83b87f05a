"""Bounded constant arrays and lookup tables that column expressions can use without a join."""

from collections.abc import Mapping
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

_KEYS_PER_MAP = 4
_SLOTS_PER_HASH = 4


def constant_array(spark: SparkSession, values: list, data_type: ArrayType) -> Column:
    """Return a constant array as a scalar subquery.

    Unlike a literal, it is sent to tasks in packed form and does not appear in the query plan text.
    """
    schema = StructType().add("values", data_type, nullable=False)
    table = pa.table({"values": [values]}, schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).scalar()


def look_up(
    spark: SparkSession, key: Column, mapping: Mapping, data_type: MapType
) -> Column:
    """Look up a string or integer key in `mapping`, returning null if it is missing."""
    is_string = data_type.keyType == StringType()
    # Spark map lookups are linear scans, so hash the keys into many small buckets.
    buckets = [[] for _ in range(len(mapping) // _KEYS_PER_MAP + 1)]
    for k, v in mapping.items():
        buckets[(crc32(k.encode()) if is_string else k) % len(buckets)].append((k, v))
    bucket_id = F.pmod(
        F.crc32(key.cast("binary")) if is_string else key, F.lit(len(buckets))
    )
    return constant_array(spark, buckets, ArrayType(data_type, False))[
        bucket_id.cast("int")
    ][key]


def look_up_hash(
    spark: SparkSession, hash_col: Column, mapping: Mapping, value_type: DataType
) -> Column:
    """Look up uniformly distributed 64-bit hashes, faster than `look_up`.

    Uses open addressing with linear probing, starting at the slot given by the hash's low bits.
    """
    mask = 2 ** (len(mapping) * _SLOTS_PER_HASH).bit_length() - 1
    key_by_slot, slot, max_probes = {}, -1, 1
    for key in sorted(mapping, key=lambda key: key & mask):
        slot = max(slot + 1, key & mask)
        key_by_slot[slot], max_probes = key, max(max_probes, slot - (key & mask) + 1)
    slots = [key_by_slot.get(slot) for slot in range(mask + max_probes)]
    keys = constant_array(spark, slots, ArrayType(LongType()))
    values = constant_array(
        spark, [mapping.get(key) for key in slots], ArrayType(value_type)
    )
    start_slot = hash_col.bitwiseAND(mask).cast("int")
    probes = [start_slot + offset for offset in range(max_probes)]
    return values[
        F.coalesce(*(F.when(keys[probe] == hash_col, probe) for probe in probes))
    ]
