"""Deterministic surrogate keys hashed from a row's values.

Fact tables can compute these keys directly instead of joining to a dimension, and the keys are
stable across loads.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column


def short_key(*parts: ColumnOrName) -> Column:
    """Return a 64-bit hash key for dimensions of up to a few million rows.

    Collisions are possible, so callers should validate uniqueness.
    """
    columns = [as_column(part) for part in parts]
    # xxhash64 skips nulls, so ("a", null) and (null, "a") would collide without the null flags.
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def digest_key(*parts: ColumnOrName) -> Column:
    """Return a SHA-256 key, with negligible collision risk at any table size."""
    fields = [
        as_column(part).alias(str(position)) for position, part in enumerate(parts)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def md5_key(*parts: ColumnOrName) -> Column:
    """Return the MD5 hex digest of `parts` concatenated as strings, or null if any is null."""
    return F.md5(F.concat(*(as_column(part).cast("string") for part in parts)))
