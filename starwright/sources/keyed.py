"""Query-first tables: denormalised, one row per key, and laid out for a single access pattern."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.merging import get_latest_per_key
from starwright.sources.tables import Table, TableSpec

_GROUP_HASH = "group_hash"


@dataclass(frozen=True)
class KeyedSpec:
    """Specification of a table grouped by `group_by` and sorted by `sort_by` within each group.

    Together, these columns form the primary key.
    """

    name: str
    columns: str
    group_by: tuple[str, ...]
    sort_by: tuple[str, ...]


class KeyedTable:
    """A table clustered by a hash of its group key.

    Each file and row group covers a narrow hash range, so Parquet min/max statistics let a lookup
    skip all the others, regardless of key length or file count. A group too large for one file
    spans multiple files.
    """

    def __init__(self, spark: SparkSession, root: str, spec: KeyedSpec):
        self.spec = spec
        self._key = (*spec.group_by, *spec.sort_by)
        columns = f"{spec.columns}, {_GROUP_HASH} bigint"
        storage_spec = TableSpec(spec.name, columns, sort_by=(_GROUP_HASH, *self._key))
        self._table = Table(spark, root, storage_spec)

    def replace(self, df: DataFrame, newest_by: tuple[str, ...]) -> None:
        """Overwrite the table with the latest row per key, as ordered by `newest_by`."""
        column_names = [
            name for name in self._table.spec.schema.names if name != _GROUP_HASH
        ]
        projected_df = df.select(*dict.fromkeys([*column_names, *newest_by]))
        latest_df = get_latest_per_key(projected_df, self._key, newest_by)
        group_columns = [self._typed(name, F.col(name)) for name in self.spec.group_by]
        self._table.replace(
            latest_df.withColumn(_GROUP_HASH, F.xxhash64(*group_columns))
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._table.read().drop(_GROUP_HASH)

    def lookup(self, **key) -> DataFrame:
        """Return the sorted rows matching a full group key and an optional sort key prefix."""
        key_columns = self._key[: max(len(key), len(self.spec.group_by))]
        if set(key) != set(key_columns):
            raise ValueError(
                f"A lookup in {self.spec.name} needs {self.spec.group_by} "
                f"and may add a leading part of {self.spec.sort_by}"
            )
        values = {name: self._typed(name, F.lit(key[name])) for name in key_columns}
        group_hash = F.xxhash64(*(values[name] for name in self.spec.group_by))
        df = self._table.read().filter(F.col(_GROUP_HASH) == group_hash)
        for name, value in values.items():
            df = df.filter(F.col(name).eqNullSafe(value))
        return df.drop(_GROUP_HASH).orderBy(*self._key)

    def _typed(self, name: str, value: Column) -> Column:
        return value.cast(self._table.spec.schema[name].dataType)
