"""A set of tables under one root that a job resets, loads and reads together."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.runtime.parallel import run_concurrently
from starwright.sources.tables import Table, TableSpec


class Warehouse:
    """A collection of tables keyed by name. Tables passed in one call are written concurrently."""

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[TableSpec]):
        self.spark = spark
        self._tables = {spec.name: Table(spark, root, spec) for spec in specs}

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def reset(self, keep: Collection[str] = ()) -> None:
        """Drop and recreate every table except those in `keep`, which are created if missing."""
        tables = self._tables.items()
        run_concurrently(
            self.spark, *(t.create if name in keep else t.reset for name, t in tables)
        )

    def insert_missing(self, **dfs: DataFrame) -> None:
        """Insert each DataFrame's new rows into the table named by its keyword."""
        run_concurrently(
            self.spark, *(partial(self[name].insert_missing, dfs[name]) for name in dfs)
        )

    def append(self, **dfs: DataFrame) -> None:
        """Append each DataFrame to the table named by its keyword."""
        run_concurrently(
            self.spark, *(partial(self[name].append, dfs[name]) for name in dfs)
        )

    def replace(self, **dfs: DataFrame) -> None:
        """Overwrite the table named by each keyword with its DataFrame."""
        run_concurrently(
            self.spark, *(partial(self[name].replace, dfs[name]) for name in dfs)
        )

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table, keyed by table name."""
        return {name: table.read() for name, table in self._tables.items()}


def create_tables_as(
    spark: SparkSession, root: str, **results: DataFrame
) -> dict[str, DataFrame]:
    """Create or replace a table from each DataFrame, using its schema, and read the tables back."""
    warehouse = Warehouse(
        spark, root, (TableSpec.of(name, df) for name, df in results.items())
    )
    warehouse.replace(**results)
    return warehouse.read()
