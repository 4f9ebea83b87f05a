"""Parallel JDBC reads and writes for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

from starwright.runtime.session import is_single_process
from starwright.sources.tables import Table, TableSpec

URL_SETTING = "spark.starwright.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:starwright;create=true"
# Default to one connection per core, capped at what databases commonly allow a single job.
_MAX_DEFAULT_CONNECTIONS = 32


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def of_session(
        cls, spark: SparkSession, connections: int | None = None
    ) -> "Database":
        """Return the database configured by `spark.starwright.jdbc.url`.

        Local mode falls back to an embedded in-memory database. Other processes cannot access it,
        so a cluster must configure a shared database.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"Set {URL_SETTING} to a database that all executors can reach."
                )
            # Prevent embedded Derby from writing a log file to the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        default_connections = min(
            spark.sparkContext.defaultParallelism, _MAX_DEFAULT_CONNECTIONS
        )
        return cls(url or _EMBEDDED_URL, connections=connections or default_connections)

    def replace(
        self, spec: TableSpec, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Drop the table, recreate it with the declared schema, and insert the rows in batches.

        `column_types`, such as `id VARCHAR(18)`, overrides the default types of the listed columns.
        """
        writer = df.to(spec.schema).repartition(self.connections).write
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer = writer.option("batchsize", 10_000)
        writer.jdbc(self.url, spec.name, "overwrite", dict(self.properties))

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table using the schema reported by the database.

        Each connection fetches one range of `split_by`: a numeric, string, date or timestamp
        column, ideally indexed. Without it, a single connection fetches the whole table.
        """
        reader = spark.read.options(fetchsize=10_000, **self.properties)
        unpartitioned_df = reader.jdbc(self.url, table)
        if split_by is None:
            return unpartitioned_df
        columns = {column.name.lower(): column for column in unpartitioned_df.schema}
        if split_by.lower() not in columns:
            raise ValueError(f"Table {table} has no column {split_by}")
        column = columns[split_by.lower()]
        key = self._comparable(spark, column)
        bounds_query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends"
        )
        low, high = reader.jdbc(self.url, bounds_query).first()
        if low == high:
            return unpartitioned_df
        if isinstance(column.dataType, StringType):
            # Use two characters beyond the common prefix to keep the histogram size bounded.
            prefix_length = len(commonprefix([low, high])) + 2
            prefix_expr = f"{{fn SUBSTRING({key}, 1, {prefix_length})}}"
            length_filter = f"{{fn LENGTH({key})}} >= {prefix_length}"
            prefix_query = f"(SELECT {prefix_expr} AS head FROM {table} WHERE {length_filter}) heads"
            histogram_query = f"(SELECT head, COUNT(*) AS total FROM {prefix_query} GROUP BY head) sizes"
            bounds = _compute_partition_bounds(
                reader.jdbc(self.url, histogram_query).collect(), self.connections
            )
            return reader.jdbc(
                self.url, table, predicates=_build_partition_predicates(key, bounds)
            )
        if isinstance(column.dataType, NumericType):
            low, high = int(low), int(high)
        range_options = {
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return reader.options(partitionColumn=column.name, **range_options).jdbc(
            self.url, table
        )

    def _comparable(self, spark: SparkSession, column: StructField) -> str:
        """Quote the column for the SQL dialect, casting CLOB to VARCHAR to allow comparisons."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        name = dialect.quoteIdentifier(column.name)
        is_clob = column.metadata.get("jdbcClientType") == "CLOB"
        return f"CAST({name} AS VARCHAR(1000))" if is_clob else name


def import_tables(
    spark: SparkSession, database: Database, keys: Mapping[str, str | None], lake: str
) -> dict[str, DataFrame]:
    """Overwrite lake tables from the database; `keys` maps table names to JDBC partition columns.

    Tables are copied sequentially to stay within the database's connection limit.
    """
    imported_tables = {}
    for name, key in keys.items():
        df = database.read(spark, name, key)
        table = Table(spark, lake, TableSpec.of(name.replace(".", "_"), df))
        table.replace(df)
        imported_tables[name] = table.read()
    return imported_tables


def _compute_partition_bounds(
    histogram: list[tuple[str, int]], num_partitions: int
) -> list[str]:
    """Choose prefixes that give roughly equal partitions, skipping any that need escaping."""
    histogram, bounds = sorted(histogram), []
    cumulative_counts = [0, *accumulate(count for _, count in histogram)]
    for (prefix, _), rows_before in zip(histogram, cumulative_counts):
        is_sql_safe = prefix.isprintable() and not set(prefix) & set("'\\{}")
        if is_sql_safe and rows_before * num_partitions >= cumulative_counts[-1] * (
            len(bounds) + 1
        ):
            bounds.append(prefix)
    return bounds


def _build_partition_predicates(key: str, bounds: list[str]) -> list[str]:
    """Build predicates so that each row matches exactly one, regardless of database collation."""
    predicates, lower_bound_filters = [], ["1 = 1"]
    for bound in bounds:
        predicates.append(" AND ".join([*lower_bound_filters, f"{key} < '{bound}'"]))
        lower_bound_filters.append(f"{key} >= '{bound}'")
    return [*predicates, f"{' AND '.join(lower_bound_filters)} OR {key} IS NULL"]
