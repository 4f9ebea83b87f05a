"""Jobs and reports, organized into one package per business domain.

In each package, `queries` runs reports over a directory of source tables, and `sql` defines the
equivalent DuckDB queries that the tests use as a reference. The other modules implement the
transformations on caller-supplied DataFrames and paths.
"""
