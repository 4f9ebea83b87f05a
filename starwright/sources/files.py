"""JSON, delimited and plain text files.

With an explicit schema, a malformed record fails the read: a bulk load should fail fast rather
than silently store nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

JSON_TREE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.{json,json.gz}",
    "mode": "FAILFAST",
}

# Follow RFC 4180: escape quotes by doubling them and preserve whitespace around values.
CSV_OPTIONS = {
    "escape": '"',
    # This would otherwise default to NUL, which would then be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_json(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Recursively read JSON Lines files under `root`, inferring the schema unless one is given."""
    return spark.read.options(**JSON_TREE_OPTIONS).json(root, schema=schema)


def csv_tree_options(
    separator: str = ",",
    header: bool = True,
    null_word: str = "",
    line_breaks: bool = True,
) -> dict:
    """Build batch or streaming reader options for a folder of delimited files."""
    dialect = {
        **CSV_OPTIONS,
        "sep": separator,
        "header": header,
        "multiLine": line_breaks,
    }
    null_options = {"nullValue": null_word, "emptyValue": null_word}
    return {**dialect, **null_options, "recursiveFileLookup": True, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    *,
    separator: str = ",",
    header: bool = True,
    null_word: str = "",
    line_breaks: bool = True,
) -> DataFrame:
    """Recursively read plain or compressed delimited files into one DataFrame.

    The schema is inferred unless given. Empty fields, and fields equal to `null_word`, are null.
    Set `line_breaks` if quoted fields may span lines; each file is then read by one task and must
    use consistent line endings. Otherwise, large files are split across tasks, line endings may be
    mixed, and blank lines are skipped. In both modes, parsing is independent of file size.
    """
    reader = spark.read.options(
        **csv_tree_options(separator, header, null_word, line_breaks)
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_gzip_parts(
    spark: SparkSession,
    prefix: str,
    schema: str,
    separator: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Read all headerless `.gz` files whose path starts with `prefix`, in parallel."""
    return read_csv(
        spark,
        f"{prefix}*.gz",
        schema,
        separator=separator,
        header=False,
        line_breaks=line_breaks,
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read plain or compressed text files into a `line` column, one row per line."""
    return spark.read.text(root, recursiveFileLookup=True).toDF("line")


def write_csv(
    df: DataFrame,
    path: str,
    *,
    separator: str = ",",
    header: bool = True,
    quote_all: bool = False,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write CSV files that round-trip through `read_csv`, except that empty strings become null."""
    writer = df.write.partitionBy(*partition_by).options(
        **CSV_OPTIONS, **_MICROSECOND_FORMATS
    )
    writer.csv(
        path,
        mode=mode,
        sep=separator,
        header=header,
        quoteAll=quote_all,
        compression=compression,
    )
