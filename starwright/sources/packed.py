"""Small source files packed into one table, with one (`path`, `line_no`, `line`) row per line.

Open data arrives as hundreds of small files. Packing means they are listed and opened only once,
and each job selects its files with a filter that is pushed down to the Parquet scan.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.runtime import filesystem
from starwright.sources.files import CSV_OPTIONS

MALFORMED_COLUMN = "malformed_line"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def pack_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` as lines with relative paths. A JSON file counts as one line."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}")
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    # The path is URI-encoded, but `+` is literal and must not be decoded as a space.
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    path = F.substr(decoded_path, F.lit(len(filesystem.qualify_path(spark, root)) + 2))
    text = F.regexp_replace("value", r"\A\uFEFF|\r?\n\z", "")
    lines = F.when(path.endswith(".json"), F.array(text)).otherwise(
        F.split(text, r"\r?\n")
    )
    indexed_lines = files.select(
        path.alias("path"), F.posexplode(lines).alias("index", "line")
    )
    return indexed_lines.selectExpr("path", "index + 1L AS line_no", "line")


def parse_csv_header(lines: DataFrame, path: str, separator: str = ",") -> list[str]:
    """Return the column names from a packed CSV file's header; empty if the file is missing."""
    header = lines.filter((F.col("path") == path) & (F.col("line_no") == 1)).first()
    return next(csv.reader([header.line], delimiter=separator)) if header else []


def parse_csv_records(
    lines: DataFrame,
    path: str,
    columns: Sequence[str],
    separator: str = ",",
    null_word: str | None = None,
) -> DataFrame:
    """Parse the records of a packed CSV file into string columns, skipping the header.

    Empty fields, and fields equal to `null_word`, are null. `line_no` and `line` identify each
    record's source; `malformed_line` is set if it has too few or too many fields.
    """
    schema = ", ".join(f"`{name}` string" for name in (*columns, MALFORMED_COLUMN))
    options = {
        **CSV_OPTIONS,
        "sep": separator,
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    }
    if null_word is not None:
        options |= {"nullValue": null_word, "emptyValue": null_word}
    body = lines.filter(
        (F.col("path") == path) & (F.col("line_no") > 1) & (F.col("line") != "")
    )
    # `inline` parses each line once, however many fields downstream filters and projections use.
    return body.select(
        "line_no", "line", F.inline(F.array(F.from_csv("line", schema, options)))
    )


def extract_json_items(
    lines: DataFrame,
    path_pattern: str,
    keys: Sequence[str],
    array_path: str,
    field: str,
) -> DataFrame:
    """Extract a string `field` from each object in a JSON array, for files matching `path_pattern`.

    The pattern's capture groups become the `keys` columns and `position` is the array index.
    Malformed files and items missing the field are skipped. Duplicate JSON keys are tolerated.
    """
    pattern = rf"(?s)\A{path_pattern}\z"
    # Wrap the document in an array to reject trailing content after the JSON value.
    documents = F.from_json(
        F.format_string("[%s]", "line"), "array<string>", _STRICT_JSON_OPTIONS
    )
    array = F.when(F.size(documents) == 1, F.get_json_object("line", array_path))
    items = F.from_json(array, "array<string>", _STRICT_JSON_OPTIONS)
    field_values = F.transform(
        items, lambda item: F.from_json(item, f"`{field}` string")[field]
    )
    exploded_df = lines.filter(F.col("path").rlike(pattern)).select(
        *(
            F.regexp_extract("path", pattern, group).alias(key)
            for group, key in enumerate(keys, 1)
        ),
        F.posexplode(field_values).alias("position", field),
    )
    return exploded_df.filter(F.col(field).isNotNull())
