"""Lookup tables for the codes in arrival records, parsed from packed label and dictionary files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_digits
from starwright.functions.text import empty_to_null
from starwright.operators.joins import union_all
from starwright.operators.merging import get_latest_per_key
from starwright.operators.running import forward_fill
from starwright.sources.packed import parse_csv_records
from starwright.sources.tables import Table, TableSpec

# Format names in the SAS label file.
COUNTRIES = "i94cntyl"
PORTS = "i94prtl"
MODES = "i94model"
STATES = "i94addrl"
# Label prefixes that mark unused port codes.
PLACEHOLDER_PORTS = ("No PORT Code", "Collapsed")
VISA_CLASSES = ("nonimmigrant", "immigrant")

CODES = TableSpec(
    "codes",
    "format_name string, code string, label string",
    partition_by=("format_name",),
)

_FORMAT_HEADER_PATTERN = r"\A\s*value\s+\$?(\w+)\s*\z"
_ENTRY_PATTERN = r"\A\s*(\d+|'[^']*')\s*=\s*'([^']*+(?:''[^']*+)*+)'\s*+;?\s*\z"


def read_codes(lines_df: DataFrame, path: str = "labels.sas") -> DataFrame:
    """Parse each `code = 'label'` line of a SAS label file into `format_name`, `code` and `label`.

    Duplicate codes within a format resolve to the last occurrence, identified by `line_no`.
    """
    format_header = empty_to_null(
        F.regexp_extract("line", _FORMAT_HEADER_PATTERN, 1)
    ).alias("format_name")
    label_lines_df = lines_df.filter(F.col("path") == path).select(
        "line_no", "line", format_header
    )
    filled_df = forward_fill(label_lines_df, "line_no", "format_name").filter(
        "format_name IS NOT NULL"
    )
    entries_df = filled_df.filter(F.col("line").rlike(_ENTRY_PATTERN)).select(
        "format_name",
        F.btrim(F.regexp_extract("line", _ENTRY_PATTERN, 1), F.lit("'")).alias("code"),
        F.replace(
            F.regexp_extract("line", _ENTRY_PATTERN, 2), F.lit("''"), F.lit("'")
        ).alias("label"),
        "line_no",
    )
    return get_latest_per_key(entries_df, ["format_name", "code"], ["line_no"])


def get_code_table(codes_df: DataFrame, format_name: str) -> DataFrame:
    """Return the `code` and `label` lookup table for one format."""
    return codes_df.filter(F.col("format_name") == format_name).select("code", "label")


def get_numeric_codes(codes_df: DataFrame, format_name: str) -> DataFrame:
    """Return a format's `code` and `label`, keyed by the `number` stored in arrival records.

    Numerically equal codes, such as `007` and `7`, are deduplicated.
    """
    numeric_df = codes_df.filter(F.col("format_name") == format_name).select(
        parse_digits("code").alias("number"), "code", "label", "line_no"
    )
    return get_latest_per_key(
        numeric_df.dropna(subset="number"), ["number"], ["line_no"]
    ).drop("line_no")


def store_code_tables(lines_df: DataFrame, lake_path: str) -> DataFrame:
    """Overwrite the lake's code tables from the packed label file, partitioned by format."""
    table = Table(lines_df.sparkSession, lake_path, CODES)
    table.replace(read_codes(lines_df))
    return table.read()


def ports(codes_df: DataFrame) -> DataFrame:
    """Return the ports of entry, splitting labels like `SEATTLE, WA` into city and state."""
    label = F.col("label")
    is_placeholder = label.rlike(rf"\A(?:{'|'.join(PLACEHOLDER_PORTS)})")
    city = F.trim(F.regexp_replace(label, r",[^,]*\z", ""))
    state = empty_to_null(F.regexp_extract(label, r", *([A-Z]{2})(?: [^,]*)?\z", 1))
    return (
        get_code_table(codes_df, PORTS)
        .withColumn("label", F.trim(label))
        .select(
            "code",
            "label",
            F.when(~is_placeholder, city).alias("city"),
            F.when(~is_placeholder, state).alias("state"),
            is_placeholder.alias("is_placeholder"),
        )
    )


def read_visa_types(
    lines_df: DataFrame, visa_classes: Sequence[str] = VISA_CLASSES
) -> DataFrame:
    """Return each `visatype` with the class and label from the first dictionary that defines it.

    Each class is read from `visas/<class>.csv`. Within a file, a code's last occurrence is kept.
    """
    entries_df = union_all(
        parse_csv_records(lines_df, f"visas/{name}.csv", ["visatype", "label"]).select(
            "visatype",
            F.lit(name).alias("visa_class"),
            "label",
            F.lit(-rank).alias("priority"),
            "line_no",
        )
        for rank, name in enumerate(visa_classes)
    )
    precedence_cols = ("priority", "line_no")
    return get_latest_per_key(entries_df, ["visatype"], precedence_cols).drop(
        *precedence_cols
    )
