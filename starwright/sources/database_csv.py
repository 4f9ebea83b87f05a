"""Database CSV exports, where nulls differ from empty strings and arrays are `{a,"b c",NULL}`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from starwright.sources.files import csv_tree_options

# Spark reads any field equal to `nullValue` as null, quoted or not. Use a pair of Unicode
# noncharacters, which do not occur in real text.
_SENTINEL = "\ufffe\uffff"

_ARRAY_ELEMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^\s{},"\\]++'
_ARRAY_PATTERN = (
    rf"\A\{{(?:(?:{_ARRAY_ELEMENT_PATTERN})(?:,(?:{_ARRAY_ELEMENT_PATTERN}))*+)?\}}\z"
)


def read_database_csv(
    spark: SparkSession, path: str, schema: str, line_end: str = "\n"
) -> DataFrame:
    """Read headerless CSV exports and cast them to `schema`, failing on any invalid value.

    `line_end` is explicit because Spark could otherwise infer it from a line break embedded in the
    first record and then alter such breaks in all values.
    """
    target_schema = StructType.fromDDL(schema)
    lossless_options = {"nullValue": _SENTINEL, "emptyValue": "", "lineSep": line_end}
    options = csv_tree_options(header=False) | lossless_options
    string_schema = ", ".join(f"`{name}` string" for name in target_schema.names)
    raw_df = spark.read.options(**options).csv(path, string_schema)
    return raw_df.select(
        *(_typed(raw_df[c.name], c.dataType).alias(c.name) for c in target_schema)
    )


def _typed(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.regexp_extract_all(text, F.lit(_ARRAY_ELEMENT_PATTERN), 0)
        parsed = F.transform(
            elements, lambda x: _typed(_unquote_element(x), data_type.elementType)
        )
        value = F.when(text.rlike(_ARRAY_PATTERN), parsed)
    else:
        value = text.try_cast(data_type)
    error_message = F.format_string(
        f"'%s' is not of type {data_type.simpleString()}", text
    )
    return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(error_message)))


def _unquote_element(element: Column) -> Column:
    unquoted = F.regexp_replace(
        F.substring(element, 2, F.length(element) - 2), r"(?s)\\(.)", "$1"
    )
    return F.when(element.startswith('"'), unquoted).when(
        F.upper(element) != "NULL", element
    )
