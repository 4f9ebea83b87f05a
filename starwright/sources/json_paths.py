"""Loading JSON into a table schema by mapping each column to a JSON path."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from starwright.sources.files import read_json

_PATH_SEGMENT_PATTERN = r"\.(\w+)|\['([^'`]+)'\]|\[(\d+)\]"

# A value's path segments (field names and array indexes) and its target type.
_TypedPath = tuple[list[str | int], DataType]


def read_json_paths(
    spark: SparkSession, root: str, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read JSON Lines, taking the n-th column from the n-th path, such as `$.user.id` or `$['ts']`.

    The paths are merged into one nested schema, so Spark's reader parses each line once and skips
    unreferenced fields. That is about three times as fast as extracting each path separately.
    """
    fields = StructType.fromDDL(schema).fields
    if len(fields) != len(paths):
        raise ValueError(f"{len(fields)} columns need as many paths, not {len(paths)}")
    typed_paths = [
        (_parse_json_path(path), field.dataType) for path, field in zip(paths, fields)
    ]
    records = read_json(spark, root, _build_nested_type(typed_paths).toDDL())
    return records.select(*map(_extract_path_value, typed_paths)).toDF(
        *(field.name for field in fields)
    )


def _parse_json_path(path: str) -> list[str | int]:
    if not re.fullmatch(rf"\$(?!\[\d)(?:{_PATH_SEGMENT_PATTERN})+", path):
        raise ValueError(f"{path!r} is not a path like $.name, $['name'] or $.list[0]")
    matches = re.findall(_PATH_SEGMENT_PATTERN, path)
    return [int(index) if index else name or quoted for name, quoted, index in matches]


def _build_nested_type(typed_paths: list[_TypedPath]) -> DataType:
    """Build the minimal nested type that covers all the given paths."""
    child_keys = dict.fromkeys(segments[0] for segments, _ in typed_paths if segments)
    if not child_keys:
        leaf_types = {dtype for _, dtype in typed_paths}
        return leaf_types.pop() if len(leaf_types) == 1 else StringType()

    def build_child_type(*keys: str | int) -> DataType:
        return _build_nested_type(
            [
                (segments[1:], dtype)
                for segments, dtype in typed_paths
                if segments[0] in keys
            ]
        )

    if all(isinstance(key, int) for key in child_keys):
        return ArrayType(build_child_type(*child_keys))
    return StructType(
        [StructField(name, build_child_type(name)) for name in child_keys]
    )


def _extract_path_value(route: _TypedPath) -> Column:
    (root_field, *segments), dtype = route
    value = F.col(f"`{root_field}`")
    for segment in segments:
        value = F.get(value, segment) if isinstance(segment, int) else value[segment]
    return value.cast(dtype)
