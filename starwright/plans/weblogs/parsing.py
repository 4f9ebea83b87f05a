"""The Common Log Format: `host ident user [28/Jun/2019:08:14:30 -0400] "GET /a HTTP/1.0" 200 61`"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column
from starwright.functions.dates import parse_zoned_timestamp
from starwright.functions.numbers import parse_digits

# Matches the start of a valid line. The protocol and its leading space form one optional group;
# otherwise a truncated line with a long path causes quadratic backtracking.
LINE_PATTERN = r'(\S+) (\S+) (\S+) \[([\w:/]+)\s([+-]\d{4})\] "(\S+) (\S+)(?:\s+(\S*))?" (\d{3}) (\S+)'
FIELDS = (
    "host",
    "client_identd",
    "user_id",
    "local_time",
    "offset",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
)
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Combined Log Format fields in order, and a pattern for one bracketed, quoted or unquoted field.
COMBINED_FIELDS = (
    "host",
    "client_identd",
    "user_id",
    "date_time",
    "request",
    "response_code",
    "content_size",
    "referrer",
    "user_agent",
)
_TOKEN_PATTERN = re.compile(r' *+(?:\[([^\]]*)\]|"([^"]*)"|([^ \["][^ ]*))')


def _extract_fields(line: ColumnOrName, fields: tuple[str, ...]) -> Column:
    """Extract `fields` as strings with one regex match. All are empty if the line is invalid."""
    replacement = "\n".join(f"${FIELDS.index(field) + 1}" for field in fields)
    return F.split(
        F.regexp_replace(line, rf"(?s)\A(?:{LINE_PATTERN})?.*", replacement), "\n"
    )


def parse_valid_requests(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the requested fields of valid lines as string columns."""
    # The method is never empty in a valid line. Filtering inside the array prevents Spark from
    # evaluating the regex a second time for the filter.
    valid_matches = F.filter(
        F.array(_extract_fields("line", ("method", *fields))),
        lambda values: values[0] != "",
    )
    parsed = lines.select(F.explode(valid_matches).alias("found"))
    return parsed.select(
        *(parsed.found[index].alias(name) for index, name in enumerate(fields, 1))
    )


def split_combined_line(line: str | None) -> dict[str, str]:
    """Split a Combined Log Format line into fields, tolerating malformed or extended lines.

    Values are not validated. Parsing stops at an unclosed bracket or quote.
    """
    values, position = [], 0
    while len(values) < len(COMBINED_FIELDS) and (
        token := _TOKEN_PATTERN.match(line or "", position)
    ):
        values.append(token[token.lastindex])
        position = token.end()
    return dict(zip(COMBINED_FIELDS, values))


def parse_with(
    lines: DataFrame, parser: Callable[[Column], Column], *fields: str
) -> DataFrame:
    """Return each `line` with a column per requested field and the parsed field count as `fields`.

    `parser` maps the line column to a map of fields, or to null to skip the line. To use a Python
    parser, wrap it with `make_python_udf`.
    """
    field_map = F.explode(F.array_compact(F.array(parser(F.col("line"))))).alias(
        "found"
    )
    columns = (F.try_element_at("found", F.lit(name)).alias(name) for name in fields)
    return lines.select("line", field_map).select(
        "line", *columns, F.size("found").alias("fields")
    )


def parse_custom_requests(
    lines: DataFrame, parser: Callable[[Column], Column], *fields: str
) -> DataFrame:
    """Parse lines in a custom format and return only the requested fields. See `parse_with`."""
    return parse_with(lines, parser, *fields).select(*fields)


def content_size(raw_size: ColumnOrName) -> Column:
    """Parse a response size in bytes, returning 0 for `-` and null for other non-numeric values."""
    return F.when(as_column(raw_size) == "-", 0).otherwise(parse_digits(raw_size))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into a typed row. Invalid lines get null fields and a `rejected_line`."""
    parsed = lines.select("line", _extract_fields("line", FIELDS).alias("found"))
    is_valid = F.col("found")[0] != ""
    raw_fields = {
        name: F.when(is_valid, F.col("found")[index])
        for index, name in enumerate(FIELDS)
    }
    raw_timestamp = F.concat(raw_fields["local_time"], F.lit(" "), raw_fields["offset"])
    return parsed.select(
        *(
            raw_fields[name].alias(name)
            for name in ("host", "client_identd", "user_id")
        ),
        parse_zoned_timestamp(raw_timestamp, TIMESTAMP_FORMAT).alias("request_time"),
        *(raw_fields[name].alias(name) for name in ("method", "endpoint", "protocol")),
        raw_fields["response_code"].try_cast("int").alias("response_code"),
        content_size(raw_fields["content_size"]).alias("content_size"),
        F.when(~is_valid, F.col("line")).alias("rejected_line"),
    )
