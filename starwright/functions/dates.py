"""Date and time functions. Timestamps are UTC `timestamp_ntz`, regardless of session time zone."""

from datetime import date, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column
from starwright.functions.numbers import truncate_to_integer
from starwright.functions.text import is_full_match

MILLIS_PER_SECOND = 1_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000

_UNIX_EPOCH = datetime(1970, 1, 1)
_SAS_EPOCH = date(1960, 1, 1)


class WeekdayNumbering(Enum):
    """Weekday numbering convention: the first day of the week and its index."""

    MONDAY_0 = "monday-0"
    SUNDAY_0 = "sunday-0"
    SUNDAY_1 = "sunday-1"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_millis(millis: ColumnOrName, step: int) -> Column:
    """Round epoch milliseconds down to a multiple of `step`."""
    return as_column(millis) - F.pmod(millis, F.lit(step))


def from_epoch_millis(millis: ColumnOrName, step: int = 1) -> Column:
    """Convert epoch milliseconds to a timestamp, rounding down to a multiple of `step` ms."""
    truncated_millis = as_column(millis) if step == 1 else truncate_millis(millis, step)
    return F.timestamp_add(
        "MILLISECOND", truncated_millis, timestamp_literal(_UNIX_EPOCH)
    )


def parse_zoned_timestamp(text: ColumnOrName, fmt: str) -> Column:
    """Parse a timestamp string with a zone offset to UTC; return null if it is invalid."""
    return _null_if_out_of_range(_to_utc_ntz(F.try_to_timestamp(text, F.lit(fmt))))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, assuming UTC if it has no offset."""
    value = as_column(text)
    has_offset = value.rlike(r":[\d.]+ ?[+-][\d:]+\z")
    converted_ts = _to_utc_ntz(value.try_cast("timestamp_ltz"))
    naive_ts = value.try_cast("timestamp_ntz")
    return F.when(has_offset, converted_ts).otherwise(naive_ts)


def from_sas_days(days: ColumnOrName) -> Column:
    """Convert a SAS date value (whole days since 1960-01-01) to a date."""
    whole_days = truncate_to_integer(days)
    in_range = whole_days.between(
        (date.min - _SAS_EPOCH).days, (date.max - _SAS_EPOCH).days
    )
    return F.date_add(F.lit(_SAS_EPOCH), F.when(in_range, whole_days))


def parse_quarter_date(text: ColumnOrName) -> Column:
    """Parse `Q<quarter><dd><yyyy>` as the quarter's first day plus `dd` days."""
    quarter, days, year = (
        F.substring(text, start, length).try_cast("int")
        for start, length in ((2, 1), (3, 2), (5, 4))
    )
    parsed_date = F.date_add(F.make_date(year, quarter * 3 - 2, F.lit(1)), days)
    # The negative lookaheads reject year 0 and dates that overflow year 9999.
    return F.when(
        is_full_match(text, r"(?!Q49[2-9]9999)Q[1-4]\d\d(?!0000)\d{4}"), parsed_date
    )


def parse_compact_date(text: ColumnOrName, fmt: str) -> Column:
    """Parse an eight-digit date, falling back to `parse_quarter_date`.

    `fmt` must consist of `yyyy`, `MM` and `dd`, in any order.
    """
    parts = (
        F.substring(text, fmt.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    # Casting an ISO string is several times faster than parsing with a format pattern.
    parsed_date = F.concat_ws("-", *parts).try_cast("date")
    is_compact = is_full_match(text, rf"(?!.{{{fmt.index('yyyy')}}}0000)\d{{8}}")
    return F.when(is_compact, parsed_date).otherwise(parse_quarter_date(text))


def date_key(day: ColumnOrName) -> Column:
    """Return the integer yyyyMMdd key for a date or timestamp."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def weekday(timestamp: ColumnOrName, numbering: WeekdayNumbering) -> Column:
    """Return the day of the week in the given numbering convention."""
    if numbering is WeekdayNumbering.MONDAY_0:
        return F.weekday(timestamp)
    if numbering is WeekdayNumbering.SUNDAY_0:
        return F.dayofweek(timestamp) - 1
    return F.dayofweek(timestamp)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day` (before, if negative)."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month_index + 1, 1)


def month_bounds(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the `first_day` and `last_day` of a timestamp's month and an `is_leap_year` flag."""
    february = F.add_months(F.trunc(timestamp, "year"), 1)
    return {
        "first_day": F.trunc(timestamp, "month"),
        "last_day": F.last_day(timestamp),
        "is_leap_year": F.dayofmonth(F.last_day(february)) == 29,
    }


def in_time_range(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Return `start <= timestamp < end` in a form that supports Parquet predicate pushdown."""
    value = as_column(timestamp)
    return (value >= timestamp_literal(start)) & (value < timestamp_literal(end))


def overdue_days(
    start: ColumnOrName, end: ColumnOrName, allowed_days: ColumnOrName
) -> Column:
    """Return the calendar days elapsed beyond `allowed_days`; 0 if on time or `end` is null."""
    return F.greatest(
        F.datediff(end, start).cast("bigint") - as_column(allowed_days), F.lit(0)
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(_UNIX_EPOCH)
    )


def _null_if_out_of_range(timestamp: Column) -> Column:
    return F.when(F.year(timestamp).between(date.min.year, date.max.year), timestamp)
