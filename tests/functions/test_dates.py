from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starwright.functions import dates
from starwright.functions.dates import WeekdayNumbering
from tests.support.frames import assert_expression_results


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_from_epoch_millis_returns_utc(spark):
    exact = {1541105830796: datetime(2018, 11, 1, 20, 57, 10, 796000), None: None}
    assert_expression_results(spark, dates.from_epoch_millis("x"), "bigint", exact)
    truncated = {
        1552185000999: datetime(2019, 3, 10, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_expression_results(
        spark,
        dates.from_epoch_millis("x", dates.MILLIS_PER_SECOND),
        "bigint",
        truncated,
    )


def test_from_sas_days_uses_1960_epoch(spark):
    valid = {
        20545.0: date(2016, 4, 1),
        20545.9: date(2016, 4, 1),
        -0.9: date(1960, 1, 1),
    }
    boundaries = {
        2936549.0: date.max,
        2936550.0: None,
        -715509.0: date.min,
        -715510.0: None,
    }
    invalid = dict.fromkeys([float("nan"), 1e18, 2.0**31 - 1, None])
    assert_expression_results(
        spark, dates.from_sas_days("x"), "double", valid | boundaries | invalid
    )


def test_parse_compact_date_requires_valid_date_or_quarter(spark):
    well_formed = {
        "10292016": date(2016, 10, 29),
        "02292016": date(2016, 2, 29),
        "Q4142016": date(2016, 10, 15),
        "Q1002016": date(2016, 1, 1),
        "Q4992016": date(2017, 1, 8),
        "Q4919999": date.max,
        "Q4929999": None,
    }
    invalid = [
        "D/S",
        "02302016",
        "1012016",
        " 10292016",
        "01010000",
        "Q5012016",
        "Q12016",
        "",
        None,
    ]
    cases = well_formed | dict.fromkeys(invalid)
    assert_expression_results(
        spark, dates.parse_compact_date("x", "MMddyyyy"), "string", cases
    )


def test_parse_zoned_timestamp_converts_to_utc(spark):
    cases = {
        "28/jun/2019:22:14:30 -0400": datetime(2019, 6, 29, 2, 14, 30),
        "31/Jun/2019:08:14:30 -0400": None,
        "28/Jun/2019:24:00:00 +0000": None,
        "01/Jan/0001:00:00:00 +0100": None,
    }
    assert_expression_results(
        spark,
        dates.parse_zoned_timestamp("x", "dd/MMM/yyyy:HH:mm:ss Z"),
        "string",
        cases,
    )


def test_parse_iso_timestamp_applies_offset_or_defaults_to_utc(spark):
    cases = {
        "2017-03-12T02:30:00.000001": datetime(2017, 3, 12, 2, 30, 0, 1),
        "2017-01-31 23:40:19.5-05": datetime(2017, 2, 1, 4, 40, 19, 500000),
        "2017-01-31T23:40:19+01:00": datetime(2017, 1, 31, 22, 40, 19),
        "2017-01-31T23:40:19Z": datetime(2017, 1, 31, 23, 40, 19),
        "2017-01-31": datetime(2017, 1, 31),
        "soon": None,
    }
    assert_expression_results(spark, dates.parse_iso_timestamp("x"), "string", cases)


@pytest.mark.parametrize(
    ("numbering", "sunday", "monday"),
    [
        (WeekdayNumbering.MONDAY_0, 6, 0),
        (WeekdayNumbering.SUNDAY_0, 0, 1),
        (WeekdayNumbering.SUNDAY_1, 1, 2),
    ],
)
def test_weekday_numberings(spark, numbering, sunday, monday):
    cases = {date(2018, 11, 25): sunday, date(2018, 11, 26): monday}
    assert_expression_results(spark, dates.weekday("x", numbering), "date", cases)


def test_overdue_days_counts_calendar_days(spark):
    rented_at = dates.timestamp_literal(datetime(2017, 1, 1, 23, 59))
    cases = {
        datetime(2017, 1, 5): 1,
        datetime(2017, 1, 4, 23): 0,
        datetime(2016, 1, 1): 0,
        None: 0,
    }
    assert_expression_results(
        spark, dates.overdue_days(rented_at, "x", F.lit(3)), "timestamp_ntz", cases
    )


def test_month_bounds_handles_leap_years(spark):
    cases = {
        date(2016, 2, 3): (date(2016, 2, 1), date(2016, 2, 29), True),
        date(1900, 2, 28): (date(1900, 2, 1), date(1900, 2, 28), False),
        date(2000, 12, 31): (date(2000, 12, 1), date(2000, 12, 31), True),
    }
    assert_expression_results(
        spark, F.struct(*dates.month_bounds("x").values()), "date", cases
    )


def test_month_start_crosses_year_boundaries():
    assert dates.month_start(date(2018, 2, 28), -3) == date(2017, 11, 1)
    assert dates.month_start(date(2018, 12, 31), 1) == date(2019, 1, 1)
