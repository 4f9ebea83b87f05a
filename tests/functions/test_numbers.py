from pyspark.sql import functions as F

from starwright.functions import numbers
from tests.support.frames import assert_expression_results

NAN, INFINITY = float("nan"), float("inf")


def test_parse_digits_accepts_only_ascii_digits(spark):
    valid = {"7": 7, "007": 7, "9" * 18: int("9" * 18)}
    invalid = dict.fromkeys(["", " 7", "7\n", "+7", "-7", "7.0", "٧", "1" * 19, None])
    assert_expression_results(
        spark, numbers.parse_digits("x"), "string", valid | invalid
    )


def test_parse_number_rejects_java_specific_literals(spark):
    valid = {"12": 12.0, "-.5": -0.5, "3.": 3.0, " 1e2 ": 100.0}
    invalid = dict.fromkeys(
        ["n/a", "NaN", "Infinity", "12f", "0x1p3", "1e999", "1,5", "", None]
    )
    assert_expression_results(
        spark, numbers.parse_number("x"), "string", valid | invalid
    )


def test_truncate_to_integer_drops_fraction_and_returns_null_on_overflow(spark):
    cases = {
        12.9: 12,
        -12.9: -12,
        2.0**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        NAN: None,
        None: None,
    }
    assert_expression_results(spark, numbers.truncate_to_integer("x"), "double", cases)
    bigint_cases = {
        2.0**40: 2**40,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -INFINITY: None,
    }
    assert_expression_results(
        spark, numbers.truncate_to_integer("x", "bigint"), "double", bigint_cases
    )


def test_is_whole_accepts_only_finite_integers(spark):
    cases = {
        3.0: True,
        1e300: True,
        3.5: False,
        NAN: False,
        INFINITY: False,
        None: None,
    }
    assert_expression_results(spark, numbers.is_whole("x"), "double", cases)


def test_round_half_up_rounds_ties_away_from_zero(spark):
    cases = {
        0.5: 1.0,
        2.5: 3.0,
        -2.5: -3.0,
        0.49999999999999994: 0.0,
        INFINITY: INFINITY,
    }
    assert_expression_results(spark, numbers.round_half_up("x"), "double", cases)
    eighths_df = spark.range(-2000, 2000).select((F.col("id") / 8).alias("x"))
    assert eighths_df.filter(numbers.round_half_up("x") != F.round("x")).isEmpty()
