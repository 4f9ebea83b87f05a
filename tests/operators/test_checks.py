import pytest
from pyspark.sql import functions as F

from starwright.operators import checks
from starwright.operators.checks import ForeignKey, QualityError, SqlCheck
from tests.support.frames import make_dataframe, collect_sorted_tuples


def test_sql_checks_compare_entire_first_row(spark):
    report = checks.check_queries(
        spark,
        [
            SqlCheck("equal", "SELECT 2, 'a', NULL", [2, "a", None]),
            SqlCheck("first", "SELECT id FROM range(5) ORDER BY id DESC", [4]),
            SqlCheck("more", "SELECT 3", [1], at_least=True),
            SqlCheck("no row", "SELECT 1 WHERE false", [None]),
            SqlCheck("too wide", "SELECT 1, 1", [1]),
            SqlCheck("unequal", "SELECT 2, 'b'", [2, "a"]),
        ],
    )
    assert collect_sorted_tuples(report.filter("passed"), "check_name") == [
        ("equal",),
        ("first",),
        ("more",),
    ]
    with pytest.raises(QualityError, match="3 check") as exc_info:
        checks.enforce_checks(report)
    assert ("unequal", ["2", "b"], ["2", "a"], False) in exc_info.value.failures
    checks.enforce_checks(report.filter("passed"))


def test_rejects_missing_checks_or_expected_counts(spark):
    with pytest.raises(ValueError, match="At least one"):
        checks.check_queries(spark, [])
    for expected in ({}, {"misspelt": 1}):
        with pytest.raises(ValueError, match="expected counts"):
            checks.check_row_counts({"plays": spark.range(1)}, expected)


def test_row_counts(spark):
    tables = {"full": spark.range(3), "void": spark.range(0)}
    assert collect_sorted_tuples(checks.check_has_rows(tables)) == [
        ("full", 3, True),
        ("void", 0, False),
    ]
    report = checks.check_row_counts(tables, {"full": 2**40, "void": 0})
    assert collect_sorted_tuples(report) == [
        ("full", 3, 2**40, False),
        ("void", 0, 0, True),
    ]


def test_primary_key_check_counts_nulls_and_duplicates_separately(spark):
    rows = [(1, 1, "x"), (1, 1, None), (1, 2, None), (None, 1, "x"), (None, 1, "x")]
    df = make_dataframe(spark, "a int, b int, note string", rows)
    assert collect_sorted_tuples(checks.check_primary_key("t", df, ["a", "b"])) == [
        ("t", 5, 2, 1, False)
    ]
    note_required_report = checks.check_primary_key(
        "t", df, ["a", "b"], required=["note"]
    )
    assert collect_sorted_tuples(note_required_report) == [("t", 5, 4, 1, False)]
    assert collect_sorted_tuples(checks.check_primary_key("t", df.limit(0), ["a"])) == [
        ("t", 0, 0, 0, True)
    ]


def test_null_foreign_keys_pass(spark):
    child_df = make_dataframe(spark, "ref int", [(1,), (2,), (2,), (None,)])
    parent_df = make_dataframe(spark, "id int", [(1,), (1,), (None,)])
    report = checks.check_foreign_keys(
        [ForeignKey("c.ref", child_df, "ref", parent_df, "id")]
    )
    assert collect_sorted_tuples(report) == [("c.ref", 2, 1, False)]


def test_star_schema_key_uniqueness_and_referential_integrity(spark):
    tables = {
        "days": make_dataframe(spark, "day_key int", [(1,), (2,)]),
        "people": make_dataframe(spark, "person_key bigint", [(1,), (1,), (None,)]),
        "shops": make_dataframe(spark, "shop_key int", [(9,)]),
        "fact": make_dataframe(
            spark, "start int, end int, who bigint", [(1, 9, 1), (2, None, 1)]
        ),
    }
    primary_keys = {"days": "day_key", "people": "person_key", "shops": "shop_key"}
    foreign_keys = {"fact": {"start": "days", "end": "days", "who": "people"}}
    assert collect_sorted_tuples(
        checks.check_star_keys(tables, primary_keys, foreign_keys)
    ) == [
        ("days", 0, 1, False),
        ("people", 2, 0, False),
        ("shops", 0, 0, True),
    ]


def test_domain_check_treats_null_predicate_as_violation(spark):
    df = make_dataframe(spark, "x string", [("1",), ("-1",), ("n/a",), (None,)])
    report = checks.check_domains("t", df, {"x": F.col("x").try_cast("int") > 0})
    assert collect_sorted_tuples(report) == [("t.x", 3, 2, False)]
