from datetime import date

from starwright.operators import cleaning, profiling
from tests.support.frames import make_dataframe, collect_sorted_tuples


def test_column_statistics_depend_on_data_type(spark):
    rows = [(1, "10", True, None), (3, "9", None, None), (5, None, None, None)]
    df = make_dataframe(
        spark, "`a.b` int, text string, flag boolean, void double", rows
    )
    assert collect_sorted_tuples(profiling.describe_columns(df)) == [
        ("a.b", 3, 3.0, 2.0, 1.0, 5.0, None, None),
        ("flag", 1, None, None, None, None, None, None),
        ("text", 2, None, None, None, None, "10", "9"),
        ("void", 0, None, None, None, None, None, None),
    ]


def test_column_is_sparse_only_above_null_threshold(spark):
    df = spark.range(1000).selectExpr(
        "double('NaN') AS nan",
        "if(id < 100, '', NULL) AS at",
        "if(id < 99, 1, NULL) AS over",
    )
    expected_profile = [
        ("over", 901, 90, True),
        ("at", 900, 90, False),
        ("nan", 0, 0, False),
    ]
    assert profiling.profile_nulls(df).collect() == expected_profile
    assert profiling.drop_sparse_columns(df).columns == ["nan", "at"]
    assert profiling.drop_sparse_columns(df.limit(0)).columns == df.columns


def test_cast_columns_nulls_invalid_values_without_dropping_rows(spark):
    rows = [
        ("12.0", str(2**60 + 1), 1.9, "2016-04-01"),
        ("n/a", "1e30", float("nan"), "soon"),
    ]
    df = make_dataframe(spark, "a string, b string, c double, d string", rows)
    typed_df = cleaning.cast_columns(
        df, {"a": "int", "b": "bigint", "c": "int", "d": "date"}
    )
    assert collect_sorted_tuples(typed_df) == [
        (None, None, None, None),
        (12, 2**60 + 1, 1, date(2016, 4, 1)),
    ]


def test_drop_missing_keys_removes_null_and_empty_keys(spark):
    df = make_dataframe(
        spark, "user string, session int", [("", 1), (None, 1), (" ", 0), ("7", None)]
    )
    assert collect_sorted_tuples(cleaning.drop_missing_keys(df, "user", "session")) == [
        (" ", 0)
    ]
