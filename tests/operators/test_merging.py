from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.operators.merging import get_latest_per_key, filter_new_rows, upsert
from tests.support.frames import get_final_plan, make_dataframe, collect_sorted_tuples

SCHEMA = "id int, at int, name string"

ROWS = st.lists(
    st.tuples(
        st.none() | st.integers(0, 3),
        st.integers(0, 99),
        st.none() | st.text("ab", max_size=2),
    ),
    unique_by=lambda row: row[:2],
    max_size=15,
)


def test_get_latest_per_key_returns_entire_latest_row(spark):
    df = make_dataframe(
        spark, SCHEMA, [(1, 1, "old"), (1, 2, None), (1, None, "z"), (None, 1, "x")]
    )
    assert collect_sorted_tuples(get_latest_per_key(df, ["id"], ["at"])) == [
        (None, 1, "x"),
        (1, 2, None),
    ]


def test_upsert_overwrites_all_columns_and_applies_on_update_only_to_matches(spark):
    target_df = make_dataframe(spark, SCHEMA, [(1, 5, "kept"), (2, 5, "old")])
    batch_df = make_dataframe(spark, SCHEMA, [(2, 1, None), (3, 1, "new")])
    merged_df = upsert(target_df, batch_df, ["id"], on_update={"at": F.lit(9)})
    assert collect_sorted_tuples(merged_df) == [
        (1, 5, "kept"),
        (2, 9, None),
        (3, 1, "new"),
    ]


@given(ROWS, st.integers(0, 15))
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
def test_ordered_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, rows, split_index
):
    first_df = make_dataframe(spark, SCHEMA, rows[:split_index])
    second_df = make_dataframe(spark, SCHEMA, rows[split_index:])
    target_df = get_latest_per_key(first_df, ["id"], ["at"])
    for batch_df in (second_df, first_df):
        target_df = upsert(target_df, batch_df, ["id"], ["at"])
    latest_by_key = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}
    assert sorted(collect_sorted_tuples(target_df), key=repr) == sorted(
        latest_by_key.values(), key=repr
    )


def test_filter_new_rows_skips_existing_keys_including_null(spark):
    target_df = make_dataframe(spark, SCHEMA, [(1, 0, "a"), (None, 0, "b")])
    batch_df = make_dataframe(spark, SCHEMA, [(1, 1, "c"), (None, 1, "d"), (2, 1, "e")])
    assert collect_sorted_tuples(filter_new_rows(target_df, batch_df, ["id"])) == [
        (2, 1, "e")
    ]


def test_partial_upsert_preserves_other_columns(spark):
    target_df = make_dataframe(
        spark, SCHEMA, [(1, 5, "a"), (1, 6, "twin"), (2, 5, "b"), (None, 5, "c")]
    )
    batch_df = make_dataframe(
        spark, "id int, at int", [(1, None), (3, 7), (3, 8), (None, 9)]
    )
    merged_df = upsert(target_df, batch_df, ["id"], columns=["id", "at"])
    updated_rows = [(None, 9, "c"), (1, None, "a"), (1, None, "twin")]
    assert collect_sorted_tuples(merged_df) == [
        *updated_rows,
        (2, 5, "b"),
        (3, 8, None),
    ]


def test_upsert_merges_and_sorts_in_one_shuffle(spark):
    target_df = spark.range(0, 200, 2, 3).selectExpr("198 - id AS id", "'old' AS name")
    batch_df = spark.range(0, 200, 3, 3).selectExpr("id", "'new' AS name")
    merged_df = upsert(target_df, batch_df, ["id"], unique=True)
    assert get_final_plan(merged_df).count("Exchange") == 1
    assert merged_df.collect() == sorted(
        (
            dict(collect_sorted_tuples(target_df))
            | dict(collect_sorted_tuples(batch_df))
        ).items()
    )
