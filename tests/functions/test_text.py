from starwright.functions import keys, text
from tests.support.frames import (
    assert_expression_results,
    make_dataframe,
    collect_sorted_tuples,
)


def test_truncate_text_counts_characters_and_nulls_space_only_strings(spark):
    cases = {
        "": None,
        "   ": None,
        "\t": "\t",
        " a ": " a ",
        "😀😀😀😀": "😀😀😀",
        None: None,
    }
    assert_expression_results(spark, text.truncate_text("x", 3), "string", cases)


def test_capitalize_first_capitalizes_only_first_word(spark):
    assert_expression_results(
        spark,
        text.capitalize_first("x"),
        "string",
        {"mARY JO": "Mary jo", "é": "É", "": ""},
    )


def test_normalize_name_ignores_case_accents_whitespace_and_symbols(spark):
    cases = {
        "Björk!": "bjork",
        " A C/D C ": "acdc",
        "ＢＴＳ ²": "bts2",
        "Кино": "кино",
        "?!": "",
    }
    assert_expression_results(
        spark, text.normalize_name("x"), "string", cases | {None: None}
    )


def test_group_concat_sorts_and_skips_nulls(spark):
    df = make_dataframe(
        spark, "k int, x string", [(1, "b"), (1, "B"), (1, None), (1, "b"), (2, None)]
    )
    result_df = df.groupBy("k").agg(
        text.group_concat("x"), text.group_concat("x", "|", distinct=True)
    )
    assert collect_sorted_tuples(result_df) == [(1, "B, b, b", "B|b"), (2, None, None)]


def test_derived_keys_distinguish_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = make_dataframe(spark, "x string, y string", pairs)
    for key_fn in (keys.short_key, keys.digest_key):
        assert df.select(
            key_fn("x", "y").alias("key")
        ).dropna().distinct().count() == len(pairs)
