from dataclasses import replace
from itertools import groupby

import pytest

from starwright.sources.keyed import KeyedSpec, KeyedTable
from tests.support.frames import (
    get_final_plan,
    make_dataframe,
    read_rows_by_file,
    collect_sorted_tuples,
)

ALBUMS = KeyedSpec(
    "albums", "year bigint, artist string, album string", ("year",), ("artist", "album")
)


@pytest.fixture
def writes(spark):
    albums = [(1965, "B", "Two", 1), (1970, "B", "Late", 2), (1965, "B", "One", 3)]
    albums += [(1965, "A", "Zed", 4), (1965, "B", "Two", 5)]
    return make_dataframe(
        spark, "year int, artist string, album string, written int", albums
    )


def test_non_unique_key_keeps_only_latest_write(spark, warehouse, writes):
    table = KeyedTable(spark, warehouse, replace(ALBUMS, sort_by=()))
    table.replace(writes, ("written",))
    assert collect_sorted_tuples(table.read()) == [
        (1965, "B", "Two"),
        (1970, "B", "Late"),
    ]


def test_lookup_takes_partition_key_and_sort_key_prefix(
    spark, settings, warehouse, writes
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    table = KeyedTable(spark, warehouse, ALBUMS)
    table.replace(writes, ("written",))
    assert [row.album for row in table.lookup(year=1965).collect()] == [
        "Zed",
        "One",
        "Two",
    ]
    assert [row.album for row in table.lookup(artist="B", year=1965).collect()] == [
        "One",
        "Two",
    ]
    assert "EqualTo(group_hash," in get_final_plan(table.lookup(year=1970))
    for invalid_key in (
        {},
        {"artist": "B"},
        {"year": 1965, "album": "One"},
        {"year": 1965, "city": "X"},
    ):
        with pytest.raises(ValueError, match="lookup"):
            table.lookup(**invalid_key)


def test_rows_are_clustered_by_partition_key_and_sorted(spark, settings, warehouse):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS year", "string(id) AS artist", "'' AS album"
    )
    KeyedTable(spark, warehouse, ALBUMS).replace(df, ())
    rows_by_file = read_rows_by_file(warehouse, "year", "artist")
    stored_rows = [row for file_rows in rows_by_file for row in file_rows]
    groups = [list(group) for _, group in groupby(stored_rows, key=lambda row: row[0])]
    assert len(groups) == 40 and all(group == sorted(group) for group in groups)
    assert max(map(len, rows_by_file)) < 300


def test_lookup_skips_files_for_other_partition_keys(spark, settings, warehouse):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(8000).selectExpr(
        "id % 2000 AS year", "string(id) AS artist", "'' AS album"
    )
    table = KeyedTable(spark, warehouse, ALBUMS)
    table.replace(df, ())
    result_df = table.lookup(year=7)
    assert len(result_df.collect()) == 4
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 8000 / 3
