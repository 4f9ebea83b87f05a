import os
from datetime import date

import pytest

from starwright.operators.skew import build_hot_key_condition
from starwright.sources import catalog
from starwright.sources.jdbc import URL_SETTING, Database, import_tables
from starwright.sources.tables import Table, TableSpec
from starwright.sources.versioned import VersionedTable
from tests.support.frames import (
    make_dataframe,
    read_rows_by_file,
    collect_sorted_tuples,
)


def test_register_lake_exposes_directories_as_sql_tables(spark, warehouse):
    df = make_dataframe(spark, "code string, n int", [("007", 1), ("1", 2)])
    partitioned_table = Table(
        spark, warehouse, TableSpec.of("noted", df, partition_by=("code",))
    )
    partitioned_table.append(df)
    Table(spark, warehouse, TableSpec.of("void", df, partition_by=("code",))).create()
    versioned_table = VersionedTable(
        spark, warehouse, TableSpec.of("merged", df, key=("n",))
    )
    versioned_table.upsert(df)
    df.write.partitionBy("n").parquet(f"{warehouse}/foreign")
    df.write.csv(f"{warehouse}/not_parquet")

    assert catalog.register_lake(spark, warehouse, "pond") == [
        "foreign",
        "merged",
        "noted",
        "void",
    ]
    assert collect_sorted_tuples(spark.sql("SELECT code, n FROM pond.noted")) == [
        ("007", 1),
        ("1", 2),
    ]

    new_df = make_dataframe(spark, "code string, n int", [(None, 3)])
    partitioned_table.append(new_df)
    versioned_table.upsert(new_df)
    columns_df = catalog.list_columns(
        spark, "pond", catalog.register_lake(spark, warehouse, "pond")
    )
    assert collect_sorted_tuples(columns_df) == [
        (table, column, data_type, row_count)
        for table, row_count in (
            ("foreign", 2),
            ("merged", 3),
            ("noted", 3),
            ("void", 0),
        )
        for column, data_type in (("code", "string"), ("n", "int"))
    ]


def test_resolves_relative_root_with_special_characters(spark, tmp_path):
    root = os.path.relpath(tmp_path / "Ann's lake 100%")
    spark.range(3).write.parquet(f"{root}/numbers")
    catalog.register_lake(spark, root, "nearby")
    catalog.write_colocated(
        spark.range(2), "nearby.pairs", f"{root}/pairs", "id", ["id"], 2
    )
    assert spark.table("nearby.numbers").count() == 3
    assert (
        spark.table("nearby.pairs").count()
        == spark.read.parquet(f"{root}/pairs").count()
        == 2
    )


def test_hot_bucket_write_is_distributed_across_tasks(spark, warehouse):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS part", "id"
    )
    is_hot = build_hot_key_condition(df, ["part"])
    catalog.write_colocated(
        df, "default.lines", f"{warehouse}/lines", "part", ["id"], 8, is_hot
    )
    assert max(map(len, read_rows_by_file(warehouse, "id"))) < 15_000
    part_counts = spark.table("default.lines").groupBy("part").count()
    assert collect_sorted_tuples(part_counts.filter("count > 1")) == [(7, 30_001)]


def test_register_lake_never_drops_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable("default.precious")
    spark.range(1).write.parquet(f"{warehouse}/precious")
    with pytest.raises(ValueError, match="not external"):
        catalog.register_lake(spark, warehouse, "default")
    assert spark.table("default.precious").count() == 3


def test_jdbc_table_is_replaced_and_read_in_parallel(spark):
    spec = TableSpec("notes", "id string, text string, n int", key=("id",))
    rows = [("a", "", 1), ("b", None, None), ("c", 'it\'s "long" 😀 ' * 9000, -1)]
    rows += [(f"d{i}", "x", i) for i in range(100, 900)]
    database = Database.of_session(spark, connections=4)
    database.replace(spec, make_dataframe(spark, spec.columns, [("old", "x", 0)]))
    database.replace(spec, make_dataframe(spark, spec.columns, rows))
    stored_df = database.read(spark, "notes", split_by="id")
    assert collect_sorted_tuples(stored_df) == rows
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert spark.read.jdbc(database.url, "notes").columns == ["id", "text", "n"]


@pytest.mark.parametrize("key", [None, "CODE", "n", "day"])
def test_imports_third_party_table_with_any_partition_column(spark, warehouse, key):
    codes = [
        None,
        "",
        " ",
        "it's",
        "a ",
        "a",
        "ab😀",
        "a😀",
        "\\%",
        *map(hex, range(300)),
    ]
    rows = [
        (code, n or None, date(2020, 1, 1 + n % 28)) for n, code in enumerate(codes)
    ]
    df = make_dataframe(spark, "code string, n int, day date", rows)
    database = Database.of_session(spark, connections=3)
    writer = df.filter("code IS NOT NULL").write.option(
        "createTableColumnTypes", "code VARCHAR(9)"
    )
    writer.jdbc(database.url, "theirs", "overwrite")
    df.filter("code IS NULL").drop("code").write.jdbc(database.url, "theirs", "append")
    imported_tables = import_tables(spark, database, {"theirs": key}, warehouse)
    assert collect_sorted_tuples(imported_tables["theirs"]) == collect_sorted_tuples(df)


def test_jdbc_url_is_read_from_session_config(spark, settings):
    # Placeholder URL; no connection is opened.
    settings({URL_SETTING: "jdbc:postgresql://db.example/music"})
    assert Database.of_session(spark).url == "jdbc:postgresql://db.example/music"
