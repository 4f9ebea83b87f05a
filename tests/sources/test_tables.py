from dataclasses import replace
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from starwright.runtime import filesystem
from starwright.sources import versioned
from starwright.sources.tables import TABLE_METADATA_FILE, Table, TableSpec, read_folder
from starwright.sources.versioned import VersionedTable, read_current
from starwright.sources.warehouse import Warehouse
from tests.support.frames import (
    inject_failure,
    make_dataframe,
    read_rows_by_file,
    collect_sorted_tuples,
)

UNPARTITIONED_SPEC = TableSpec("things", "month int, id bigint", key=("id",))
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, partition_by=("month",))


@pytest.fixture
def things(spark):
    return lambda *rows: make_dataframe(spark, UNPARTITIONED_SPEC.columns, list(rows))


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_append_replace_and_reset(spark, settings, warehouse, things, spec):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = Table(spark, warehouse, spec)
    table.create()
    assert table.read().isEmpty()
    table.append(things((1, 1)))
    table.append(things((1, 1)).select("id", "month"))
    table.create()
    assert collect_sorted_tuples(table.read()) == [(1, 1), (1, 1)]
    table.replace(things((None, 2)))
    assert collect_sorted_tuples(read_folder(spark, table.path)) == [(None, 2)]
    table.reset()
    assert table.read().isEmpty()
    assert read_folder(spark, table.path).schema == spec.schema


def test_replace_partitions_overwrites_only_partitions_in_batch(
    spark, warehouse, things
):
    table = Table(spark, warehouse, PARTITIONED_SPEC)
    table.append(things((1, 1), (2, 2)))
    table.replace_partitions(things((2, 3)))
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 3)]


def test_insert_missing_adds_only_missing_rows(spark, warehouse, things):
    table = Table(spark, warehouse, PARTITIONED_SPEC)
    table.insert_missing(things((1, 1), (None, 2), (7, 7)))
    batch = things((1, 1), (1, 1), (None, 2), (None, 3), (2, 4))
    table.insert_missing(batch)
    table.insert_missing(things())
    assert collect_sorted_tuples(table.read()) == [
        (None, 2),
        (None, 3),
        (1, 1),
        (1, 1),
        (2, 4),
        (7, 7),
    ]
    assert (7, 7) not in collect_sorted_tuples(table.read_partitions_of(batch))


def test_insert_missing_deduplicates_batch_by_key(spark, warehouse, things):
    table = Table(spark, warehouse, UNPARTITIONED_SPEC)
    table.insert_missing(things((1, 1), (2, 1)), ["id"])
    table.insert_missing(things((3, 1), (3, 2), (4, 2)), ["id"])
    assert collect_sorted_tuples(table.read()) == [(2, 1), (4, 2)]


def test_append_delivery_is_idempotent_and_keeps_cross_batch_duplicates(
    spark, monkeypatch, warehouse, things
):
    table = Table(spark, warehouse, UNPARTITIONED_SPEC)
    table.append_delivery(things((1, 1)), "monday")
    tuesday_batch = spark.range(1, 4, numPartitions=3).selectExpr("1 AS month", "id")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.append_delivery(inject_failure(tuesday_batch, "id", 3), "tuesday")
    fail_on_second_move = Mock(wraps=filesystem.move, side_effect=[DEFAULT, OSError])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", fail_on_second_move)
        table.append_delivery(tuesday_batch, "tuesday")
    for _ in range(2):
        table.append_delivery(tuesday_batch, "tuesday")
    assert collect_sorted_tuples(read_folder(spark, table.path)) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_append_does_not_commit_output_of_killed_job(spark, warehouse, things):
    table = Table(spark, warehouse, PARTITIONED_SPEC)
    orphaned_task_path = f"{table.path}/_temporary/0/task_202701010000_0001_m_000000"
    things((1, 1)).write.partitionBy("month").parquet(orphaned_task_path)
    table.insert_missing(things((1, 1)))
    assert collect_sorted_tuples(table.read()) == [(1, 1)]


def test_sort_by_orders_rows_across_files(spark, settings, warehouse):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = Table(spark, warehouse, replace(UNPARTITIONED_SPEC, sort_by=("id",)))
    table.replace(spark.range(500).selectExpr("1 AS month", "id * 7 % 500 AS id"))
    rows_by_file = read_rows_by_file(table.path, "id")
    assert len(rows_by_file) > 1
    assert [row_id for rows in rows_by_file for (row_id,) in rows] == list(range(500))


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_rejects_table_name_resolving_to_or_outside_root(spark, warehouse, name):
    with pytest.raises(ValueError, match="folder"):
        Table(spark, warehouse, replace(UNPARTITIONED_SPEC, name=name))


def test_reset_refuses_to_overwrite_unmanaged_files(spark, warehouse, things):
    unmanaged_file = Path(warehouse, "things/thesis.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("only copy")
    with pytest.raises(FileExistsError, match="did not write"):
        Table(spark, warehouse, UNPARTITIONED_SPEC).reset()
    assert unmanaged_file.read_text() == "only copy"


def test_overwrite_interrupted_before_metadata_write_can_be_retried(
    spark, warehouse, things
):
    table = Table(spark, warehouse, UNPARTITIONED_SPEC)
    table.replace(things((1, 1)))
    Path(table.path, TABLE_METADATA_FILE).unlink()
    table.replace(things((2, 2)))
    assert collect_sorted_tuples(table.read()) == [(2, 2)]


def test_warehouse_resets_only_its_own_tables(spark, warehouse, things):
    other_table = Table(spark, warehouse, replace(UNPARTITIONED_SPEC, name="other"))
    other_table.append(things((1, 1)))
    tables = Warehouse(spark, warehouse, [UNPARTITIONED_SPEC])
    tables.append(things=things((1, 1)))
    tables.reset()
    assert tables.read()["things"].isEmpty()
    assert other_table.read().count() == 1


def test_failed_write_preserves_previous_version(spark, warehouse, things):
    table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    assert table.read().isEmpty()
    table.upsert(things((1, 1)))
    batch = spark.range(1, 4).selectExpr("2 AS month", "id")
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(inject_failure(batch, "id", 3))
    # Simulate a version that was fully written but never committed.
    batch.write.parquet(f"{table.path}/v0000000009")

    reopened_table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    assert collect_sorted_tuples(reopened_table.read()) == [(1, 1)]
    reopened_table.upsert(batch)
    assert collect_sorted_tuples(reopened_table.read()) == [(2, 1), (2, 2), (2, 3)]


def test_run_cleans_up_only_its_own_versions(spark, warehouse, things):
    VersionedTable(spark, warehouse, UNPARTITIONED_SPEC).upsert(things((1, 0)))
    table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    for month in range(1, 4):
        table.upsert(things(*((month, key) for key in range(month + 1))))
    assert table.read().count() == 4
    assert [Path(path).name for path in table.outdated_versions()] == [
        "v0000000001",
        "v0000000003",
    ]
    table.reset()
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="no key"):
        VersionedTable(spark, warehouse, replace(UNPARTITIONED_SPEC, key=())).upsert(
            things()
        )


def test_small_upsert_rewrites_only_affected_files(spark, settings, warehouse, things):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    table.upsert(spark.range(800).selectExpr("1 AS month", "id"))
    initial_files = set(table.read().inputFiles())
    for month in (2, 3, 4):
        table.upsert(things((month, 5), (month, 1000 + month)))
    assert (
        len(initial_files) == 8
        and len(initial_files & set(table.read().inputFiles())) == 7
    )
    changed_rows = [(2, 1002), (3, 1003), (4, 5), (4, 1004)]
    assert (
        collect_sorted_tuples(read_current(spark, table.path).filter("month > 1"))
        == changed_rows
    )
    assert table.read().count() == 803
    assert f"{table.path}/v0000000001" not in table.outdated_versions()


def test_upsert_of_rows_read_for_update_rewrites_only_their_source_files(
    spark, settings, warehouse
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    table.upsert(spark.range(800).selectExpr("1 AS month", "nullif(id, 0) AS id"))
    initial_files = set(table.read().inputFiles())
    for month, predicate in ((2, "id IS NULL"), (3, "id = 799")):
        updates = table.read_for_update().filter(predicate).replace(1, month, "month")
        table.upsert(updates, located=True)
    assert (
        len(initial_files) == 8
        and len(initial_files & set(table.read().inputFiles())) == 6
    )
    assert collect_sorted_tuples(table.read().filter("month > 1")) == [
        (2, None),
        (3, 799),
    ]
    assert table.read().count() == 800


def test_small_files_are_compacted_above_threshold(
    spark, monkeypatch, warehouse, things
):
    monkeypatch.setattr(versioned, "_MAX_SMALL_FILES", 2)
    table = VersionedTable(spark, warehouse, UNPARTITIONED_SPEC)
    for key in range(4):
        table.upsert(things((1, key)))
    assert table.read().count() == 4 and len(table.read().inputFiles()) == 1
