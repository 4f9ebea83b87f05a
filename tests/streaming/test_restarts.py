"""Test that streams recover from an uncommitted micro-batch and pick up new files on restart."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from starwright.plans.plays.feeds import read_catalog
from starwright.plans.plays.scheduled_load import load_scheduled_star
from starwright.plans.plays.upsert_load import USERS
from starwright.sources.versioned import VersionedTable
from starwright.streaming import bikes, plays
from tests.support.frames import (
    read_rows_by_file,
    collect_sorted_tuples,
    write_json_lines,
)
from tests.support.play_files import make_event, write_feeds
from tests.support.trip_files import make_trip, write_trips

HOUR_MS = 3_600_000
YEAR_MS = 365 * 24 * HOUR_MS


def delete_last_commit(warehouse: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(
        Path(warehouse).glob("_checkpoints/*/commits/[0-9]*"), key=lambda p: int(p.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feeds(tmp_path):
    return write_feeds(tmp_path)


@pytest.fixture
def events(spark, feeds):
    """Return an event stream that reads one file per micro-batch."""
    return plays.stream_events(spark, feeds[1], batch_bytes=1)


def test_songplays_are_written_exactly_once(spark, feeds, events, warehouse):
    catalog = read_catalog(spark, feeds[0])
    assert plays.maintain_songplays(events, catalog, warehouse).count() == 12

    backdated_file = Path(feeds[1], "old.json")
    write_json_lines(backdated_file, make_event(-YEAR_MS, "9", "Unknown"))
    os.utime(backdated_file, (1e9, 1e9))
    delete_last_commit(warehouse)
    assert plays.maintain_songplays(events, catalog, warehouse).count() == 13


def test_stream_appends_to_batch_loaded_table(spark, tmp_path, feeds, warehouse):
    load_scheduled_star(spark, *feeds, warehouse)
    write_json_lines(tmp_path / "live/new.json", make_event(5000, "9", "Unknown"))
    events = plays.stream_events(spark, f"{tmp_path}/live")
    catalog = read_catalog(spark, feeds[0])
    plays.maintain_songplays(events, catalog, warehouse)
    delete_last_commit(warehouse)
    plays.maintain_songplays(events, catalog, warehouse)
    assert spark.read.parquet(f"{warehouse}/songplays").count() == 13
    # A stream with a new checkpoint restarts its batch IDs at 0.
    Path(warehouse, "_checkpoints").rename(tmp_path / "first stream")
    assert plays.maintain_songplays(events, catalog, warehouse).count() == 14


def test_skewed_join_key_is_spread_across_tasks(
    spark, settings, tmp_path, feeds, warehouse
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    write_json_lines(
        tmp_path / "live/flood.json", *[make_event(1, "1", "Unknown")] * 30_000
    )
    events = plays.stream_events(spark, f"{tmp_path}/live")
    plays.maintain_songplays(events, read_catalog(spark, feeds[0]), warehouse)
    row_counts = [
        len(rows) for rows in read_rows_by_file(f"{warehouse}/songplays", "user_id")
    ]
    assert sum(row_counts) == 30_000 and max(row_counts) < 5000


def test_late_event_recomputes_only_affected_hour(
    spark, monkeypatch, tmp_path, warehouse
):
    write_json_lines(
        tmp_path / "live/a.json",
        *(make_event(n * HOUR_MS, "1", "Hit") for n in range(9)),
    )
    events = plays.stream_events(spark, f"{tmp_path}/live")
    plays.maintain_hourly_plays(events, warehouse)
    upserted_rows = []
    monkeypatch.setattr(
        VersionedTable,
        "upsert",
        lambda _, df: upserted_rows.extend(collect_sorted_tuples(df)),
    )
    write_json_lines(tmp_path / "live/b.json", make_event(3 * HOUR_MS + 1, "1", "Hit"))
    plays.maintain_hourly_plays(events, warehouse)
    assert upserted_rows == [(datetime(2018, 11, 25, 13), "free", 2)]


def test_late_event_does_not_overwrite_newer_user_record(feeds, events, warehouse):
    plays.maintain_users(events, warehouse)
    write_json_lines(
        Path(feeds[1], "more.json"),
        make_event(0, "1", "Hit"),
        make_event(901, "2", "Hit", level=None),
    )
    delete_last_commit(warehouse)
    users = plays.maintain_users(events, warehouse)
    assert collect_sorted_tuples(users, "user_id", "level") == [(1, "paid"), (2, None)]


def test_hourly_plays_ignore_duplicates_and_include_late_events(
    feeds, events, warehouse
):
    write_json_lines(
        Path(feeds[1], "future.json"), make_event(YEAR_MS, "1", "Hit", level=None)
    )
    plays.maintain_hourly_plays(events, warehouse)
    duplicate_event = make_event(1, "1", "Hit")
    late_event = make_event(2, "1", "Hit")
    write_json_lines(
        Path(feeds[1], "more.json"),
        duplicate_event,
        late_event,
        make_event(YEAR_MS + 1, "1", "Hit", level=None),
    )
    delete_last_commit(warehouse)
    assert collect_sorted_tuples(plays.maintain_hourly_plays(events, warehouse)) == [
        (datetime(2018, 11, 25, 10), "free", 6),
        (datetime(2018, 11, 25, 10), "paid", 1),
        (datetime(2019, 11, 25, 10), None, 2),
    ]


def test_station_totals_resume_from_saved_state(spark, tmp_path, warehouse):
    input_dir = tmp_path / "trips"
    write_trips(input_dir / "a.csv", make_trip(1), make_trip(2, destination=2))
    trips = bikes.stream_trips(spark, str(input_dir), batch_bytes=1)
    assert collect_sorted_tuples(bikes.maintain_station_traffic(trips, warehouse)) == [
        (1, 2, 1),
        (2, 0, 1),
    ]
    write_trips(input_dir / "later/b.csv", make_trip(1), make_trip(3, origin=3))
    delete_last_commit(warehouse)
    traffic = bikes.maintain_station_traffic(trips, warehouse)
    assert collect_sorted_tuples(traffic) == [(1, 3, 3), (2, 0, 1), (3, 1, 0)]


def test_stream_without_input_files_produces_empty_tables(
    spark, tmp_path, feeds, warehouse
):
    (tmp_path / "quiet").mkdir()
    events = plays.stream_events(spark, str(tmp_path / "quiet"))
    assert plays.maintain_songplays(
        events, read_catalog(spark, feeds[0]), warehouse
    ).isEmpty()
    assert plays.maintain_users(events, warehouse).isEmpty()


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, feeds, events, warehouse
):
    def wait_for_users(expected_count):
        deadline = time.monotonic() + 120
        while VersionedTable(spark, warehouse, USERS).read().count() != expected_count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        stream_future = pool.submit(
            plays.maintain_users, events, warehouse, every="1 second"
        )
        try:
            wait_for_users(2)
            write_json_lines(Path(feeds[1], "new.part"), make_event(0, "3", "Hit"))
            Path(feeds[1], "new.part").rename(Path(feeds[1], "new.json"))
            wait_for_users(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 3
