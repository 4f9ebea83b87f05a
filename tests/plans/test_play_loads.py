import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from starwright.functions.dates import WeekdayNumbering
from starwright.operators.checks import QualityError
from starwright.operators.profiling import count_table_rows
from starwright.plans.plays import extract, feeds, lake_load, lookups, scheduled_load
from starwright.plans.plays.rematch import RematchingStar
from starwright.plans.plays.upsert_load import UpsertStar, load_upsert_star
from starwright.plans.plays.warehouse_load import (
    expected_row_counts,
    load_warehouse_star,
)
from starwright.sources.keyed import KeyedTable
from starwright.sources.warehouse import Warehouse
from tests.support.frames import (
    source,
    read_rows_by_file,
    collect_sorted_tuples,
    write_json_lines,
)
from tests.support.play_files import (
    EVENTS,
    BASE_TIMESTAMP_MS,
    make_event,
    make_track,
    write_feeds,
)

DAILY_HEADER = (
    "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,"
    "registration,sessionId,song,status,ts,userId\n"
)


@pytest.fixture
def files(tmp_path):
    return write_feeds(tmp_path)


@pytest.fixture
def daily_files(tmp_path):
    daily_dir = tmp_path / "daily"
    daily_dir.mkdir()
    (daily_dir / "1.csv").write_text(
        DAILY_HEADER
        + 'Ann,in,Bo,M,1,Li,10.5,free,"Rome, NY",PUT,NextSong,1.5E+12,3,Old,200,1.54111E+12,7\n'
        + ",in,Bo,M,2,Li,,free,,GET,Home,,3,,200,1.54111E+12,7\n"
    )
    (daily_dir / "2.csv").write_text(
        DAILY_HEADER
        + "Ann,in,Bo,M,1,,11,free,,PUT,NextSong,,3,New,200,1541200000000,7\n"
        + "Cy,in,Al,F,0,Ng,12,paid,,PUT,NextSong,,3,New,200,1541200000001,007\n"
    )
    return str(daily_dir)


def collect_row_counts(tables):
    return dict(count_table_rows(tables).collect())


def test_upsert_star_keeps_all_plays_and_supports_incremental_loads(
    spark, tmp_path, files, warehouse
):
    star = load_upsert_star(spark, *files, warehouse)
    assert collect_sorted_tuples(
        star["songplays"], "songplay_id", "user_id", "song_id"
    ) == [
        (1, 1, "S1"),
        (2, 1, "S1"),
        (3, 2, "S1"),
        (4, 1, None),
        (5, 1, None),
        (6, 1, "S2"),
        (7, 1, None),
    ]
    assert collect_sorted_tuples(star["songs"], "song_id", "year") == [
        ("S1", 1999),
        ("S2", 1999),
        ("S3", 1999),
    ]
    assert collect_sorted_tuples(star["artists"], "artist_id", "location") == [
        ("A1", None)
    ]
    assert collect_sorted_tuples(star["time"], "weekday") == [(6,)] * 6

    write_json_lines(
        tmp_path / "more_songs/TR0.json", make_track("S1", "Outdated", 1.0)
    )
    write_json_lines(
        tmp_path / "more_events/late.json",
        make_event(1, "1", "Hit"),
        make_event(7, "3", "Hit"),
    )
    next_batch_paths = str(tmp_path / "more_songs"), str(tmp_path / "more_events")
    star = load_upsert_star(spark, *next_batch_paths, warehouse, keep=True)
    assert collect_sorted_tuples(star["songplays"], "songplay_id", "song_id")[7:] == [
        (8, "S1"),
        (9, "S1"),
    ]
    assert collect_sorted_tuples(star["users"], "user_id", "level") == [
        (1, "paid"),
        (2, "free"),
        (3, "free"),
    ]
    assert star["time"].count() == 7

    rebuilt_star = load_upsert_star(spark, *next_batch_paths, warehouse)
    assert collect_row_counts(rebuilt_star) == {
        "songplays": 2,
        "users": 2,
        "songs": 1,
        "artists": 1,
        "time": 2,
    }


def test_add_times_does_not_update_existing_rows(spark, warehouse):
    star = UpsertStar(spark, warehouse)
    star.add_times(
        source(spark, "play_log", {"ts": BASE_TIMESTAMP_MS}), WeekdayNumbering.SUNDAY_1
    )
    new_years_eve = {"ts": 1546214400000}
    star.add_times(
        source(
            spark, "play_log", {"ts": BASE_TIMESTAMP_MS}, new_years_eve, new_years_eve
        )
    )
    assert collect_sorted_tuples(star.time.read()) == [
        (datetime(2018, 11, 25, 10), 10, 25, 47, 11, 2018, 1),
        (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 0),
    ]


def test_warehouse_star_keeps_distinct_matches(spark, tmp_path, files, warehouse):
    star = load_warehouse_star(spark, *files, warehouse)
    expected = {"staging_events": 8, "staging_songs": 5, "songplays": 6}
    expected |= {"users": 3, "songs": 4, "artists": 2, "time": 5}
    assert collect_row_counts(star) == expected
    raw_dfs = feeds.read_events(spark, files[1]), feeds.read_catalog(spark, files[0])
    assert dict(expected_row_counts(*raw_dfs).collect()) == expected
    assert collect_sorted_tuples(star["songplays"], "songplay_id") == [
        (songplay_id,) for songplay_id in range(6)
    ]
    assert set(collect_sorted_tuples(star["time"], "weekday")) == {(0,)}
    assert read_rows_by_file(f"{warehouse}/songs", "song_id") == [
        [("S1",), ("S1",), ("S2",), ("S3",)]
    ]

    write_json_lines(
        tmp_path / "wrapped/a.json", *({"body": record} for record in EVENTS)
    )
    json_paths = [
        f"$.body['{feeds.to_camel_case(name)}']" for name in feeds.EVENTS.schema.names
    ]
    reloaded_star = load_warehouse_star(
        spark, files[0], str(tmp_path / "wrapped"), warehouse, json_paths
    )
    assert collect_row_counts(reloaded_star) == expected


def test_warehouse_ids_start_at_zero_when_most_partitions_are_empty(
    spark, settings, files, warehouse
):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 61})
    ids = collect_sorted_tuples(
        load_warehouse_star(spark, *files, warehouse)["songplays"], "songplay_id"
    )
    assert ids == [(songplay_id,) for songplay_id in range(6)]


def test_event_lake_deduplicates_plays_by_key(spark, files, warehouse):
    user_keyed_lake = lake_load.load_event_lake(
        spark, *files, warehouse, ["start_time", "user_id", "song_id"]
    )
    assert user_keyed_lake["songplays"].count() == 6
    lake = lake_load.load_event_lake(spark, *files, warehouse)
    assert collect_row_counts(lake) == {"songplays": 4, "users": 3, "time": 6}
    assert collect_sorted_tuples(lake["users"], "user_id") == [("",), ("1",), ("2",)]
    assert set(collect_sorted_tuples(lake["time"], "weekday")) == {(1,)}
    assert all(
        Path(warehouse, name, "year=2018/month=11").is_dir()
        for name in ("time", "songplays")
    )


def test_catalog_lake_rows_are_independent_of_schema_inference_and_partitioning(
    spark, files, warehouse
):
    lake = lake_load.load_catalog_lake(spark, files[0], warehouse)
    explicit_schema_rows = {
        name: collect_sorted_tuples(df) for name, df in lake.items()
    }
    assert explicit_schema_rows["songs"][0] == ("S1", "Hit", "A1", 1999, 200.0)
    lake = lake_load.load_catalog_lake(
        spark, files[0], warehouse, artist_folders=True, infer_schema=True
    )
    assert {
        name: collect_sorted_tuples(df) for name, df in lake.items()
    } == explicit_schema_rows
    assert Path(warehouse, "songs/year=1999/artist_id=A1").is_dir()


def test_scheduled_star_passes_quality_checks_on_retry(spark, files, warehouse):
    with pytest.raises(QualityError, match="songplays"):
        scheduled_load.load_scheduled_star(
            spark, *files, warehouse, expected_counts={"songplays": 1}
        )
    expected = {"songplays": 12, "users": 3, "songs": 5, "artists": 3, "time": 5}
    star = scheduled_load.load_scheduled_star(spark, *files, warehouse, True, expected)
    digest = hashlib.md5(b"12018-11-25 10:00:02").hexdigest()
    assert (digest, None) in collect_sorted_tuples(
        star["songplays"], "songplay_id", "song_id"
    )

    tables = Warehouse(spark, warehouse, scheduled_load.TABLES)
    scheduled_load.populate_star(tables, append_dimensions=True)
    assert tables["users"].read().count() == 6
    scheduled_load.populate_star(tables)
    assert (
        collect_row_counts(tables.read()).items()
        >= (expected | {"songplays": 36}).items()
    )


def test_reload_preserves_dimension_rows_in_append_mode(
    spark, tmp_path, files, warehouse
):
    scheduled_load.load_scheduled_star(spark, *files, warehouse)
    write_json_lines(tmp_path / "next hour/a.json", make_event(9000, "77", "Hit"))
    for append_dimensions, expected_user_count in ((True, 4), (True, 4), (False, 1)):
        next_batch_paths = files[0], str(tmp_path / "next hour")
        star = scheduled_load.load_scheduled_star(
            spark, *next_batch_paths, warehouse, append_dimensions
        )
        assert (star["users"].count(), star["songs"].count()) == (
            expected_user_count,
            5,
        )


def test_rematch_updates_only_unmatched_plays(spark, warehouse):
    def make_catalog(track_id, *songs):
        artist = {"artist_id": "A", "artist_name": "Ann", "duration": 1.0}
        rows = (
            {"track_id": track_id, "song_id": song_id, "title": title}
            for song_id, title in songs
        )
        return source(spark, "song_catalog", *(row | artist for row in rows))

    play = {"page": "NextSong", "user_id": "1", "artist": "Ann", "length": 1.0}
    plays = (
        play | {"ts": ts, "song": song}
        for ts, song in enumerate(["Old", "New", "Never"])
    )
    star = RematchingStar(spark, warehouse)
    star.first_load(
        source(spark, "play_log", *plays), make_catalog("T1", ("S5", "Old"))
    )
    for batch_number in (2, 2, 3):
        star.add_delivery(
            make_catalog("T2", ("S1", "Old"), ("S6", "New")), batch_number
        )
        actual = collect_sorted_tuples(
            star.read(), "songplay_id", "song_id", "matched_in"
        )
        assert actual == [(1, "S5", 1), (2, "S6", 2), (3, None, None)]


def test_rematch_does_not_rewrite_plays_matched_in_initial_load(spark, warehouse):
    def make_catalog(title):
        artist = {"artist_id": "A", "artist_name": "Ann", "duration": 1.0}
        song = dict.fromkeys(("track_id", "song_id", "title"), title)
        return source(spark, "song_catalog", song | artist)

    titles = ["Old", "New", "Never"] * 2
    play = {
        "page": "NextSong",
        "user_id": "1",
        "artist": "Ann",
        "length": 1.0,
        "location": "Rome",
    }
    plays = (play | {"ts": ts, "song": song} for ts, song in enumerate(titles))
    star = RematchingStar(spark, warehouse)
    star.first_load(source(spark, "play_log", *plays), make_catalog("Old"))
    star.add_delivery(make_catalog("New"), 2)
    rewritten = read_rows_by_file(f"{star.songplays.path}/v0000000002", "songplay_id")
    assert [songplay_id for rows in rewritten for (songplay_id,) in rows] == [
        2,
        3,
        5,
        6,
    ]
    expected = [
        (songplay_id, song, "Rome")
        for songplay_id, song in enumerate(["Old", "New", None] * 2, 1)
    ]
    assert (
        collect_sorted_tuples(star.read(), "songplay_id", "song_id", "location")
        == expected
    )


def test_csv_extract_quotes_all_fields_and_overwrites_previous_output(
    spark, daily_files, warehouse
):
    extract.consolidate_daily_files(spark, daily_files, warehouse)
    listens_df = extract.consolidate_daily_files(spark, daily_files, warehouse)
    assert collect_sorted_tuples(listens_df, "song", "user_id") == [
        ("New", 7),
        ("New", 7),
        ("Old", 7),
    ]
    csv_text = "".join(
        part_file.read_text() for part_file in Path(warehouse, "listens").glob("*.csv")
    )
    assert csv_text.startswith('"artist","first_name",')
    assert (
        '"Ann","Bo","M","1","Li","10.5","free","Rome, NY","3","Old","7"\n' in csv_text
    )


def test_lookup_tables_return_expected_rows_by_key(spark, daily_files, warehouse):
    lookups.load_lookup_tables(spark, daily_files, warehouse)
    history, playlist, listeners = (
        KeyedTable(spark, warehouse, spec) for spec in lookups.LOOKUP_TABLES
    )
    assert history.lookup(session_id=3, item_in_session=1).collect() == [
        (3, 1, "Ann", "New", 11.0)
    ]
    assert history.lookup(session_id=3).count() == 2
    playlist_rows = playlist.lookup(user_id=7, session_id=3).collect()
    assert [(row.artist, row.user_name) for row in playlist_rows] == [
        ("Cy", "Al Ng"),
        ("Ann", "Bo "),
    ]
    assert listeners.lookup(song="New").collect() == [("New", 7, "Al Ng")]
