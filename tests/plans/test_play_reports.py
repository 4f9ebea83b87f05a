import unicodedata
from collections import Counter

import pytest

from starwright.operators.extension import make_python_udf, register_python_function
from starwright.plans.plays import clickstream, queries, sql
from starwright.plans.plays.credits import artist_credits
from tests.support.comparison import run_duckdb
from tests.support.frames import source, collect_sorted_tuples


def make_single_user_log(spark, *pages):
    events = ({"user_id": "1", "ts": ts, "page": page} for ts, page in enumerate(pages))
    return source(spark, "play_log", *events)


def fold(name):
    normalized = unicodedata.normalize("NFKD", name).lower()
    return "".join(char for char in normalized if char.isalpha() or char.isdecimal())


def test_phase_includes_its_closing_marker_event(spark):
    events = make_single_user_log(spark, "NextSong", "Submit Downgrade", "Logout")
    assert collect_sorted_tuples(clickstream.assign_phases(events), "ts", "phase") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]
    is_marker = make_python_udf(
        lambda page: page in ("Submit Downgrade", "Logout"), "boolean"
    )
    assert collect_sorted_tuples(
        clickstream.assign_phases(events, is_marker), "ts", "phase"
    ) == [(0, 2), (1, 2), (2, 1)]


def test_plays_between_home_visits_excludes_empty_intervals(spark):
    events = make_single_user_log(
        spark, "NextSong", "NextSong", "Home", "Home", "NextSong"
    )
    assert collect_sorted_tuples(clickstream.plays_between_home_visits(events)) == [
        (3, 2, 1.5)
    ]


def test_query_log_supports_custom_udf(spark):
    register_python_function(
        spark, "tokyo_hour", lambda ts: (ts // 3_600_000 + 9) % 24, "int"
    )
    statement = "SELECT utc_hour(ts), tokyo_hour(ts) FROM event_log"
    assert collect_sorted_tuples(
        clickstream.query_log(make_single_user_log(spark, "Home"), statement)
    ) == [(0, 9)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_name_anomalies_match_brute_force(spark, request, folder):
    def count_names(statement):
        return Counter(
            name for (name,) in run_duckdb(statement, data_dir)[1] if name is not None
        )

    data_dir = request.getfixturevalue(folder)
    catalog_counts = count_names("SELECT artist_name FROM song_catalog")
    expected = []
    for artist, plays in count_names(
        "SELECT artist FROM play_log WHERE page = 'NextSong'"
    ).items():
        matches = [name for name in catalog_counts if fold(name) == fold(artist) != ""]
        if matches and artist not in catalog_counts:
            expected.append(
                (artist, min(matches, key=lambda n: (-catalog_counts[n], n)), plays)
            )
    assert expected
    assert collect_sorted_tuples(
        queries.artist_name_anomalies(spark, data_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recoverable_plays_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, songs = run_duckdb(
        "SELECT song_id, artist_name, title FROM song_catalog", data_dir
    )
    expected = []
    for artist, song, plays, _ in run_duckdb(sql.UNMATCHED_NAMES, data_dir)[1]:
        match_key = fold(artist), fold(song)
        matches = [
            row
            for row in songs
            if None not in row and tuple(map(fold, row[1:])) == match_key
        ]
        if matches and all(match_key):
            expected.append((artist, song, plays, *min(matches)))
    assert expected
    assert collect_sorted_tuples(queries.recoverable_plays(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_listener_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact_counts = run_duckdb(sql.EXACT_DISTINCT_LISTENERS, data_dir)
    expected = [
        (period, plays, pytest.approx(n, rel=0.05, abs=2))
        for period, plays, n in sorted(exact_counts)
    ]
    assert (
        collect_sorted_tuples(queries.approx_distinct_listeners(spark, data_dir))
        == expected
    )


def test_listener_estimates_are_accurate_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "id * 1000 AS ts", "'NextSong' AS page", "string(id % 200000) AS user_id"
    )
    overall_df = clickstream.approximate_listeners(events).filter("period = 'all'")
    assert collect_sorted_tuples(overall_df) == [
        ("all", 600_000, pytest.approx(200_000, rel=0.03))
    ]


def test_credits_are_split_and_resolved_to_individual_artist_ids(spark):
    names = ["Ann FEAT. Bo; Ann ;; Cy & Di, Jr / with Ed"]
    names += ["Ann", " Ann ;Ann", "Ann", "Bo", "Bo", ";"]
    ids = ["A9", "A2", "A2", "A1", "B2", "B1", "X"]
    tracks = [
        {"track_id": f"T{i}", "artist_name": name, "artist_id": artist_id}
        for i, (name, artist_id) in enumerate(zip(names, ids))
    ]
    credits_df = artist_credits(
        source(spark, "song_catalog", *tracks, {"track_id": "T9"})
    )
    assert collect_sorted_tuples(
        credits_df.filter("track_id = 'T0'").drop("track_id")
    ) == [
        (1, "Ann", "A2"),
        (2, "Bo", "B1"),
        (3, "Cy & Di, Jr", None),
        (4, "with Ed", None),
    ]
    assert credits_df.count() == 9
