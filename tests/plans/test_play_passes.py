"""Test that play loads avoid redundant scans and handle edge-case input."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starwright.operators import skew
from starwright.plans.plays.rematch import RematchingStar
from starwright.plans.plays.upsert_load import UpsertStar
from starwright.sources import versioned
from tests.support.frames import source, collect_sorted_tuples

# Synthetic track and play records.
TRACK = {"artist_id": "A", "artist_name": "Ann", "duration": 1.0}
PLAY = {
    "page": "NextSong",
    "user_id": "1",
    "song": "Hit",
    "artist": "Ann",
    "length": 1.0,
}
EDGE_CASE_PLAYS = [
    PLAY | {"ts": None},
    PLAY | {"ts": 1},
    PLAY | {"ts": 1},
    PLAY | {"ts": 2, "song": None},
    PLAY | {"ts": 3, "song": "", "length": None},
    PLAY | {"ts": 4, "user_id": None},
    {},
]


def catalog(spark, *titles):
    songs = (dict.fromkeys(("track_id", "song_id", "title"), title) for title in titles)
    return source(spark, "song_catalog", *(song | TRACK for song in songs))


def test_upsert_star_evaluates_each_play_once(spark, warehouse):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_evaluations(value):
        evaluation_count.add(1)
        return value

    events_df = source(spark, "play_log", *(PLAY | {"ts": ts} for ts in range(20)))
    star = UpsertStar(spark, warehouse)
    star.add_events(events_df.withColumn("level", count_evaluations("level")))
    assert evaluation_count.value == star.songplays.read().count() == 20


def test_upsert_star_assigns_sequential_ids_with_nulls_duplicates_and_empty_batches(
    spark, warehouse
):
    star = UpsertStar(spark, warehouse)
    star.add_catalog(catalog(spark, "Hit"))
    for plays in ([], EDGE_CASE_PLAYS, [], [PLAY]):
        star.add_events(source(spark, "play_log", *plays))
    expected_song_ids = ["Hit", "Hit", "Hit", None, None, "Hit"]
    assert collect_sorted_tuples(
        star.songplays.read(), "songplay_id", "song_id"
    ) == list(enumerate(expected_song_ids, 1))


def test_rematch_skips_redundant_fact_table_lookup(spark, monkeypatch, warehouse):
    star = RematchingStar(spark, warehouse)
    star.first_load(source(spark, "play_log", PLAY), catalog(spark, "Other"))
    join_spy = Mock(wraps=versioned.join_null_safe)
    monkeypatch.setattr(versioned, "join_null_safe", join_spy)
    star.add_delivery(catalog(spark, "Hit"), 2)
    assert {call.args[2] for call in join_spy.call_args_list} == {
        ("song_id",),
        ("artist_id",),
    }
    assert collect_sorted_tuples(star.read(), "song_id", "matched_in") == [("Hit", 2)]


@pytest.mark.parametrize(
    ("plays", "matched_in"), [(EDGE_CASE_PLAYS, [2, 2, 2, None, None]), ([], [])]
)
def test_rematch_handles_nulls_duplicates_and_empty_input(
    spark, warehouse, plays, matched_in
):
    star = RematchingStar(spark, warehouse)
    star.first_load(source(spark, "play_log", *plays), catalog(spark))
    for batch_number in (2, 3):
        star.add_delivery(catalog(spark, "Hit", "Hit", "", None), batch_number)
    assert collect_sorted_tuples(star.read(), "songplay_id", "matched_in") == list(
        enumerate(matched_in, 1)
    )


def test_rematch_succeeds_before_initial_load(spark, warehouse):
    star = RematchingStar(spark, warehouse)
    star.add_delivery(catalog(spark, "Hit"), 2)
    assert star.read().isEmpty()


def test_rematch_with_salted_hot_key_matches_each_play_once(spark, settings, warehouse):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    hot_row_count = skew.MIN_HOT_ROWS + 1
    plays_df = (
        spark.range(hot_row_count).crossJoin(source(spark, "play_log", PLAY)).drop("id")
    )
    star = RematchingStar(spark, warehouse)
    star.first_load(plays_df, catalog(spark))
    star.add_delivery(catalog(spark, "Hit"), 2)
    assert collect_sorted_tuples(star.read(), "songplay_id", "song_id") == list(
        enumerate(["Hit"] * hot_row_count, 1)
    )
