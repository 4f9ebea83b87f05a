"""Check that the loads avoid shuffling each play's long location and user agent strings."""

import pytest
from pyspark.sql import functions as F

from starwright.plans.plays import facts
from starwright.plans.plays.scheduled_load import load_scheduled_star
from starwright.plans.plays.upsert_load import load_upsert_star
from starwright.plans.plays.warehouse_load import load_warehouse_star
from tests.support.frames import collect_sorted_tuples, write_json_lines
from tests.support.play_files import make_event, make_track

LOADS = [
    load_upsert_star,
    load_warehouse_star,
    load_scheduled_star,
]


@pytest.mark.parametrize("load", LOADS)
def test_long_strings_are_encoded_for_joins_and_stored_decoded(
    spark, monkeypatch, tmp_path, warehouse, load
):
    # Synthetic locations and user agents.
    details = [
        (f"Springfield-Shelbyville {i % 2}", f"Browser/{i % 3} " * 12) for i in range(8)
    ]
    details.append((None, None))
    plays = (
        make_event(i, str(i), "Hit", location=location, userAgent=user_agent)
        for i, (location, user_agent) in enumerate(details)
    )
    write_json_lines(tmp_path / "events/a.json", *plays)
    write_json_lines(tmp_path / "songs/TR1.json", make_track("S1", "Hit", 200.0))
    original_join_chain = facts.join_chain
    max_lengths = []

    def join_chain_spy(df, *joins):
        max_lengths.append(
            df.agg(F.max(F.length("location") + F.length("user_agent"))).first()[0]
        )
        return original_join_chain(df, *joins)

    monkeypatch.setattr(facts, "join_chain", join_chain_spy)
    star = load(spark, str(tmp_path / "songs"), str(tmp_path / "events"), warehouse)
    assert max_lengths == [2]
    stored_rows = collect_sorted_tuples(
        star["songplays"], "user_id", "location", "user_agent"
    )
    assert stored_rows == [(i, *detail) for i, detail in enumerate(details)]
