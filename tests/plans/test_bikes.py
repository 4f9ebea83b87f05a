from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from starwright.operators.checks import QualityError
from starwright.plans.bikes import loads, queries, sql
from starwright.plans.bikes.stations import load_stations
from starwright.plans.bikes.trips import backfill_trips, read_trip_files
from starwright.sources.datasets import read_table
from starwright.sources.tables import read_folder
from tests.support.comparison import run_duckdb
from tests.support.frames import collect_sorted_tuples
from tests.support.trip_files import make_trip, write_trips

MAY = date(2018, 5, 1)
JUNE = date(2018, 6, 1)
DECEMBER = date(2018, 12, 1)


def test_backfill_processes_only_requested_months(spark, tmp_path, warehouse):
    input_dir = tmp_path / "trips"
    write_trips(
        input_dir / "2018/5/a.csv",
        make_trip(1, "2018-05-31"),
        make_trip(1, "2018-05-31"),
    )
    write_trips(input_dir / "2018/06/a.csv", make_trip(2))
    write_trips(input_dir / "year=2018/month=11/a.csv", make_trip(3, "2018-11-01"))
    # Deliberately corrupt file outside the backfill range: reading it would fail the load.
    write_trips(input_dir / "2018/1/a.csv", "not a trip\n")
    trips_df = backfill_trips(spark, str(input_dir), warehouse, MAY, DECEMBER)
    assert collect_sorted_tuples(trips_df, "trip_id", "month") == [
        (1, 5),
        (1, 5),
        (2, 6),
        (3, 11),
    ]

    write_trips(input_dir / "2018/06/a.csv", make_trip(4), "cut off")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backfill_trips(spark, str(input_dir), warehouse, JUNE, JUNE)
    assert collect_sorted_tuples(
        read_folder(spark, f"{warehouse}/monthly_trips"), "trip_id"
    )[2] == (2,)

    write_trips(input_dir / "2018/06/a.csv", make_trip(4), make_trip(5, "2018-05-31"))
    trips_df = backfill_trips(spark, str(input_dir), warehouse, JUNE, JUNE)
    assert collect_sorted_tuples(trips_df, "trip_id", "month") == [
        (1, 5),
        (1, 5),
        (3, 11),
        (4, 6),
        (5, 6),
    ]


def test_backfill_fails_on_empty_input_or_date_range(spark, tmp_path, warehouse):
    with pytest.raises(QualityError, match="monthly_trips"):
        backfill_trips(spark, str(tmp_path), warehouse, MAY, JUNE)
    with pytest.raises(ValueError, match="no month"):
        backfill_trips(spark, str(tmp_path), warehouse, JUNE, MAY)


def test_empty_batch_does_not_overwrite_station_traffic(spark, tmp_path, warehouse):
    input_dir = tmp_path / "trips"
    write_trips(
        input_dir / "a.csv",
        make_trip(1),
        make_trip(2, origin=2),
        make_trip(3, destination=3),
    )
    assert collect_sorted_tuples(
        loads.load_station_traffic(spark, str(input_dir), warehouse)
    ) == [(1, "S1", 2, 2)]
    write_trips(input_dir / "a.csv")
    with pytest.raises(QualityError, match="trips"):
        loads.load_station_traffic(spark, str(input_dir), warehouse)
    assert read_folder(spark, f"{warehouse}/station_traffic").count() == 1


def test_trip_facts_support_custom_group_and_measure_columns(
    spark, tmp_path, warehouse
):
    write_trips(tmp_path / "a.csv", make_trip(1), make_trip(2), make_trip(2, origin=2))
    trips_df = read_trip_files(spark, str(tmp_path / "a.csv"))
    tables = loads.load_trip_facts(
        trips_df, warehouse, "by_station", "from_station_id", "trip_id"
    )
    assert tables["by_station"].columns[1:] == [
        "max_trip_id",
        "min_trip_id",
        "average_trip_id",
    ]
    assert collect_sorted_tuples(tables["by_station"]) == [
        (1, 2, 1, 1.5),
        (2, 2, 2, 2.0),
    ]
    with pytest.raises(QualityError):
        loads.load_trip_facts(trips_df.limit(0), warehouse)


def test_malformed_station_records_are_quarantined(spark, awkward_dir, warehouse):
    lines_df = read_table(spark, awkward_dir, "open_data_lines")
    tables = load_stations(lines_df, warehouse)
    assert collect_sorted_tuples(tables["stations"], "id") == [
        (1,),
        (1,),
        (5_000_000_000,),
    ]
    assert collect_sorted_tuples(tables["rejected_stations"], "line_no") == [
        (line_no,) for line_no in range(5, 12)
    ]
    with pytest.raises(QualityError, match="stations"):
        load_stations(lines_df.filter("line_no > 4"), warehouse)


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approximate_duration_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    durations_by_station = dict(run_duckdb(sql.SORTED_TRIP_DURATIONS, data_dir)[1])
    estimates = queries.approx_trip_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(durations_by_station)
    for station_id, trip_count, *values in estimates:
        durations = durations_by_station[station_id]
        tolerance = 0.01 * trip_count + 1
        assert trip_count == len(durations) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert isinstance(value, Decimal) and min_rank <= max_rank
            assert min_rank - tolerance <= quantile * trip_count <= max_rank + tolerance
