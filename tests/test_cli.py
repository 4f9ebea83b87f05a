import gzip
import re
from datetime import date
from decimal import Decimal

import pytest

from starwright import jobs
from starwright.cli import build_parser, main
from tests.support.awkward_tables import open_data_file_contents
from tests.support.frames import collect_sorted_tuples
from tests.support.play_files import write_feeds
from tests.support.trip_files import make_trip, write_trips

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    for command, registry in (
        ("load", jobs.LOADS),
        ("stream", jobs.STREAMS),
        ("report", jobs.REPORTS),
    ):
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        help_text = capsys.readouterr().out
        assert all(name in help_text for name in registry)


def test_options_are_parsed_as_parameter_types():
    arguments = (
        "report rewards_report data --report-date 2018-01-31 --min-amount 2.50".split()
    )
    options = build_parser().parse_args(arguments)
    assert (options.report_date, options.min_amount) == (
        date(2018, 1, 31),
        Decimal("2.50"),
    )
    assert options.min_purchases == 2
    assert build_parser().parse_args(
        "report olap_dice data --days 2 3".split()
    ).days == [2, 3]


def test_saved_report_uses_conf_overrides(spark, settings, sample_dir, warehouse):
    codec_key = "spark.sql.parquet.compression.codec"
    settings({codec_key: "snappy"})
    report_args = ["report", "top_films", sample_dir, "--k", "3", "--save", warehouse]
    assert main(["--conf", f"{codec_key}=zstd", *report_args]) == 0
    assert spark.read.parquet(f"{warehouse}/*.zstd.parquet").count() == 3


def test_failed_check_returns_nonzero_exit_code(awkward_dir, capsys):
    assert main(["check", "quality_gate", awkward_dir]) == 1
    captured = capsys.readouterr()
    assert "play_log_has_rows" in captured.out and "songs_without_id" in captured.err


def test_sql_command_queries_loaded_warehouse(tmp_path, warehouse, capsys):
    load_args = ["load", "scheduled_star", *write_feeds(tmp_path), warehouse]
    assert main([*load_args, "--expected-counts", "songplays=12", "users=3"]) == 0
    assert (
        main(
            [
                "sql",
                warehouse,
                "SELECT max(title) FROM songplays JOIN songs USING (song_id)",
            ]
        )
        == 0
    )
    assert "Twin" in capsys.readouterr().out


def test_trip_jobs_share_a_warehouse(spark, tmp_path, warehouse):
    write_trips(tmp_path / "trips/2018/6/a.csv", make_trip(1), make_trip(2))
    path_args = [str(tmp_path / "trips"), warehouse]
    assert main(["load", "monthly_trips", *path_args, "2018-01-01", "2018-12-01"]) == 0
    for command in ("load trip_facts", "load rider_cohorts", "stream station_traffic"):
        assert main([*command.split(), *path_args]) == 0
    query = """
        SELECT rides, num_arrivals, month FROM lifetime_rides
        JOIN older_riders USING (bikeid) JOIN monthly_trips USING (trip_id)
        JOIN live_station_traffic ON station_id = monthly_trips.to_station_id
    """
    assert main(["sql", warehouse, query, "--save", str(tmp_path / "answer")]) == 0
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer")))
        == [(2, 2, 6)] * 2
    )


def test_lookups_and_publishing_work_on_loaded_tables(
    spark, tmp_path, warehouse, capsys
):
    daily_csv = tmp_path / "daily.csv"
    daily_csv.write_text(
        f"{',' * 16}\nAnn,in,Bo,M,4,Li,9,free,,PUT,NextSong,,338,Hit,200,1,7\n"
    )
    assert main(["load", "lookup_tables", str(daily_csv), warehouse]) == 0
    for name, *key_args in (
        ("session_history", "338", "--item", "4"),
        ("session_playlist", "7", "338"),
        ("song_listeners", "Hit"),
    ):
        capsys.readouterr()
        assert main(["lookup", name, warehouse, *key_args]) == 0
        assert "Hit" in capsys.readouterr().out
    published_df = jobs.database_table(
        spark, warehouse, "song_listeners", connections=2
    )
    assert collect_sorted_tuples(published_df, "song", "user_name") == [
        ("Hit", "Bo Li")
    ]


def test_film_lookups(spark, awkward_dir):
    assert not jobs.film_search(spark, awkward_dir, "the END").isEmpty()
    stock_df = jobs.REPORTS["stock_by_film_and_store"](spark, awkward_dir).filter(
        "rented_out > 0"
    )
    film_id, store_id, *expected_counts = stock_df.first()
    results = [
        jobs.film_copies(spark, awkward_dir, film_id, store_id, rented_out)
        for rented_out in (False, True)
    ]
    assert [copies.count() for copies in results] == expected_counts


@pytest.fixture(scope="module")
def inputs(tmp_path_factory, awkward_dir):
    """Write a small input of each type and return the paths, keyed by command placeholder."""
    input_dir = tmp_path_factory.mktemp("inputs")
    songs_dir, events_dir = write_feeds(input_dir)
    for path, text in open_data_file_contents().items():
        (input_dir / "small" / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / "small" / path).write_text(text)
    (input_dir / "readings").write_text(
        "dt,t,u,city,country,lat,long\n2016-04-01,9,1,Seattle,United States,47N,122W\n"
    )
    (input_dir / "rentals-1.gz").write_bytes(
        gzip.compress(b"7;2017-01-01;1;1;;1;2017-01-02\n")
    )
    paths_by_name = {
        name: input_dir / name for name in ("small", "readings", "rentals")
    }
    return {
        "songs": songs_dir,
        "events": events_dir,
        "data": awkward_dir,
        **paths_by_name,
    }


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("load play_lake {songs} {events} {out}", r"songplays\| +4\|"),
        ("load sales_star {data} {out} 2018-04-15", r"dim_store\| +3\|"),
        ("load normalized_films {data} {out}", r"films\| +25\|"),
        ("load rental_updates {rentals} {out} 2018-04-15T10:00", r"7\|2017-01-01"),
        ("load station_list {small} {out}", r"rejected_stations\| +7\|"),
        ("load temperatures {readings} {small} {out}", r"stage_temperatures\| +1\|"),
        ("load code_tables {small} {out}", "SEATTLE, WA"),
        ("stream songplays {songs} {events} {out}", "S3"),
        ("stream users {events} {out}", "paid"),
        ("stream hourly_plays {events} {out}", r"free\| +5\|"),
    ],
)
def test_command_prints_stored_results(inputs, warehouse, capsys, command, printed):
    assert main([arg.format(out=warehouse, **inputs) for arg in command.split()]) == 0
    assert re.search(printed, capsys.readouterr().out)
