from pathlib import Path

import pytest

from starwright.operators.checks import QualityError
from starwright.plans.arrivals import cleaning, geography, queries, snowflake, staging
from starwright.sources.datasets import read_table, read_tables
from tests.support.frames import source, collect_sorted_tuples


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "open_data_lines")


@pytest.fixture(scope="module")
def staged(spark, awkward_dir, tmp_path_factory):
    tables = read_tables(
        spark, awkward_dir, "arrivals", "city_temperatures", "open_data_lines"
    )
    return staging.stage_all(*tables, str(tmp_path_factory.mktemp("lake")))


def test_incremental_staging_appends_only_new_months_and_late_records(spark, warehouse):
    def make_arrivals(*keys):
        rows = (
            {"i94yr": 2016.0, "i94mon": month, "cicid": cicid} for month, cicid in keys
        )
        return source(spark, "arrivals", *rows)

    staging.stage_arrivals(make_arrivals((4.0, 1.0), (4.0, 2.0)), warehouse)
    staged_df = staging.stage_arrivals(
        make_arrivals((4.0, 2.0), (4.0, 3.0), (5.0, 1.0)), warehouse
    )
    assert collect_sorted_tuples(staged_df, "i94mon", "cicid") == [
        (4, 1),
        (4, 2),
        (4, 3),
        (5, 1),
    ]
    assert Path(warehouse, "stage_arrivals/i94yr=2016/i94mon=5").is_dir()
    with pytest.raises(ValueError, match="other columns"):
        staging.stage_arrivals(make_arrivals((6.0, 1.0)), warehouse, dropped=["count"])


def test_clean_arrivals_deduplicates_on_retained_columns(spark):
    raw_df = source(spark, "arrivals", {"cicid": 1.0, "occup": "STU"}, {"cicid": 1.0})
    assert cleaning.clean_arrivals(raw_df).count() == 1
    assert collect_sorted_tuples(
        cleaning.clean_arrivals(raw_df, dropped=["count"]), "occup"
    ) == [(None,), ("STU",)]


def test_staging_appends_additional_countries(spark, awkward_dir, lines, warehouse):
    airports_df = cleaning.read_airport_records(lines)
    initial_count = staging.stage_airports(airports_df, warehouse).count()
    combined_df = staging.stage_airports(airports_df, warehouse, countries=["GU"])
    assert combined_df.count() == initial_count + 1 and (
        "B1",
        "GU",
    ) in collect_sorted_tuples(combined_df, "ident", "state")

    readings_df = read_table(spark, awkward_dir, "city_temperatures")
    staged_df = staging.stage_temperatures(
        readings_df, geography.read_geocoder_responses(lines), warehouse, ["Peru"]
    )
    assert set(collect_sorted_tuples(staged_df, "country")) == {("Peru",)}


def test_temperature_load_keeps_cross_batch_duplicates_and_is_idempotent(
    spark, lines, tmp_path, warehouse
):
    for name, latitude in (("east", "42.10N"), ("west", "44.05N")):
        header = "dt,temperature,uncertainty,city,country,latitude,longitude"
        reading = f"2016-04-01,,,Springfield,United States,{latitude},90.00W"
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{reading}\n")
    for name in ("east", "west", "east"):
        tables = staging.load_temperatures(
            spark, f"{tmp_path}/{name}.csv", lines, warehouse
        )
    assert (
        collect_sorted_tuples(tables[staging.TEMPERATURES], "city")
        == [("Springfield",)] * 2
    )


def test_airport_columns_are_resolved_by_header_name(spark):
    header_prefix = (
        "gps_code,coordinates,iata_code,municipality,iso_region,iso_country,continent"
    )
    csv_lines = [
        f"{header_prefix},elevation_ft,name,type,ident",
        "G,,SEA,,US-WA,US,,12.0,,,A1",
    ]
    rows = (
        {"path": "airports.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(csv_lines, 1)
    )
    airports_df = cleaning.clean_airports(
        cleaning.read_airport_records(source(spark, "open_data_lines", *rows))
    )
    assert collect_sorted_tuples(
        airports_df, "ident", "iata_code", "state", "elevation"
    ) == [("A1", "SEA", "WA", 12)]


def test_match_city_states_applies_all_rules_and_overrides(spark, awkward_dir):
    matched_df = queries.match_city_states(spark, awkward_dir).filter(
        "state IS NOT NULL"
    )
    assert dict(collect_sorted_tuples(matched_df, "city", "state")) == {
        "Seattle": "WA",
        "Saint Louis": "MO",
        "Fort Worth": "TX",
        "Washington": "DC",
        "Massachusettsville": "MA",
        "Corona": "CA",
        "Nuevo Laredo": "TX",
    }


def test_joining_facts_to_dimensions_reproduces_staged_values(staged, lines, warehouse):
    tables = snowflake.load_snowflake(staged, lines, warehouse)
    fact_df = tables["fact_arrival"].withColumnRenamed("arrival_date_key", "date_key")
    for dimension in (
        "dim_person",
        "dim_visa_type",
        "dim_airline",
        "dim_time",
        "dim_port",
    ):
        fact_df = fact_df.join(
            tables[dimension], snowflake.DIMENSION_KEYS[dimension], "left"
        )
    expected_df = staged[staging.ARRIVALS].selectExpr(
        "*",
        "arrdate AS date",
        "if(i94port IN ('SEA', 'ONE', 'TWO'), i94port, NULL) AS code",
    )
    columns = ("cicid", "gender", "biryear", "visatype", "airline", "date", "code")
    assert collect_sorted_tuples(fact_df, *columns) == collect_sorted_tuples(
        expected_df, *columns
    )

    shared_keys_df = fact_df.select("geography_key").distinct()
    for table in ("fact_temperature", "fact_demographic"):
        shared_keys_df = shared_keys_df.join(
            tables[table], "geography_key", "left_semi"
        )
    geography_df = shared_keys_df.join(tables["dim_geography"], "geography_key")
    assert collect_sorted_tuples(geography_df, "state_code", "city") == [
        ("WA", "SEATTLE")
    ]


def test_quality_check_fails_when_fact_table_is_missing_rows(
    staged, lines, warehouse, monkeypatch
):
    original_arrival_facts = snowflake.arrival_facts
    monkeypatch.setattr(
        snowflake, "arrival_facts", lambda *dfs: original_arrival_facts(*dfs).limit(3)
    )
    with pytest.raises(QualityError, match="fact_arrival"):
        snowflake.load_snowflake(staged, lines, warehouse)


def test_sparse_arrival_columns_are_dropped(spark, sample_dir):
    arrivals_df = read_table(spark, sample_dir, "arrivals")
    dense_df = queries.arrivals_without_sparse_columns(spark, sample_dir)
    assert set(arrivals_df.columns) - set(dense_df.columns) == {
        "occup",
        "entdepu",
        "insnum",
    }
    assert dense_df.count() == arrivals_df.count()
