import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from starwright import jobs
from starwright.operators.checks import check_primary_key, enforce_checks
from starwright.operators.joins import union_all
from starwright.plans.rentals import (
    exports,
    loads,
    normalization,
    queries,
    sales,
    sql,
    star,
    stock,
)
from starwright.sources.datasets import read_table, read_tables
from starwright.sources.warehouse import create_tables_as
from tests.support.comparison import assert_matches_sql
from tests.support.frames import make_dataframe, source, collect_sorted_tuples


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_sales_fact_has_consecutive_surrogate_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact_df = queries.rental_star_load(spark, data_dir)
    assert_matches_sql(
        fact_df.drop("sales_key"), sql.SALES_WITHOUT_SURROGATE_KEY, data_dir
    )
    assert collect_sorted_tuples(fact_df, "sales_key") == [
        (key + 1,) for key in range(fact_df.count())
    ]


def test_sales_with_orphan_keys_are_retained_and_reported(spark, warehouse):
    payment = {
        "rental_id": 1,
        "amount": Decimal(2),
        "payment_date": datetime(2017, 1, 1),
    }
    source_tables = (
        source(
            spark, "payments", *(payment | {"customer_id": key} for key in (1, 9, 9))
        ),
        source(spark, "rentals", {"rental_id": 1, "inventory_id": 1}),
        source(spark, "inventory", {"inventory_id": 1, "film_id": 5, "store_id": 1}),
        source(spark, "films", {"film_id": 1}),
        source(spark, "renters", {"customer_id": 1}),
    )
    star.load_sales_star(*source_tables, warehouse, date(2018, 1, 1))
    star_tables = star.load_sales_star(*source_tables, warehouse, date(2018, 4, 15))
    assert star_tables["fact_sales"].count() == 3
    assert collect_sorted_tuples(star_tables["orphan_keys"]) == [
        ("dim_customer", 9, 2),
        ("dim_movie", 5, 3),
    ]
    assert collect_sorted_tuples(
        star_tables["dim_store"], "start_date", "end_date"
    ) == [(date(2018, 4, 15),) * 2]


def test_normalized_tables_have_unique_keys(spark, awkward_dir, warehouse):
    tables = normalization.normalize_films(
        read_table(spark, awkward_dir, "films"), warehouse
    )
    primary_keys = {
        "films": ["film_id"],
        "languages": ["language_key"],
        "actors": ["actor_key"],
        "film_actors": ["film_id", "actor_key"],
    }
    enforce_checks(
        union_all(
            check_primary_key(name, tables[name], key)
            for name, key in primary_keys.items()
        )
    )
    assert not {"actors", "language"} & set(tables["films"].columns)


def test_exports_normalized_database_to_data_dir(spark, tmp_path):
    address_ddl = "address string, address2 string, district string, postal_code string, phone string"
    person_ddl = "first_name string, last_name string, address_id int, store_id int"
    account_ddl = "activebool boolean, email string, create_date date, active int"
    film_df = source(
        spark, "films", {"film_id": 1, "title": "Up"}, {"film_id": 2, "title": "Bare"}
    )
    payment = {"rental_id": 1, "customer_id": 1, "amount": Decimal(3)}
    database = {
        "country": make_dataframe(
            spark, "country_id int, country string", [(1, "Peru")]
        ),
        "city": make_dataframe(
            spark, "city_id int, city string, country_id int", [(1, "Lima", 1)]
        ),
        "address": make_dataframe(
            spark, f"address_id int, city_id int, {address_ddl}", [(1, 1, "1 Main")]
        ),
        "staff": make_dataframe(
            spark, f"staff_id int, {person_ddl}", [(4, "Mo", "Ng", 1, 1)]
        ),
        "store": make_dataframe(
            spark, "store_id int, manager_staff_id int, address_id int", [(1, 4, 1)]
        ),
        "customer": make_dataframe(
            spark,
            f"customer_id int, {person_ddl}, {account_ddl}",
            [(1, "Al", "Li", 1, 1)],
        ),
        "language": make_dataframe(
            spark, "language_id int, name string", [(1, "English"), (2, "Latin")]
        ),
        "film": film_df.drop(
            "language", "original_language", "categories", "actors"
        ).selectExpr(
            "*", "1 AS language_id", "if(film_id = 1, 2, NULL) AS original_language_id"
        ),
        "category": make_dataframe(
            spark, "category_id int, name string", [(1, "Drama"), (2, "Comedy")]
        ),
        "film_category": make_dataframe(
            spark, "film_id int, category_id int", [(1, 1), (1, 2)]
        ),
        "actor": make_dataframe(
            spark, "actor_id int, first_name string, last_name string", [(1, "A", "B")]
        ),
        "film_actor": make_dataframe(spark, "film_id int, actor_id int", [(1, 1)]),
        "inventory": make_dataframe(
            spark, "inventory_id int, film_id int, store_id int", [(1, 1, 1)]
        ),
        "rental": source(spark, "rentals", {"rental_id": 1, "inventory_id": 1}),
        "payment": source(spark, "payments", payment),
    }
    dump_dir = str(tmp_path / "dump")
    data_dir = str(tmp_path / "data")
    create_tables_as(spark, dump_dir, **database)
    films = jobs.rental_exports(spark, dump_dir, data_dir)["films"]
    assert collect_sorted_tuples(
        films, "title", "language", "original_language", "categories", "actors"
    ) == [
        ("Bare", "English", None, None, None),
        ("Up", "English", "Latin", ["Comedy", "Drama"], [(1, "A", "B")]),
    ]
    assert collect_sorted_tuples(queries.sales_by_store(spark, data_dir)) == [
        (1, "Lima,Peru", "Mo Ng", 3)
    ]
    assert collect_sorted_tuples(queries.top_cities(spark, data_dir)) == [("Lima", 3)]
    staff = exports.staff_directory(database)
    assert collect_sorted_tuples(staff) == [
        (4, "Mo Ng", "1 Main", None, None, "Lima", "Peru", 1)
    ]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_payment_files_are_typed_and_queryable_with_sql(spark, tmp_path, infer_schema):
    (tmp_path / "payments.csv").write_text(
        "payment_id;customer_id;staff_id;rental_id;amount;payment_date\n"
        "1;1;1;1;1.99;2017-01-31 23:40:19.996577-05\n"
        "2;1;1;1;0.02;2017-02-28T23:59:59\n"
    )
    payments = loads.read_payment_files(spark, str(tmp_path), "paid", infer_schema)
    assert collect_sorted_tuples(sales.monthly_revenue(payments)) == [
        (2, Decimal("2.01"))
    ]
    (latest_payment_date,) = spark.sql("SELECT max(payment_date) FROM paid").first()
    assert latest_payment_date == datetime(2017, 2, 28, 23, 59, 59)


def test_loads_only_part_files_matching_prefix(spark, tmp_path, warehouse):
    for rental_id, name in enumerate(
        ("rentals.csv.gz", "rentals-2.gz", "returns-1.gz")
    ):
        record = f"{rental_id};2017-01-01 10:00:00.000001;1;1;;1;2017-01-02 00:00:00\n"
        (tmp_path / name).write_bytes(gzip.compress(record.encode()))
    loads.load_rental_parts(spark, str(tmp_path / "returns"), warehouse)
    stored_df = loads.load_rental_parts(spark, str(tmp_path / "rentals"), warehouse)
    rental_date = datetime(2017, 1, 1, 10, 0, 0, 1)
    assert collect_sorted_tuples(
        stored_df, "rental_id", "rental_date", "return_date"
    ) == [
        (0, rental_date, None),
        (1, rental_date, None),
    ]


def test_merge_sets_run_time_only_on_updated_rentals(spark, warehouse):
    original_time = datetime(2017, 1, 1)
    run_time = datetime(2018, 3, 11, 2, 30)

    def make_rentals(*ids):
        return source(
            spark,
            "rentals",
            *({"rental_id": key, "last_update": original_time} for key in ids),
        )

    loads.merge_rentals(make_rentals(1, 2), warehouse, run_time)
    merged_df = loads.merge_rentals(make_rentals(2, 3), warehouse, run_time)
    assert collect_sorted_tuples(merged_df, "rental_id", "last_update") == [
        (1, original_time),
        (2, run_time),
        (3, original_time),
    ]


def test_copies_filters_by_film_store_and_stock_status(spark):
    inventory_rows = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 2), (5, 2, 1)]
    inventory = make_dataframe(
        spark, "inventory_id int, film_id int, store_id int", inventory_rows
    )
    rental_rows = [(1, None), (1, None), (2, date(2017, 1, 1)), (4, None)]
    rentals = make_dataframe(spark, "inventory_id int, return_date date", rental_rows)
    assert collect_sorted_tuples(stock.copies(inventory, rentals, 1, 1)) == [(2,), (3,)]
    assert collect_sorted_tuples(
        stock.copies(inventory, rentals, 1, 1, in_stock=False)
    ) == [(1,)]


@pytest.mark.parametrize("threshold", ["min_purchases", "min_amount"])
def test_rewards_report_rejects_zero_threshold(spark, sample_dir, threshold):
    with pytest.raises(ValueError, match="zero"):
        queries.rewards_report(spark, sample_dir, **{threshold: 0})


def test_rankings_are_sorted(spark, sample_dir):
    revenues = [row.revenue for row in queries.top_films(spark, sample_dir).collect()]
    assert revenues == sorted(revenues, reverse=True)
    ranks = [
        row.row_no
        for row in queries.revenue_film_city_month(spark, sample_dir).collect()
    ]
    assert ranks == list(range(1, 11))


def test_cube_grouping_sets_sum_to_same_total(spark, awkward_dir):
    cube = sales.build_store_cube(
        *read_tables(spark, awkward_dir, "payments", "rentals", "inventory")
    )
    cells = cube.subtotals()
    totals = (
        cells.groupBy(cells.month.isNull(), cells.country.isNull())
        .sum("revenue")
        .collect()
    )
    assert len(totals) == 4 and len({total[2] for total in totals}) == 1
