"""Test physical plan properties that only affect performance at scale."""

import re
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starwright.jobs import REPORTS
from starwright.operators import skew
from starwright.operators.joins import prepare_for_skew_join
from starwright.plans.plays import facts
from starwright.plans.plays.warehouse_load import cast_event_types
from starwright.sources.datasets import read_table, read_tables, write_table
from tests.support.frames import get_final_plan, source

# These reports write eagerly when built, so their plan is only a scan of the output table.
WRITE_REPORT_PATTERN = re.compile(
    r"_load$|^stream_|^stage_|^star_|register|database|normalize|code_dim|^keyed"
)
PYTHON_UDF_REPORTS = {
    "access_log_custom_parse",
    "artist_name_anomalies",
    "recoverable_plays",
}


def get_initial_plan(spark, name, data_dir):
    return (
        REPORTS[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if not WRITE_REPORT_PATTERN.search(name)]
)
def test_reports_use_equi_joins_without_forced_broadcast(spark, sample_dir, name):
    plan = get_initial_plan(spark, name, sample_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    # pages_not_visited checks the row count of the page list before broadcasting it.
    assert ("BroadcastExchange" in plan) == (name == "pages_not_visited")
    assert bool(re.search("Python|MapInArrow|Pandas", plan)) == (
        name in PYTHON_UDF_REPORTS
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("plays_by_hour", "EqualTo(page,NextSong)"),
        ("olap_slice", "EqualTo(rating,PG-13)"),
        ("olap_dice", "In(city, [Bellevue,Lancaster])"),
        ("rewards_report", "GreaterThanOrEqual(payment_date,2017-07-01T00:00)"),
        ("inventory_status", "IsNull(return_date)"),
        ("ssb_one_dim", "LessThan(o_orderdate,1998-01-01T00:00)"),
        ("ssb_one_dim", "LessThanOrEqual(l_discount,0.04)"),
        ("ssb_two_dim", "EqualTo(r_name,AMERICA)"),
        ("ssb_drill", "GreaterThanOrEqual(o_orderdate,1997-12-01T00:00)"),
        ("top_product_averages", "LessThan(l_shipdate,1996-01-02T00:00)"),
        ("airport_points", "EqualTo(path,airports.csv)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_initial_plan(spark, name, sample_dir)


@pytest.fixture(scope="module")
def flooded_dir(spark, sample_dir, tmp_path_factory):
    """Write rental tables skewed by duplicates of one payment and rentals of one inventory item."""
    data_dir = str(tmp_path_factory.mktemp("flooded"))
    for name in ("payments", "rentals", "inventory", "films", "renters"):
        df = read_table(spark, sample_dir, name)
        hot_key_df = df.limit(1).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
        )
        if name == "rentals":
            hot_key_df = hot_key_df.withColumn("rental_id", -F.col("copy"))
        if name in ("payments", "rentals"):
            df = df.union(hot_key_df.drop("copy"))
        write_table(df, data_dir, name)
    return data_dir


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("olap_slice", r"EqualTo\(rating,PG-13\)"),
        ("olap_dice", r"In\(rating, "),
        ("olap_dice", r"DataFilters: \[[^\]]*dayofmonth"),
        ("customer_balance", r"LessThanOrEqual\(rental_date,"),
    ],
)
def test_salting_samples_once_and_preserves_pushdown(
    spark, monkeypatch, flooded_dir, name, pushed
):
    monkeypatch.setattr(
        skew, "_draw_sample", sample_spy := Mock(wraps=skew._draw_sample)
    )
    plan = get_initial_plan(spark, name, flooded_dir)
    assert "_salt" in plan and re.search(pushed, plan) and sample_spy.call_count == 1


def test_hot_key_in_single_file_is_split_across_join_tasks(
    spark, settings, flooded_dir
):
    settings({"spark.sql.adaptive.enabled": False})
    payments, rentals = read_tables(spark, flooded_dir, "payments", "rentals")
    joined = skew.join_chain(
        payments, skew.Link.to(rentals, "rental_id", "inventory_id")
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == payments.join(rentals, "rental_id").count()
        > 6 * max(partition_sizes)
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_initial_plan(spark, "top_cities", sample_dir)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "customer_id:bigint,amount:decimal(5,2)",
        "customer_id:bigint,city:string",
    ]


@pytest.mark.parametrize(
    "name", ["access_log_top", "access_log_largest", "approx_heavy_endpoints"]
)
def test_log_line_regex_is_evaluated_once(spark, sample_dir, name):
    assert get_initial_plan(spark, name, sample_dir).count("regexp_replace(") == 1


def test_artist_name_udfs_run_after_aggregation(spark, sample_dir):
    plan_nodes = get_initial_plan(
        spark, "artist_name_anomalies", sample_dir
    ).splitlines()
    udf_inputs = [
        child for node, child in pairwise(plan_nodes) if "ArrowEvalPython" in node
    ]
    assert len(udf_inputs) == 2 and all(
        re.search("Aggregate|Join", node) for node in udf_inputs
    )


@pytest.mark.parametrize(
    "fact",
    [
        facts.hashed_plays,
        lambda events, catalog: facts.deduplicate_matched_plays(
            events, catalog, ["start_time"]
        ),
        lambda events, catalog: facts.get_distinct_matched_plays(
            cast_event_types(events), catalog
        ),
        lambda events, catalog: events.join(
            prepare_for_skew_join(events.groupBy("song").count()), "song"
        ),
    ],
    ids=["hashed", "deduplicated", "distinct", "lookup"],
)
def test_hot_song_key_triggers_aqe_skew_join(spark, settings, fact):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    string_columns = ("artist", "user_id", "level", "location", "user_agent")
    events = spark.range(20_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, string(id), 'Hit') AS song",
        "if(id < 0, 'Home', 'NextSong') AS page",
        "double(id DIV 1000000) AS length",
        *(f"id AS {name}" for name in ("ts", "session_id", "item_in_session")),
        *(f"string(id DIV 1000000) AS {name}" for name in string_columns),
    )
    catalog = source(
        spark, "song_catalog", {"title": "Hit", "artist_name": "0", "duration": 0.0}
    )
    assert "skew=true" in get_final_plan(fact(events, catalog))
