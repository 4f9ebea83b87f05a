"""Test that every report with a DuckDB reference query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor, wait
from importlib import import_module

import pytest

from starwright.jobs import REPORTS
from tests.support.comparison import assert_matches_sql

# These reports have no unique expected result in SQL and are covered by their packages' tests.
CHECKED_ELSEWHERE = {
    "access_log_custom_parse",
    "approx_distinct_listeners",
    "approx_heavy_endpoints",
    "approx_trip_duration_quantiles",
    "arrivals_without_sparse_columns",
    "artist_name_anomalies",
    "part_of_speech_tagging",
    "recoverable_plays",
    "rental_star_load",
    "word_tags",
}


def compare(spark, name, data_dir):
    report = REPORTS[name]
    sql_module = import_module(report.__module__.replace(".queries", ".sql"))
    assert_matches_sql(
        report(spark, data_dir), getattr(sql_module, name.upper()), data_dir
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a serial run leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["comparisons"] == request.param
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(compare, spark, name, data_dir)
            for name in sorted(selected)
        }
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", sorted(set(REPORTS) - CHECKED_ELSEWHERE))
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()
