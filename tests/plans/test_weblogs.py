import gzip
import random
import re
import time

import pytest

from starwright.operators.extension import make_python_udf
from starwright.plans.weblogs import parsing, queries, reports, sql
from starwright.plans.weblogs.loads import load_access_log
from tests.support.comparison import run_duckdb
from tests.support.frames import make_dataframe, collect_sorted_tuples

# Prefix of a synthetic log line; tests append valid or malformed suffixes.
LINE_PREFIX = 'host - - [28/Jun/2019:08:14:30 -0400] "GET '
REFERENCE_REQUEST_PATTERN = re.compile(r'(\S+)\s*(\S*)" (\d{3}) (\S+)', re.ASCII)


def test_linear_time_regex_matches_reference_regex(spark):
    rng = random.Random(11)
    fragments = ["/a", "b", '"', '" 200 5', '" 404 -', " ", " ", "\t", "\n", "é"]
    suffixes = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(20_000)
    }
    expected = [
        match.groups()
        for match in map(REFERENCE_REQUEST_PATTERN.match, suffixes)
        if match
    ]
    lines = make_dataframe(
        spark, "line string", [(LINE_PREFIX + suffix,) for suffix in suffixes]
    )
    parsed_df = parsing.parse_valid_requests(
        lines, "endpoint", "protocol", "response_code", "content_size"
    )
    assert len(expected) > 1000
    assert collect_sorted_tuples(parsed_df) == sorted(expected)


def test_long_truncated_line_is_rejected_quickly(spark):
    lines = make_dataframe(spark, "line string", [(LINE_PREFIX + "x" * 1_000_000,)])
    start_time = time.monotonic()
    assert parsing.parse_valid_requests(lines, "endpoint").isEmpty()
    assert time.monotonic() - start_time < 30


def test_loads_plain_and_gzip_logs_into_sql_table(spark, tmp_path, warehouse):
    (tmp_path / "logs/old").mkdir(parents=True)
    (tmp_path / "logs/access.log").write_text(f'{LINE_PREFIX}/a" 200 5\n\ncut\n')
    (tmp_path / "logs/old/access.log.1.gz").write_bytes(
        gzip.compress(f'{LINE_PREFIX}/b" 304 -'.encode())
    )
    load_access_log(spark, str(tmp_path / "logs"), warehouse, "hits")
    assert collect_sorted_tuples(
        spark.sql("SELECT endpoint, content_size, rejected_line FROM hits")
    ) == [
        (None, None, ""),
        (None, None, "cut"),
        ("/a", 5, None),
        ("/b", 0, None),
    ]


def test_parser_udf_supports_custom_log_format(spark):
    def parse(line):
        return dict(pair.split("=") for pair in line.split()) if "=" in line else None

    lines = make_dataframe(
        spark, "line string", [("host=a ms=1",), ("host=b",), ("host=b",), ("junk",)]
    )
    parser = make_python_udf(parse, "map<string,string>")
    assert collect_sorted_tuples(
        reports.top_values_by_field(lines, ["host"], 1, parser)
    ) == [("host", "b", 2)]


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_heavy_endpoint_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = dict(run_duckdb(sql.EXACT_ENDPOINT_COUNTS, data_dir)[1])
    total = sum(exact_counts.values())
    estimates = dict(queries.approx_heavy_endpoints(spark, data_dir).collect())
    assert all(
        endpoint in estimates
        for endpoint, count in exact_counts.items()
        if count >= 0.005 * total
    )
    for endpoint, estimate in estimates.items():
        assert exact_counts[endpoint] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[endpoint], abs=0.001 * total)


def test_custom_parser_extracts_fields_from_malformed_and_extended_lines(
    spark, tmp_path
):
    cases = {
        "": [],
        '  a - [b c]"" d"e\tf': ["a", "-", "b c", "", 'd"e\tf'],
        'a "never closed [b]': ["a"],
        'a [never closed "b"': ["a"],
        " ".join("abcdefghijk"): list("abcdefghi"),
    }
    df = make_dataframe(
        spark, "log_file string, line string", [("log", line) for line in cases] * 2
    )
    df.write.parquet(f"{tmp_path}/access_log.parquet")
    expected = [
        (line, *(fields + [None] * 9)[:9], len(fields))
        for line, fields in cases.items()
    ]
    assert collect_sorted_tuples(
        queries.access_log_custom_parse(spark, str(tmp_path))
    ) == sorted(expected * 2)
