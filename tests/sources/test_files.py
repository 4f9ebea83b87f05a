import csv
import gzip
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from starwright.sources import files
from starwright.sources.database_csv import read_database_csv
from starwright.sources.json_paths import read_json_paths
from starwright.sources.packed import parse_csv_records, extract_json_items, pack_files
from starwright.sources.sas import resolve_arrow_path, read_sas
from tests.support.frames import make_dataframe, collect_sorted_tuples, write_json_lines


def test_read_json_is_recursive_and_ignores_non_json_files(spark, tmp_path):
    write_json_lines(tmp_path / "a/b/c/deep.json", {"n": 1}, {"n": 2, "extra": "x"})
    (tmp_path / "marked.json").write_text('{"n": 3}\n\n', encoding="utf-8-sig")
    (tmp_path / "a/packed.json.gz").write_bytes(gzip.compress(b'{"n": 4}'))
    (tmp_path / "a/notes.txt").write_text("not JSON")
    assert collect_sorted_tuples(files.read_json(spark, str(tmp_path), "n int")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert files.read_json(spark, str(tmp_path)).dtypes == [
        ("extra", "string"),
        ("n", "bigint"),
    ]


def test_read_json_fails_on_schema_mismatch(spark, tmp_path):
    write_json_lines(tmp_path / "a.json", {"n": 1}, {"n": "many"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_json(spark, str(tmp_path), "n int").collect()


def test_json_paths_map_to_columns_by_position(spark, tmp_path):
    record = {"user": {"id": 7, "tags": ["a", "b"]}, "odd name": 0.1 + 0.2}
    write_json_lines(tmp_path / "a.json", record, {})
    paths = ["$.user.tags[1]", "$['odd name']", "$['user'].id", "$.user.tags[5]"]
    df = read_json_paths(
        spark, str(tmp_path), "a string, b double, c int, d int", paths
    )
    assert collect_sorted_tuples(df) == [
        (None, None, None, None),
        ("b", 0.1 + 0.2, 7, None),
    ]
    with pytest.raises(ValueError, match="paths"):
        read_json_paths(spark, str(tmp_path), "a string", paths)
    with pytest.raises(ValueError, match="not a path"):
        read_json_paths(spark, str(tmp_path), "a string", ["$.user.*"])


@pytest.mark.parametrize("quote_all", [False, True])
@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, quote_all, separator
):
    rng = random.Random(7)
    alphabet = [
        '"',
        "\\",
        ",",
        ";",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "a",
        "é",
        "😀",
        "'",
        "\0",
    ]

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    rows = [
        (
            generate_text(),
            generate_text(),
            datetime(2017, 3, 12, 2, 30, 0, n),
            generate_text(),
        )
        for n in range(2000)
    ]
    schema = "a string, b string, at timestamp_ntz, c string"
    output_dir = str(tmp_path / "out")
    files.write_csv(
        make_dataframe(spark, schema, rows),
        output_dir,
        separator=separator,
        quote_all=quote_all,
    )
    assert collect_sorted_tuples(
        files.read_csv(spark, output_dir, schema, separator=separator)
    ) == sorted(rows)


def test_read_csv_handles_crlf_and_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,name\r\n1,"x, y"\r\n2,\r\n')
    df = files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("n", "int"), ("name", "string")]
    assert collect_sorted_tuples(df) == [(1, "x, y"), (2, None)]


@pytest.mark.parametrize("split_bytes", [1000, 2**20])
def test_multiline_csv_is_never_split(spark, settings, tmp_path, split_bytes):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rows = [(i, 'two "long"\nlines') for i in range(500)]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("n", "name"), *rows])
    assert (
        collect_sorted_tuples(
            files.read_csv(spark, str(tmp_path), "n int, name string")
        )
        == rows
    )


@pytest.mark.parametrize("split_bytes", [97, 1000, 2**20])
def test_non_multiline_csv_returns_same_rows_for_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    line_endings = ["\n", "\r\n", "\n\n", "\r\n  \r\n"]
    records = "".join(f'{i},"a, b"{line_endings[i % 4]}' for i in range(500))
    (tmp_path / "large.csv").write_bytes(f"n,name\n{records}".encode())
    df = files.read_csv(spark, str(tmp_path), "n int, name string", line_breaks=False)
    assert collect_sorted_tuples(df) == [(i, "a, b") for i in range(500)]
    assert (df.rdd.getNumPartitions() > 1) == (split_bytes < len(records))


def test_database_csv_distinguishes_null_from_empty(spark, tmp_path):
    escaped_record = r'3,"a,""b""","{x,NULL,""null"","""",""{\"",\\} é""}"'
    records = ["1,,", '2,"",{}', escaped_record, '4," \n",{y}']
    (tmp_path / "export.csv").write_text("\n".join(records))
    assert collect_sorted_tuples(
        read_database_csv(spark, str(tmp_path), "n int, t string, l array<string>")
    ) == [
        (1, None, None),
        (2, "", []),
        (3, 'a,"b"', ["x", None, "null", "", '{",\\} é']),
        (4, " \n", ["y"]),
    ]
    for mismatched_schema in (
        "n int, t array<string>, l string",
        "n int, t string, l array<int>",
    ):
        with pytest.raises(Exception, match="is not of type"):
            read_database_csv(spark, str(tmp_path), mismatched_schema).collect()


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb", "a\nb"])
def test_database_csv_preserves_line_break_in_first_record(spark, tmp_path, text):
    (tmp_path / "export.csv").write_bytes(f'"{text}",1\n"{text}",2\n'.encode())
    df = read_database_csv(spark, str(tmp_path), "t string, n int")
    assert collect_sorted_tuples(df) == [(text, 1), (text, 2)]


def test_database_csv_handles_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"1,{a}\r\n2,\r\n")
    df = read_database_csv(
        spark, str(tmp_path), "n int, l array<string>", line_end="\r\n"
    )
    assert collect_sorted_tuples(df) == [(1, ["a"]), (2, None)]


def test_extract_json_items_allows_duplicate_keys_and_skips_malformed_files(spark):
    json_by_path = {
        "repeats": '{"items": [{"name": "a", "x": 1, "x": 2}], "status": 1, "status": 2}',
        "cut": '{"items": [{"name": "b"}], "status": "O',
        "continued": '{"items": [{"name": "c"}]} and more',
    }
    lines = make_dataframe(
        spark, "path string, line string", list(json_by_path.items())
    )
    assert collect_sorted_tuples(
        extract_json_items(lines, "(.*)", ["file"], "$.items", "name")
    ) == [("repeats", 0, "a")]


def test_read_csv_supports_custom_null_marker(spark, tmp_path):
    (tmp_path / "a.csv").write_text('null;;"";x\n')
    schema = "a int, b int, c string, d string"
    df = files.read_csv(
        spark, str(tmp_path), schema, separator=";", header=False, null_word="null"
    )
    assert collect_sorted_tuples(df) == [(None, None, None, "x")]


def test_parses_csv_and_json_from_packed_files(spark, tmp_path):
    root = tmp_path / "open data"
    (root / "geo").mkdir(parents=True)
    (root / "list.csv").write_bytes(
        b'\xef\xbb\xbfid,name\r\n1,"a,""b"""\r\n\r\nnull,\r\n3\r\n'
    )
    (root / "geo/A+B 100%.json").write_text(
        '[\n {"name": "x"},\n 3,\n {"name": "y"}\n]\n'
    )
    lines = pack_files(spark, str(root))
    assert ("list.csv", 1, "id,name") in collect_sorted_tuples(lines)

    records = parse_csv_records(
        lines, "list.csv", ["id", "name"], null_word="null"
    ).drop("line")
    assert collect_sorted_tuples(records) == [
        (2, "1", 'a,"b"', None),
        (4, None, None, None),
        (5, "3", None, "3"),
    ]
    items = extract_json_items(lines, r"geo/(.*)\.json", ["place"], "$", "name")
    assert collect_sorted_tuples(items) == [("A+B 100%", 0, "x"), ("A+B 100%", 2, "y")]


def test_missing_input_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sas(spark, str(tmp_path), "x double")
    with pytest.raises(FileNotFoundError):
        pack_files(spark, str(tmp_path / "missing"))
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        files.read_gzip_parts(spark, str(tmp_path / "part-"), "x int", ";")


@pytest.mark.parametrize("path", ["/data/a b.sas7bdat", "file:/data/a b.sas7bdat"])
def test_resolve_arrow_path_accepts_hadoop_paths(path):
    filesystem, resolved_path = resolve_arrow_path(path)
    assert (filesystem.type_name, resolved_path) == ("local", "/data/a b.sas7bdat")
