"""Tests for reading CSV deliveries, using synthetic malformed files."""

import gzip

import pytest

from tests.comparison import assert_same_rows
from tillbook.sources.csv_files import (
    CsvSource,
    UnreadableDelivery,
    check_no_hidden_csv_files,
)


def read(spark, source_dir, files):
    for name, content in files.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return CsvSource(spark, str(source_dir), ["a", "b"]).rows()


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    files = {
        "plain.csv": "a,b\n1,2\n",
        "swapped.csv": '\ufeff"b","a"\r\n4,3\r\n',
        "2025/other (1) 100%+[x].csv": "\n \t\nextra,a\nx,5\n",
        "packed.csv.gz": gzip.compress(b"b\n6\n"),
        "header only.csv": "a,b",
        "empty.csv": "",
    }
    df = read(spark, tmp_path, files)
    assert df.columns == ["a", "b", "extra", "_source_file"]
    expected = [
        ("1", "2", None, "plain.csv"),
        ("3", "4", None, "swapped.csv"),
        ("5", None, "x", "2025/other (1) 100%+[x].csv"),
        (None, "6", None, "packed.csv.gz"),
    ]
    assert_same_rows(df, expected)


def test_preserves_raw_values(spark, tmp_path):
    expected_by_line = {
        " 007 ,#x": (" 007 ", "#x"),
        '"1,5","say \\"hi\\""': ("1,5", 'say "hi"'),
        '"",': (None, None),
        "short": ("short", None),
        "too,long,line": ("too", "long"),
        "a,b": ("a", "b"),
        "\x1a": ("\x1a", None),
        "null,NaN": ("null", "NaN"),
    }
    df = read(spark, tmp_path, {"f.csv": "\n\n".join(["a,b", *expected_by_line])})
    assert_same_rows(df.select("a", "b"), list(expected_by_line.values()))


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f"{number},x" for number in range(2000)]
    df = read(spark, tmp_path, {"f.csv": "\n".join(["b,a", *lines])})
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(
        df.select("a", "b"), [("x", str(number)) for number in range(2000)]
    )


@pytest.mark.parametrize("blank_bytes", [0, 31, 32, 33, 70])
def test_drops_only_first_header_regardless_of_split_boundaries(
    spark, tmp_path, configure, blank_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "32"})
    files = {
        "f.csv": "\n" * blank_bytes + "b,a\n" * 20,
        "g.csv": "a\n1",
        "h.csv": "a\n1",
    }
    df = read(spark, tmp_path, files).select("a", "b")
    assert_same_rows(df, [("a", "b")] * 19 + [("1", None)] * 2)


def test_reports_hidden_csv_files_that_spark_would_skip(spark, tmp_path):
    read(
        spark,
        tmp_path,
        dict.fromkeys(["_SUCCESS", ".f.csv.crc", "_temporary/0/f.csv"], "a"),
    )
    check_no_hidden_csv_files(spark, str(tmp_path))
    read(spark, tmp_path, dict.fromkeys(["_late.csv", ".old/f.CSV"], "a"))
    with pytest.raises(UnreadableDelivery, match=r"\['.old/f.CSV', '_late.csv'\]"):
        check_no_hidden_csv_files(spark, str(tmp_path))


def test_conflicting_column_names_get_numeric_suffix(spark, tmp_path):
    df = read(spark, tmp_path, {"f.csv": "A,a,,_source_file\n1,2,3,4\n"})
    assert df.first().asDict() == {
        "a": "2",
        "b": None,
        "A_2": "1",
        "_source_file_2": "4",
        "_source_file": "f.csv",
    }
