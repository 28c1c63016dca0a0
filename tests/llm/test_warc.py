"""Tests that WARC records are read exactly once for any split size, using synthetic pages and corruption."""

import gzip
import io
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up_texts import CONFLICTING_COLUMN_NAMES, generate_text
from tests.made_up_feeds import frame
from tillbook.llm import jobs
from tillbook.llm.definitions import ARCHIVED_PAGES_SQL
from tillbook.llm.warc import parse_page_id, read_warc, write_warc
from tillbook.llm.warc_records import WarcReader, CorruptArchiveError, format_member

PAGE_SCHEMA = "page_id long, url string, html string"


def build_archive(blocks, level=6):
    return b"".join(
        format_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_blocks_by_split(content, split_bytes):
    reader = WarcReader(io.BytesIO(content), len(content), "trial")
    offsets = range(0, len(content), split_bytes)
    return [
        record.block
        for offset in offsets
        for record in reader.records(offset, offset + split_bytes)
    ]


def test_records_are_read_exactly_once_for_any_split_size():
    blocks = [
        b"",
        b"\x1f\x8b\x08\x00 magic",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        gzip.compress(b"WARC/"),
    ]
    content = build_archive(blocks, level=0)
    for split_bytes in range(1, len(content) + 2):
        assert read_blocks_by_split(content, split_bytes) == blocks


@pytest.mark.parametrize("level", [0, 6])
def test_archive_nested_in_payload_is_not_parsed_as_records(level):
    nested_archive = build_archive(Random(seed).randbytes(3000) for seed in range(60))
    blocks = [b"before", nested_archive, b"after", nested_archive]
    assert read_blocks_by_split(build_archive(blocks, level), 20_000) == blocks


@pytest.mark.parametrize("split_bytes", [700, 30_000, 10**6])
def test_corrupt_archive_raises_error(split_bytes):
    archive = build_archive(Random(seed).randbytes(5000) for seed in range(30))
    for offset in (0, 5100, 90_000, len(archive) - 6):
        content = bytearray(archive)
        content[offset] ^= 0xFF
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(content, split_bytes)
    for content in (archive[:-3], gzip.compress(gzip.decompress(archive))):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(content, split_bytes)


def test_reads_record_from_third_party_writer(spark, tmp_path):
    block = b"HTTP/1.0 404 Not Found\r\nServer: trial\r\n\r\n\xff\r\n\r\n"
    header = (
        "WARC/1.0\r\nwarc-type:response\r\nX-Note: one\r\n two\r\n"
        f"WARC-Payload-Digest: SHA1:{'Ab' * 20}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    (tmp_path / "a b.warc.gz").write_bytes(
        gzip.compress(header.encode() + block + b"\r\n\r\n")
    )
    (record,) = read_warc(spark, str(tmp_path), split_bytes=64).collect()
    assert (record.record_type, record.payload) == ("response", b"\xff\r\n\r\n")
    assert (record.warc_fields["x-note"], record.payload_sha1) == ("one two", "ab" * 20)
    assert (record.http_status_line[9:12], record.http_fields) == (
        "404",
        {"server": "trial"},
    )


def test_edge_case_pages_round_trip_with_1000_byte_revisit_threshold(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_text = generate_text(1, 60_000)
    url = "http://example.com/"
    rows = [
        *[(page_id, url, at_threshold) for page_id in (None, -1, 2, 2, 7, 7)],
        *[(page_id, url, below_threshold) for page_id in (3, 4)],
        *[
            (2, "http://example.com/a b\r\nWARC-Type: x", long_text),
            (5, None, None),
            (6, "", ""),
        ],
    ]
    pages_df = frame(spark, PAGE_SCHEMA, rows).repartition(2)
    pages_df = pages_df.select(
        "*",
        *[F.lit(1).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "refers_to")],
    )
    write_warc(pages_df, str(tmp_path / "out"))
    records_df = read_warc(spark, str(tmp_path / "out"), split_bytes=20_000).select(
        parse_page_id("record_id"),
        "target_uri",
        "record_type",
        parse_page_id("refers_to"),
        "payload",
    )
    expected = [
        *[(page_id, url, "revisit", 7, b"") for page_id in (None, -1, 2, 2)],
        *[(7, url, "response", None, at_threshold.encode())] * 2,
        *[
            (page_id, url, "response", None, below_threshold.encode())
            for page_id in (3, 4)
        ],
        (
            2,
            "http://example.com/a%20b%0D%0AWARC-Type:%20x",
            "response",
            None,
            long_text.encode(),
        ),
        *[(page_id, "about:blank", "response", None, b"") for page_id in (5, 6)],
    ]
    assert_same_rows(records_df, expected)

    pq.write_table(
        frame(spark, PAGE_SCHEMA, rows).toArrow(), tmp_path / "pages.parquet"
    )
    assert_matches_sql(
        jobs.archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(frame(spark, PAGE_SCHEMA, []), str(tmp_path / "out")).collect() == []
    )
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_archived_pages_match_reference_sql(spark, medium_sample):
    assert_matches_sql(
        jobs.archived_pages(spark, medium_sample), ARCHIVED_PAGES_SQL, medium_sample
    )
