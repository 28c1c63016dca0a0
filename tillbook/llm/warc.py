"""Read and write ``.warc.gz`` web archives. Each file is read in parallel splits."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import BATCH_BYTES, Columns, map_partitions
from tillbook.llm.warc_records import (
    WarcReader,
    WarcRecord,
    format_headers,
    format_member,
)
from tillbook.llm.workers import (
    list_files,
    create_output_folder,
    open_file,
    publish_file,
)
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.session import materialize

SPLIT_BYTES = 16 << 20

RECORD_SCHEMA = """
    path string, offset long, record_type string, record_id string, target_uri string,
    refers_to string, payload_sha1 string, warc_fields map<string, string>,
    http_status_line string, http_fields map<string, string>, payload binary
"""

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SHA1_FIELD = re.compile(r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record of the ``.warc.gz`` files under ``path`` exactly once, as ``RECORD_SCHEMA``.

    No index is needed. Each task scans a split of ``split_bytes`` for the gzip magic number,
    validates candidates by decoding them, and reads the records that start within the split.
    ``payload`` is the HTTP body as stored, or the whole block for non-HTTP records;
    ``payload_sha1`` is the declared digest in hex. A folder without archives returns no rows.
    Archives that are corrupt, or compressed as a whole rather than per record, raise an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with io.BufferedReader(open_file(split["path"]), BATCH_BYTES) as file:
                reader = WarcReader(file, split["length"], split["path"])
                records = reader.records(split["start"], split["start"] + split_bytes)
                yield from _batch_records(split["path"], records)

    files = list_files(spark, path, "*.warc.gz").filter("length > 0")
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(split_offsets))
    return map_partitions(
        splits.repartition(max(splits.count(), 1)), read_partition, RECORD_SCHEMA
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to a new folder, one WARC file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records that refer to it. A null
    ``html`` is written as an empty payload, a null ``url`` as ``about:blank``, and null ids sort
    lowest. Duplicate rows produce duplicate records; other columns are ignored. Returns each file's
    ``path`` and ``n_records``.
    """
    output_dir = create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # SHA-1 has known collisions, so compare payloads by SHA-256.
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/part-{TaskContext.get().partitionId():07d}.warc.gz"
        n_records = 0
        with publish_file(path) as stream:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for page in batch.to_pylist():
                    stream.write(_format_page_member(captured_at, **page))
        yield [path], [n_records]

    with_revisits = lookup(
        rows, _find_revisits(rows), ["page_id", "content"], nulls_match=True
    )
    return materialize(
        map_partitions(
            with_revisits.drop("content"),
            write_partition,
            "path string, n_records long",
        )
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`write_warc`, or return null."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Find the duplicate pages to write as revisit records. Only ids and digests are shuffled."""
    digests = materialize(rows.select("page_id", "content")).filter(
        "content IS NOT NULL"
    )
    responses = digests.groupBy("content").agg(F.max("page_id").alias("refers_to"))
    duplicates = lookup(digests, responses, ["content"]).filter(
        "NOT page_id <=> refers_to"
    )
    revisits = materialize(duplicates.distinct())
    return broadcast_if_small(revisits, revisits.count())


def _format_page_member(
    captured_at: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{'unknown' if page_id is None else page_id}:{digest}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_headers = format_headers("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return format_member(fields, http_headers + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{_PAGE_URN}{refers_to}:{digest}>"
    return format_member(fields, http_headers)


def _batch_records(path: str, records: Iterator[WarcRecord]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(path, record))
        buffered_bytes += len(record.block) + record.end - record.start
        if buffered_bytes >= BATCH_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(path: str, record: WarcRecord) -> tuple:
    fields = record.fields
    header_values = map(
        fields.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    sha1_match = _SHA1_FIELD.fullmatch(fields.get("warc-payload-digest", "").lower())
    sha1_hex = sha1_match and (
        sha1_match[2] or base64.b32decode(sha1_match[1], casefold=True).hex()
    )
    return path, record.start, *header_values, sha1_hex, fields, *record.http_message()
