"""Tests for token file round trips and per-frame detection of simulated corruption."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    library_ids,
    generate_text,
)
from tillbook.llm.seekable import CorruptFileError
from tillbook.llm.settings import TRAINING_TOKENIZER
from tillbook.llm.token_files import TokenFile, read_token_files, write_token_files
from tillbook.llm.workers import publish_file


def expected_file_layout(rows, end_id):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    token_ids = [library_ids(TRAINING_TOKENIZER, text) + [end_id] for _, text in rows]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "odd 100%"
    files_df = write_token_files(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        str(path),
        TRAINING_TOKENIZER,
        2,
        4,
    )
    assert files_df.selectExpr("count(*)", "sum(n_docs)").first() == (
        4,
        len(EDGE_CASE_DOCUMENTS),
    )
    return path


def test_round_trip_orders_documents_by_id(spark, folder):
    assert_same_rows(
        read_token_files(spark, str(folder)),
        expected_file_layout(EDGE_CASE_DOCUMENTS, 2),
    )


def test_filtering_by_doc_id_preserves_start_offsets(spark, folder):
    expected = [
        row for row in expected_file_layout(EDGE_CASE_DOCUMENTS, 2) if row[0] in (3, 40)
    ]
    assert_same_rows(read_token_files(spark, str(folder), [3, 40, 999]), expected)


@pytest.mark.parametrize("frequent_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_files(spark, tmp_path, frequent_id):
    rows = [(frequent_id if i < 90 else i, generate_text(i, 20)) for i in range(120)]
    path = str(tmp_path / "tokens")
    files_df = write_token_files(
        create_documents_df(spark, rows), path, TRAINING_TOKENIZER, 2, files=6
    )
    assert max(file.n_docs for file in files_df.collect()) <= 30
    assert_same_rows(read_token_files(spark, path), expected_file_layout(rows, 2))


def test_standard_zstd_reader_returns_only_token_ids(folder):
    content = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    stream = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    expected = [
        token
        for *_, token_ids in expected_file_layout(EDGE_CASE_DOCUMENTS, 2)
        for token in token_ids
    ]
    assert np.frombuffer(stream.readall(), "<u2").tolist() == expected


def test_corruption_is_detected_and_other_frames_remain_readable(folder):
    original = min(folder.glob("*.zst")).read_bytes()
    valid_file = TokenFile(pa.BufferReader(original), "sound")
    first_checksum_offset = len(original) - 9 - 12 * (len(valid_file.doc_ids) + 1) + 8
    for offset in (20, first_checksum_offset):
        content = bytearray(original)
        content[offset] ^= 1
        corrupt_file = TokenFile(pa.BufferReader(content), "damaged")
        assert corrupt_file[1].tolist() == valid_file[1].tolist()
        with pytest.raises(CorruptFileError, match="frame 0"):
            corrupt_file[0]
    for truncated in (b"", original[:-1], original[1:]):
        with pytest.raises(CorruptFileError):
            TokenFile(pa.BufferReader(truncated), "cut")


@pytest.mark.parametrize("rows", [[], [(1, "wide ids")]], ids=["empty", "wide"])
def test_round_trip_handles_empty_input_and_token_ids_above_uint16(
    spark, tmp_path, rows
):
    path = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, rows), path, TRAINING_TOKENIZER, end_id=70_000
    )
    assert_same_rows(read_token_files(spark, path), expected_file_layout(rows, 70_000))


def test_write_rejects_existing_directory_and_read_rejects_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), TRAINING_TOKENIZER, 2
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_failed_write_is_not_published_and_retry_overwrites_file(tmp_path):
    target = tmp_path / "part-0"
    with pytest.raises(ConnectionError), publish_file(f"file:{target}") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for content in (b"first", b"second"):
        with publish_file(f"file:{target}") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"second"]
