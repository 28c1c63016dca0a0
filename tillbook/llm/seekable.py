"""Reader and writer for the Zstandard seekable format.

A file contains independent frames followed by a seek table of their sizes and checksums. The seek
table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tillbook.llm.batches import lengths_to_offsets

# Magic numbers, flag and layouts defined by the format spec. All integers are little-endian.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated, has the wrong format or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Appends frames to a stream. Call :meth:`finish` to write the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._table = bytearray()

    def add_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, content: bytes) -> None:
        """Add a metadata frame, listed in the seek table but omitted from decompressed output."""
        self._append(
            _build_skippable_frame(_METADATA_MAGIC, self._compressor.compress(content)),
            b"",
        )

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._table) // _SEEK_TABLE_ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reads individual frames by index. Only the seek table is read on open."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        self._require(table_end >= 0, "it is too short")
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        table_start = table_end - n_frames * _SEEK_TABLE_ENTRY.size
        has_seek_table = (magic, flags) == (
            _FOOTER_MAGIC,
            _CHECKSUM_FLAG,
        ) and table_start >= 0
        self._require(has_seek_table, "it does not end in a seek table with checksums")
        table = np.frombuffer(file.read_at(table_end - table_start, table_start), "<u4")
        compressed_sizes, self.sizes, self._checksums = table.reshape(-1, 3).T
        self._starts = lengths_to_offsets(compressed_sizes).tolist()
        expected_table_start = self._starts[-1] + _SKIPPABLE_HEADER.size
        self._require(
            expected_table_start == table_start, "its seek table does not cover it"
        )

    def frame(self, index: int) -> bytes:
        content = self._decompress(index, skip=0)
        self._require(
            _checksum(content) == self._checksums[index], f"frame {index} has changed"
        )
        return content

    def note(self, index: int) -> bytes:
        return self._decompress(index, skip=_SKIPPABLE_HEADER.size)

    def _decompress(self, index: int, skip: int) -> bytes:
        start = self._starts[index] + skip
        end = self._starts[index + 1]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"{self._name}: frame {index} cannot be read: {error}"
            ) from error

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name}: {message}.")
