"""Read and write WARC records (ISO 28500) as gzip members. Reads can start at any byte offset."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(r"WARC/\d+\.\d+")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 13
_SCAN_BYTES = 1 << 20
# Maximum size of a deflate stored block, which bounds any chain of false-positive members.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """No gzip member containing exactly one record was found at an expected record offset."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[str | None, dict[str, str], bytes]:
        """Return the HTTP start line, headers and body. A non-HTTP block is returned as the body."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, {}, self.block
        header, _, body = self.block.partition(_BLANK_LINE)
        return *_parse_headers(header), body


def format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_member(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize one record as a standalone gzip member."""
    header = format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, level, mtime=0)


def _parse_headers(header: bytes) -> tuple[str, dict[str, str]]:
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {
        name.strip().lower(): value.strip(" \t") for name, _, value in pairs
    }


class WarcReader:
    """Reader for an open ``.warc.gz`` file of ``size`` bytes."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

        Each split also validates the offset where the next one will resume. Reading all splits from
        byte 0 therefore validates every member, so corruption cannot be skipped silently.
        """
        offset = (
            next(filter(self._begins_chain, self._magic(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(end, self._size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._begins_chain(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or soon after byte {offset}."
            )

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for base in range(start, end, _SCAN_BYTES):
            self._file.seek(base)
            window = self._file.read(
                min(_SCAN_BYTES, end - base) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                base + match.start() for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _begins_chain(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` for more than one stored block, or to EOF.

        A nested ``.warc.gz`` is incompressible, so its valid members may appear verbatim inside the
        enclosing member. Such false positives never extend past the end of a stored block.
        """
        target_offset = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Return the record at ``offset``, or None if its header, length or checksum is invalid."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()

        def decompress_chunk() -> bool:
            chunk = b"" if decompressor.eof else self._file.read(_READ_BYTES)
            content.extend(decompressor.decompress(chunk))
            return bool(chunk)

        try:
            while (header_end := content.find(_BLANK_LINE)) < 0:
                if not (b"WARC/".startswith(content[:5]) and decompress_chunk()):
                    return None
            version, fields = _parse_headers(content[:header_end])
            if not (
                _VERSION.fullmatch(version)
                and fields.get("content-length", "").isdecimal()
            ):
                return None
            block_start = header_end + len(_BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            while len(content) <= block_end + len(_BLANK_LINE) and decompress_chunk():
                pass
        except zlib.error:
            return None
        if not decompressor.eof or content[block_end:] != _BLANK_LINE:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return WarcRecord(offset, end, fields, bytes(content[block_start:block_end]))
