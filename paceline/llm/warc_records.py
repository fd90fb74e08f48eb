"""Serialize and parse WARC 1.1 records (ISO 28500), reading content blocks lazily."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_LINE_END = b"\r\n"
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[!-9;-~]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_MAX_LINE_BYTES = 2**24


class WarcError(ValueError):
    """Raised when WARC data is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record with parsed headers (lowercase names) and an unread content block."""

    headers: dict[str, str]
    length: int
    stream: BinaryIO

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        return self.stream.read(self.length)


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and setting ``Content-Length`` from ``block``."""
    other_headers = {
        name: value
        for name, value in headers.items()
        if name.lower() != "content-length"
    }
    fields = _format_fields({**other_headers, "Content-Length": str(len(block))})
    return b"WARC/1.1" + _LINE_END + fields + block + 2 * _LINE_END


def format_http(
    status: int, headers: Mapping[str, str | None], payload: bytes
) -> bytes:
    """Serialize an HTTP response for use as a record's content block."""
    return (
        f"HTTP/1.1 {status} ".encode() + _LINE_END + _format_fields(headers) + payload
    )


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream, skipping content blocks the caller does not read."""
    while version := _read_line(stream):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"expected the start of a record, found {version[:40]!r}")
        lines = iter(lambda: _read_line(stream).rstrip(_LINE_END), b"")
        headers = _parse_fields(list(lines))
        if not headers.get("content-length", "").isdecimal():
            raise WarcError("a record has no valid Content-Length")
        record = Record(headers, int(headers["content-length"]), stream)
        block_end = stream.tell() + record.length
        yield record
        stream.seek(block_end, io.SEEK_SET)
        if stream.read(4) != 2 * _LINE_END:
            raise WarcError("a record is cut short or has a wrong Content-Length")


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Split an HTTP message into its status (``None`` for a request), headers and undecoded body."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    status_match = _STATUS.match(head)
    return (
        status_match and int(status_match[1]),
        _parse_fields(head.splitlines()[1:]),
        b"".join(body),
    )


def _read_line(stream: BinaryIO) -> bytes:
    """Read one header line, raising on an oversized line instead of consuming the rest of the file."""
    if len(line := stream.readline(_MAX_LINE_BYTES + 1)) > _MAX_LINE_BYTES:
        raise WarcError(f"a header line is longer than {_MAX_LINE_BYTES} bytes")
    return line


def _format_fields(fields: Mapping[str, str | None]) -> bytes:
    """Serialize header lines and the terminating blank line, percent-encoding control characters."""
    lines = []
    for name, value in fields.items():
        if not _FIELD_NAME.fullmatch(name):
            raise WarcError(f"{name!r} cannot be the name of a header")
        if value is not None:
            escaped_value = _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", value)
            lines.append(f"{name}: {escaped_value}\r\n")
    return "".join(lines).encode() + _LINE_END


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated headers' values with a comma."""
    fields: dict[str, str] = {}
    name = None
    for raw_line in lines:
        line = raw_line.decode(errors="replace")
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
