"""File listing and bounded, block-by-block reads for use inside Spark tasks."""

from __future__ import annotations

import codecs
import hashlib
import io
import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_FIRST_LINE_BYTES = 2**12


def can_open(uri: str) -> bool:
    """Return whether tasks can access the URI's file system without Spark's readers."""
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def entries(uri: str) -> Iterator[dict[str, Any]]:
    """Yield metadata for a directory's immediate children, or for a single file.

    ``size_bytes`` is ``None`` for subdirectories. As in Spark, children whose names start with
    ``_`` or ``.`` are skipped.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    if (path_info := filesystem.get_file_info(path)).is_file:
        uri_infos = [(uri, path_info)]
    else:
        children = _iter_dir_entries(filesystem, path)
        visible = (
            info for info in children if not info.base_name.startswith(("_", "."))
        )
        uri_infos = ((f"{uri}/{quote(info.base_name)}", info) for info in visible)
    for entry_uri, info in uri_infos:
        size = info.size if info.is_file else None
        yield {
            "uri": entry_uri,
            "size_bytes": size,
            "modified_ms": (info.mtime_ns or 0) // 10**6,
        }


def walk(uri: str) -> Iterator[dict[str, Any]]:
    """Recursively yield the ``entries`` metadata of every file under a directory."""
    for entry in entries(uri):
        yield from walk(entry["uri"]) if entry["size_bytes"] is None else [entry]


def inspect_csv_file(uri: str, block_bytes: int) -> dict[str, Any]:
    """Fingerprint a CSV file, count its records and split it into blocks in one streaming pass.

    The first block is returned as ``content``. Each later block is described by its byte range,
    checksum and the number of preceding records, so that any task can parse it.
    """
    digest = hashlib.sha256()
    later_blocks = []
    content = b""
    size = 0
    line_count = 0
    with _open_stream(uri, compression=None) as stream:
        for block in _iter_blocks(stream, block_bytes):
            if line_count:
                block_info = {
                    "start": size,
                    "length": len(block),
                    "checksum": zlib.crc32(block),
                }
                later_blocks.append({**block_info, "records_before": line_count - 1})
            else:
                content += block
            digest.update(block)
            size += len(block)
            line_count += len(
                _split_lines(
                    block if line_count else content.removeprefix(codecs.BOM_UTF8)
                )
            )
    return {
        "fingerprint": digest.hexdigest(),
        "size_bytes": size,
        "records": max(line_count - 1, 0),
        "content": content,
        "header": (
            _split_lines(content.removeprefix(codecs.BOM_UTF8))[0]
            if later_blocks
            else None
        ),
        "later_blocks": later_blocks,
    }


def read_block(
    uri: str, header: bytes, start: int, length: int, checksum: int
) -> bytes:
    """Read a block, verify its checksum and prepend the header to make it a standalone CSV."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        block = file.read_at(length, start)
    if zlib.crc32(block) != checksum:
        raise OSError(f"{uri} changed while it was being read")
    return codecs.BOM_UTF8 + header + b"\r\n" + block


def read_first_line(uri: str) -> bytes | None:
    """Return the first non-empty line of a plain or compressed file without reading the rest."""
    with _open_stream(uri, compression="detect") as stream:
        blocks = (
            block.removeprefix(codecs.BOM_UTF8)
            for block in _iter_blocks(stream, _FIRST_LINE_BYTES)
        )
        return next(
            (line for block in blocks for line in block.splitlines() if line), None
        )


def _iter_dir_entries(files: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Arrow lists eagerly, so local paths use ``os.scandir``."""
    if not isinstance(files, fs.LocalFileSystem):
        yield from files.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as dir_entries:
        infos = (files.get_file_info(entry.path) for entry in dir_entries)
        yield from (info for info in infos if info.type != fs.FileType.NotFound)


@contextmanager
def _open_stream(uri: str, compression: str | None) -> Iterator[BinaryIO]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path, compression) as stream:
        yield io.BufferedReader(stream)


def _iter_blocks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield blocks of roughly ``size`` bytes, aligned to line boundaries."""
    while block := stream.read(size):
        yield block if block.endswith(b"\n") else block + stream.readline()


def _split_lines(block: bytes) -> list[bytes]:
    return list(filter(None, block.replace(b"\r\n", b"\n").split(b"\n")))
