"""Decode archived HTTP bodies from their raw wire format to text."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator, Mapping

MAX_DECOMPRESSED_BYTES = 2**27

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = rb"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(_CHARSET, re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta\s[^>]*?" + _CHARSET, re.IGNORECASE)
# HTML requires the charset declaration to appear within this many leading bytes.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# zlib wbits values to try per encoding. Servers send "deflate" with or without the zlib header.
_WINDOW_BITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}


class BodyDecodeError(ValueError):
    """Raised when an HTTP body cannot be decoded to text."""


def decode_body(
    headers: Mapping[str, str],
    body: bytes,
    max_inflated_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> str:
    """Dechunk, decompress and decode ``body``. Header names must be lower-case.

    The charset comes from a byte-order mark, the header or a ``meta`` tag, defaulting to UTF-8.
    Undecodable bytes become U+FFFD, and a truncated body returns partial text. Raises
    ``BodyDecodeError`` if a content or transfer encoding is unknown, the compressed data is
    corrupt, or the decompressed size exceeds ``max_inflated_bytes``.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if encoding == "chunked":
            # Some crawlers dechunk the body but leave the header unchanged.
            body = b"".join(_iter_chunks(body)) if _CHUNK_SIZE.match(body) else body
        elif encoding != "identity":
            body = _decompress(body, encoding, max_inflated_bytes)
    for charset in _iter_declared_charsets(headers.get("content-type", ""), body):
        try:
            # Re-encode to replace lone surrogates, which Spark strings cannot represent.
            return body.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    end = 0
    while (header := _CHUNK_SIZE.match(body, end)) and (size := int(header[1], 16)):
        end = min(header.end() + size, len(body))
        yield body[header.end() : end]


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding not in _WINDOW_BITS:
        raise BodyDecodeError(f"unknown coding {encoding}")
    for window_bits in _WINDOW_BITS[encoding]:
        try:
            decompressed = zlib.decompressobj(window_bits).decompress(
                body, max_bytes + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise BodyDecodeError(f"inflates to over {max_bytes} bytes")
        return decompressed
    raise BodyDecodeError(f"damaged {encoding} data")


def _iter_declared_charsets(content_type: str, body: bytes) -> Iterator[str]:
    """Yield the declared charsets in order of precedence."""
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    header_charsets = _HEADER_CHARSET.findall(content_type.encode())
    for label in header_charsets + _META_CHARSET.findall(body, 0, _DECLARATION_BYTES):
        # Browsers treat these labels as Windows-1252, and pages rely on it.
        is_cp1252_alias = label.lower() in (
            b"ascii",
            b"us-ascii",
            b"latin1",
            b"iso-8859-1",
        )
        yield "cp1252" if is_cp1252_alias else label.decode()
