"""Test HTTP body decoding. All bodies are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm.http_text import BodyDecodeError, decode_body

TEXT = "<p>“Grüße”</p>"
BODY = TEXT.encode()


def encode_chunked(body, chunk_size):
    chunks = [
        body[start : start + chunk_size] for start in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize(
    ("headers", "body"),
    [
        ({}, BODY),
        ({"transfer-encoding": "chunked"}, BODY),
        ({"content-encoding": "deflate"}, zlib.compress(BODY)),
        ({"content-encoding": "deflate"}, zlib.compress(BODY, wbits=-15)),
        (
            {"content-encoding": "identity, deflate, GZIP"},
            gzip.compress(zlib.compress(BODY)),
        ),
        ({"content-encoding": "gzip"}, gzip.compress(BODY)[:-8]),
        ({"content-type": 'text/html; charset="ISO-8859-1"'}, TEXT.encode("cp1252")),
        ({"content-type": "text/html; charset=koi8-r"}, TEXT.encode("utf-16")),
        ({"content-type": "text/html; charset=no-such-set"}, BODY),
        ({"content-type": "text/html; charset=base64"}, BODY),
    ],
    ids=range(10),
)
def test_decodes_http_encodings_and_charsets(headers, body):
    assert decode_body(headers, body) == TEXT


def test_header_charset_takes_precedence_over_meta_charset():
    page = "<META charset='koi8-r'>привет"

    assert decode_body({"content-type": "text/html"}, page.encode("koi8-r")) == page
    assert (
        decode_body({"content-type": "text/html;charset=utf-8"}, page.encode()) == page
    )


@given(st.text().map("<".__add__), st.integers(1, 40))
def test_text_round_trips_through_gzip_and_chunked_encoding(text, chunk_size):
    headers = {"content-encoding": "gzip", "transfer-encoding": "chunked"}

    assert (
        decode_body(headers, encode_chunked(gzip.compress(text.encode()), chunk_size))
        == text
    )


def test_truncated_chunk_returns_partial_content():
    assert (
        decode_body({"transfer-encoding": "chunked"}, b"F" * 30 + b"\r\nabc") == "abc"
    )


@pytest.mark.parametrize(
    ("coding", "body", "reason"),
    [
        ("br", BODY, "unknown"),
        ("gzip", BODY, "damaged"),
        ("gzip", gzip.compress(b"x" * 101), "over"),
    ],
    ids=range(3),
)
def test_unsupported_corrupt_or_oversized_bodies_raise_with_reason(
    coding, body, reason
):
    assert (
        decode_body({"content-encoding": "gzip"}, gzip.compress(b"x" * 100), 100)
        == "x" * 100
    )
    with pytest.raises(BodyDecodeError, match=reason):
        decode_body({"content-encoding": coding}, body, max_inflated_bytes=100)
