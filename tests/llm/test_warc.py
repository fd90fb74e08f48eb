"""Tests for WARC round trips, filter pushdown and revisit records. All pages are synthetic."""

import gzip
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from paceline.llm.warc_records import (
    Record,
    WarcError,
    format_http,
    format_record,
    scan_records,
)
from paceline.llm.warc_source import WarcReader, read_warc, write_warc
from paceline.llm.web_archive import archive_inventory, archive_pages
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    collect_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n\ttwo\r\nX-Note: three\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 41\r\n\r\n"
    b"HTTP/1.1 404 Not Found\r\nServer: x\r\n\r\ngone\r\n\r\n"
)


def create_reader(folder, partition_bytes=2**20):
    schema = pa.schema({"record_type": pa.string(), "payload": pa.binary()})
    return WarcReader(
        str(folder), schema, partition_bytes, min_partitions=1, takes_filters=True
    )


def test_duplicate_payloads_meeting_size_threshold_become_revisits_of_max_id(
    spark, tmp_path
):
    html_at_threshold = "é" * 500
    html_below_threshold = "x" * 999
    injected_html = "\r\n\r\n" + EXTERNAL_WARC.decode() * 20_000
    pages = [
        (1, "http://a.example/", html_at_threshold, 3),
        (3, "http://a.example/\r\nWARC-Type: forged", html_at_threshold, None),
        (None, None, html_at_threshold, 3),
        (4, "", html_below_threshold, None),
        (5, "http://b.example/ü", html_below_threshold, None),
        (6, None, None, None),
        (7, None, injected_html, 8),
        *[(8, None, injected_html, None)] * 2,
    ]
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len((html or "").encode()),
            "payload_digest": hashlib.sha1((html or "").encode()).hexdigest(),
            "record_type": "revisit" if original_id else "response",
            "refers_to": original_id,
        }
        for page_id, _, html, original_id in pages
    ]

    date = F.timestamp_seconds(F.lit(86_400))
    archive_pages(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        str(tmp_path),
        date=date,
    )
    assert_same_rows(archive_inventory(spark, str(tmp_path)), expected)
    revisits = collect_records(
        read_warc(spark, str(tmp_path), where="record_type = 'revisit'")
    )
    assert {(row["payload"], row["date"]) for row in revisits} == {
        (b"", "1970-01-02T00:00:00Z")
    }


def test_empty_input_writes_empty_archive_from_background_thread(spark, tmp_path):
    with ThreadPoolExecutor() as pool:
        pool.submit(
            archive_pages, create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).result()

    assert archive_inventory(spark, str(tmp_path / "new")).count() == 0


def test_reads_external_files_without_leaking_filters_between_queries(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC))
    (tmp_path / "_unfinished.warc").write_bytes(EXTERNAL_WARC[:30])

    records_df = read_warc(spark, str(tmp_path))
    warcinfo = records_df.where("record_type = 'warcinfo'").first()
    assert warcinfo.headers["x-note"] == "one two, three"
    assert (warcinfo.payload, warcinfo.target_uri) == (b"hi", None)
    assert records_df.count() == 4
    responses_df = read_warc(spark, str(tmp_path), where="target_uri LIKE 'http://a.%'")
    assert [(row.http_status, row.payload) for row in responses_df.collect()] == [
        (404, b"gone")
    ] * 2
    post_scan_filters = [
        line
        for line in get_executed_plan(responses_df).splitlines()
        if " Filter " in line
    ]
    assert not any("target_uri" in line for line in post_scan_filters)


def test_text_is_decoded_only_on_request(spark, tmp_path):
    headers = {"Content-Type": "text/html; charset=latin1", "Content-Encoding": "gzip"}
    block = format_http(200, headers, gzip.compress("süß".encode("latin1")))
    record = format_record({"Content-Type": "application/http"}, block)
    (tmp_path / "a.warc").write_bytes(EXTERNAL_WARC + record)

    assert "text" not in read_warc(spark, str(tmp_path)).columns
    texts_df = read_warc(spark, str(tmp_path), ["text"])
    assert collect_column(texts_df, "text", "text") == ["gone", "hi", "süß"]
    size_limited_df = read_warc(
        spark, str(tmp_path), ["text", "text_error"], max_inflated_bytes=2
    )
    assert collect_column(size_limited_df.where("text IS NULL"), "text_error") == [
        "inflates to over 2 bytes"
    ]


def test_binary_payloads_round_trip_with_uncompressed_file_rollover(spark, tmp_path):
    payloads = [bytes(range(256)) * n for n in range(12)]
    records_df = create_df(
        spark, (("resource", p) for p in payloads), "record_type string, payload binary"
    )

    write_warc(records_df.coalesce(1), str(tmp_path), compress=False, file_bytes=4000)
    assert len(list(tmp_path.glob("*.warc"))) == 4
    assert (
        collect_column(
            read_warc(spark, str(tmp_path), ["payload"]), "payload", "payload"
        )
        == payloads
    )


@pytest.mark.parametrize(
    ("condition", "passing"),
    [
        (api.EqualTo(("record_type",), "response"), ["response"]),
        (api.Not(api.EqualTo(("target_uri",), "other")), ["response"]),
        (api.Not(api.In(("record_type",), ("response", None))), []),
        (api.IsNull(("target_uri",)), ["warcinfo"]),
        (api.LessThan(("content_length",), 41), ["warcinfo"]),
    ],
)
def test_filter_pushdown_skips_blocks_of_non_matching_records(
    tmp_path, monkeypatch, condition, passing
):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_WARC)
    reader = create_reader(tmp_path)
    payload_filter = api.IsNotNull(("payload",))
    types_read = []

    def fake_read_block(record):
        types_read.append(record.headers["warc-type"])
        return b""

    monkeypatch.setattr(Record, "read_block", fake_read_block)

    assert reader.pushFilters([condition, payload_filter]) == [payload_filter]
    rows = [
        row for batch in reader.read(*reader.partitions()) for row in batch.to_pylist()
    ]
    assert [row["record_type"] for row in rows] == types_read == passing


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for index, size in enumerate([900, 400, 300, 300, 100]):
        (tmp_path / f"{index}.warc").write_bytes(bytes(size))

    assert [
        len(partition.value) for partition in create_reader(tmp_path, 700).partitions()
    ] == [1, 2, 2]


# These inputs are deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [EXTERNAL_WARC[:-9], b"<html>", format_record({}, b"abc").replace(b": 3", b": x")],
)
def test_malformed_files_raise_warc_error(content):
    with pytest.raises(WarcError):
        list(scan_records(io.BytesIO(content)))
