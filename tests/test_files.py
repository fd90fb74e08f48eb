"""Tests for reading and writing CSV. The malformed files below are synthetic."""

import csv
import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from paceline.operators.export_files import (
    parse_file_records,
    invalid_files,
    with_file_metadata,
)
from paceline.schema import REQUIRED_COLUMNS, MissingColumnsError
from paceline.sources import task_files
from paceline.sources.csv_files import read_exports
from paceline.sources.inbox import inspect_files, list_inbox, read_inbox
from paceline.sources.replay import write_inbox_files, split_into_batches
from paceline.store import layout
from paceline.store.ledger import validate_and_register_files
from paceline.store.tables import TableSet
from tests.support import (
    assert_same_rows,
    collect_column,
    export,
    create_export_files_df,
    collect_records,
)

HEADER = ",".join(REQUIRED_COLUMNS)
LINE = "a,strava,2024-01-01 08:00:00,run,30,50"
EDGE_CASE_FIELDS = [
    "47,5",
    'say "hi"',
    '"',
    " padded ",
    "back\\",
    '\\",',
    "走る",
    'long,"' * 9_000,
]


def test_quoted_fields_round_trip(spark):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [REQUIRED_COLUMNS, *([field] * 6 for field in EDGE_CASE_FIELDS)]
    )

    records = collect_records(
        parse_file_records(create_export_files_df(spark, [buffer.getvalue()])),
        "record_no",
    )
    assert [{row[name] for name in REQUIRED_COLUMNS} for row in records] == [
        {f} for f in EDGE_CASE_FIELDS
    ]


def test_columns_are_resolved_by_each_file_header(spark):
    contents = [
        f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\n{LINE},surplus\r\nb,strava",
        f"ftp,notes,{HEADER},ftp\n200,,{LINE},999\n",
        f"{HEADER.replace('load', 'Load')}\n{LINE}\n",
        HEADER,
        "",
    ]
    files_df = create_export_files_df(spark, contents)

    records = collect_records(parse_file_records(files_df), "file_id", "record_no")
    assert [
        (row["file_id"], row["record_no"], row["load"], row["ftp"]) for row in records
    ] == [
        (1, 1, "50", None),
        (1, 2, None, None),
        (2, 1, "50", "200"),
    ]
    assert collect_column(invalid_files(files_df), "missing_columns", "file_id") == [
        ["load"],
        [*REQUIRED_COLUMNS],
    ]


def test_ledger_deduplicates_by_content_hash_and_is_idempotent(spark, tmp_path):
    contents = [
        f"{HEADER}\n{LINE}\n",
        f"{HEADER}\r\n{LINE}\r\n",
        f"{HEADER}\n{LINE}\n",
        "é",
        "é",
    ]
    tables = TableSet(spark, str(tmp_path))

    for _ in range(2):
        results = collect_records(
            validate_and_register_files(
                tables, create_export_files_df(spark, contents)
            ),
            "file_id",
        )
        assert [row["status"] for row in results] == [
            *["applied"] * 2,
            "duplicate",
            *["rejected"] * 2,
        ]
        assert tables.snapshot().read(layout.LEDGER).count() == 2
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in contents]
    assert [row["fingerprint"] for row in results] == digests


def test_inbox_round_trip_preserves_bytes_and_full_file_names(spark, tmp_path):
    contents = [f"\N{BYTE ORDER MARK}{HEADER}\r\n{LINE}\r", "走る\n\n", "", ""]
    long_name = F.when(F.col("file_id") % 2 == 0, "тренировка/~._" * 20 + ".csv")
    files_df = create_export_files_df(spark, contents).withColumn(
        "file_name", F.coalesce(long_name, "file_name")
    )

    write_inbox_files(files_df, str(tmp_path / "in box"))
    assert_same_rows(
        read_inbox(spark, str(tmp_path / "in box")).drop("records_before"), files_df
    )


def test_receipt_is_stable_until_file_changes(spark, tmp_path):
    for name, text in (
        ("same.csv", HEADER),
        ("empty.csv", ""),
        ("grows.csv", HEADER),
        ("_x", ""),
    ):
        (tmp_path / name).write_text(text)
    receipts = collect_column(list_inbox(spark, str(tmp_path)), "receipt")

    (tmp_path / "grows.csv").write_text(f"{HEADER}\n{LINE}")
    changed_df = list_inbox(spark, str(tmp_path)).where(
        ~F.col("receipt").isin(receipts)
    )
    assert (len(receipts), collect_column(changed_df, "file_name")) == (
        3,
        ["grows.csv"],
    )


def test_large_file_is_parsed_in_parallel_with_consistent_record_numbers(
    spark, tmp_path
):
    line_endings = ["\n", "\r\n", "\n\r\n\n", "\r\r\n"]
    body = "".join(f"走{i},strava,,run,30,{i}{line_endings[i % 4]}" for i in range(400))
    text = "\N{BYTE ORDER MARK}" + "\r\n" * 300 + f"{HEADER}\r\n{body}cut,str"
    unsplit_df = create_export_files_df(
        spark, [text, HEADER, text.replace("load", "Load")]
    )
    write_inbox_files(unsplit_df, str(tmp_path))

    metadata_columns = [
        "file_id",
        "fingerprint",
        "size_bytes",
        "missing_columns",
        "records",
    ]
    inspected_df = inspect_files(list_inbox(spark, str(tmp_path)), block_bytes=257)
    assert_same_rows(
        inspected_df.select(metadata_columns),
        with_file_metadata(unsplit_df).select(metadata_columns),
    )
    parsed_df = parse_file_records(read_inbox(spark, str(tmp_path), block_bytes=257))
    assert_same_rows(parsed_df, parse_file_records(unsplit_df))
    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 4


def test_read_block_raises_if_file_changes_after_fingerprinting(tmp_path):
    (file := tmp_path / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    (block,) = task_files.inspect_csv_file(file.as_uri(), 8)["later_blocks"]

    file.write_text(f"{HEADER}\n{LINE.replace('50', '60')}\n")
    with pytest.raises(OSError, match="changed"):
        task_files.read_block(
            file.as_uri(), b"", block["start"], block["length"], block["checksum"]
        )


@pytest.mark.parametrize("can_peek", [True, False])
def test_detects_headers_in_plain_and_compressed_files(
    spark, tmp_path, monkeypatch, can_peek
):
    monkeypatch.setattr(task_files, "can_open", lambda uri: can_peek)
    (tmp_path / "a b%.csv").write_text(f"\N{BYTE ORDER MARK}{HEADER}\r\n{LINE}")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"\nftp,{HEADER}\n200,{LINE}".encode())
    )
    (tmp_path / "empty.csv").touch()

    exports_df = read_exports(spark, str(tmp_path)).fillna("")
    assert (
        collect_column(exports_df, "load"),
        collect_column(exports_df, "ftp", "ftp"),
    ) == (["50", "50"], ["", "200"])


def test_unnumbered_files_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in (("b.csv", 1_700_000_000), ("a.csv", 1_700_000_001)):
        (tmp_path / name).write_text(HEADER)
        os.utime(tmp_path / name, (mtime, mtime))

    assert collect_column(read_inbox(spark, str(tmp_path)), "file_name", "file_id") == [
        "b.csv",
        "a.csv",
    ]


def test_batches_contain_every_row_once_in_order(spark):
    batches = [
        collect_column(batch_df, "id", "id")
        for batch_df in split_into_batches(spark.range(10), "id", 3)
    ]

    assert len(batches) == 3
    assert sum(batches, []) == list(range(10))


def test_bulk_csv_read_validates_every_header(spark, tmp_path):
    (tmp_path / "one [1].csv").write_text(
        f"\N{BYTE ORDER MARK}{HEADER}\n{LINE}\n", "utf-8"
    )
    (tmp_path / "two.csv").write_text(f"ftp,{HEADER}\n200,{LINE}\n")

    records = collect_records(read_exports(spark, str(tmp_path)))
    assert {(row["athlete_id"], row["ftp"]) for row in records} == {
        ("a", None),
        ("a", "200"),
    }
    (tmp_path / "three.csv").write_text("athlete_id,source,start_time,sport,load\n")
    with pytest.raises(MissingColumnsError, match=r"three\.csv.*duration_min"):
        read_exports(spark, str(tmp_path))
