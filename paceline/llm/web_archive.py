"""Archives web pages as WARC files with payload deduplication."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.warc_source import read_warc, write_warc
from paceline.scale.joins import broadcast_if_small, salted_lookup_join
from paceline.session import checkpoint

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: Column | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a ``response`` and the others as ``revisit`` records that refer to it. ``date`` is a
    timestamp column and defaults to the current time.

    Null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and null IDs
    sort lowest. Identical rows produce identical records, pages are never split across records,
    and other columns are ignored. Empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture_time = (
        F.timestamp_seconds(F.lit(int(time.time()))) if date is None else date
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    capture_time_utc = F.timestamp_add("SECOND", F.unix_seconds(capture_time), epoch)
    # Small payloads are never deduplicated, so their join key only needs to avoid skew.
    is_large = F.length("payload") >= min_revisit_bytes
    join_key = F.when(is_large, F.col("content")).otherwise(F.col("record_id"))
    keyed_pages = (
        pages.select(
            "page_id",
            F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
            F.date_format(capture_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
            payload.alias("payload"),
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", _record_id())
        .withColumn("content", join_key)
    )
    capture = F.struct("page_id", "record_id", "target_uri", "date")
    duplicate_payloads = (
        keyed_pages.where(is_large)
        .groupBy("content")
        .agg(F.max(capture).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # The lookup holds only duplicate payloads, so it can usually be broadcast to avoid a shuffle.
    joined = keyed_pages.join(broadcast_if_small(duplicate_payloads), "content", "left")
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    is_revisit = original.isNotNull()
    warc_headers = {
        PAGE_ID_HEADER: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        "date",
        "target_uri",
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        original["record_id"].alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        _to_string_map(warc_headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _to_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payload size, SHA-1, ``record_type`` and ``refers_to`` of each archived page.

    Size and digest are computed from the stored bytes. Revisit records inherit them from the
    referenced response, or get nulls if that response is missing from the archive.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        read_columns = ["record_type", "headers", *columns]
        return read_warc(
            spark, folder, read_columns, where=F.col("record_type") == record_type
        )

    responses = checkpoint(
        read_records("response", "record_id", "payload").select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", "refers_to").select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    resolved_revisits = salted_lookup_join(checkpoint(revisits), originals, "record_id")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the row so that task retries write the same IDs."""
    digest = F.sha2(F.to_json(F.struct("page_id", "target_uri", "content")), 256)
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _to_string_map(fields: dict[str, Column]) -> Column:
    values = F.array(*(value.cast("string") for value in fields.values()))
    return F.map_from_arrays(F.lit(list(fields)), values)
