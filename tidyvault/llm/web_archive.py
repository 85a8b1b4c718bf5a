"""Archive web pages as WARC files with deduplicated payloads.

Among pages with identical payloads, the one with the highest ``page_id`` is written as a response
record and the rest as revisit records that refer to it. Duplicate detection shuffles only digests,
so even a heavily duplicated page aggregates to a single row.

The input columns are ``page_id, url, html``; others are ignored. A null html becomes an empty
payload, and a null url or id round-trips as null. Every row produces a record, so rows tied for
the highest id are all responses. An empty input produces an empty directory.
"""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.llm.arrays import let
from tidyvault.llm.warc_source import read_warc, write_warc
from tidyvault.operators.joins import lookup_join, salted_join
from tidyvault.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 of a payload, as used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = [
            F.conv(F.substring(digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        ]
        return F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])

    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        let(F.sha1(payload), hex_to_base32), digits, string.ascii_uppercase + "234567"
    )


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write one record per page. Payloads under ``min_revisit_bytes`` are not deduplicated."""
    crawl_time = (crawled_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        payload_digest(payload).alias("digest"),
    )
    originals = (
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )

    def format_record_id(id_column: str) -> Column:
        return F.format_string(
            f"<urn:crawl:{crawl_time:%Y%m%d%H%M%S}:page:%s>", id_column
        )

    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    extra_headers = {
        "Payload-Length": F.col("size").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records = lookup_join(
        hashed_pages, materialize(originals), ["digest"], ["page_id"]
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        format_record_id("page_id").alias("record_id"),
        F.lit(f"{crawl_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, format_record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit([*extra_headers]), F.array(*extra_headers.values())
        ).alias("headers"),
        F.format_string(HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, archive_dir)


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per record.

    For responses, size and digest are computed from the stored payload. For revisits, they come
    from headers describing the full payload, so the content block is never decompressed.
    """
    common_columns = ["record_id", "record_type", "refers_to", "target_uri"]
    responses = _read_records(
        spark, archive_dir, "response", [*common_columns, "payload"]
    ).select(
        *common_columns,
        F.length("payload").alias("size"),
        payload_digest(F.col("payload")).alias("digest"),
    )
    revisits = _read_records(
        spark, archive_dir, "revisit", [*common_columns, "headers", "payload_digest"]
    ).select(
        *common_columns,
        F.col("headers")["payload-length"].cast("long"),
        F.substring_index("payload_digest", ":", -1),
    )
    return responses.union(revisits).select(
        _parse_page_id("record_id").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restore ``page_id, url, html``, resolving each revisit to the html of its response."""
    common_columns = ["record_id", "record_type", "target_uri"]
    responses = _read_records(
        spark, archive_dir, "response", [*common_columns, "payload"]
    )
    revisits = materialize(
        _read_records(spark, archive_dir, "revisit", [*common_columns, "refers_to"])
    )
    payloads = responses.select(F.col("record_id").alias("refers_to"), "payload")
    join_key = ["refers_to"]
    referenced = lookup_join(
        payloads,
        revisits.select(join_key).distinct(),
        join_key,
        ["payload"],
        "left_semi",
    )
    resolved = salted_join(
        revisits, referenced.dropDuplicates(join_key), join_key, ["record_id"], "left"
    )
    return responses.union(resolved.select(*responses.columns)).select(
        _parse_page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        F.col("payload").cast("string").alias("html"),
    )


def _read_records(
    spark: SparkSession, archive_dir: str, record_type: str, columns: list[str]
) -> DataFrame:
    return read_warc(spark, archive_dir, columns).filter(
        F.col("record_type") == record_type
    )


def _parse_page_id(id_column: str) -> Column:
    return F.regexp_extract(id_column, r":page:(-?[0-9]+)>$", 1).try_cast("long")
