"""All pages and archives in this file, including the corrupt ones, are synthetic test data."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df
from tidyvault.llm.queries import archived_pages
from tidyvault.llm.warc_records import encode_record
from tidyvault.llm.warc_source import WarcReader, read_warc
from tidyvault.llm.web_archive import archive_inventory, archive_pages, restore_pages

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n\tline\r\nNote: again\r\n"
    b"Content-Length: 10\r\n\r\nWARC/1.0\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://example.org/a\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def read_directly(path, columns, filters=()):
    column_types = {
        name: pa.binary() if name == "payload" else pa.string() for name in columns
    }
    reader = WarcReader(str(path), pa.schema(column_types), 2**20, 1)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_inventory_matches_brute_force_with_skewed_payloads(
    spark, sample_data, tmp_path
):
    pages = [tuple(page.values()) for page in corpus.stored(sample_data, "pages")]
    pages += [
        (-n, None, html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2 + ["hot"] * 200, 1)
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    original_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}

    def build_expected_row(page_id, payload):
        original_id = original_ids[payload]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    result = archived_pages(
        spark, corpus.write_data_dir(tmp_path, pages=corpus.table(pages, PAGES_SCHEMA))
    )
    inventory = sorted(row[:5] for row in result.collect())
    assert inventory == sorted(build_expected_row(*page) for page in payloads.items())


def test_pages_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (1, "http://example.org/é?a b", warc_like_html),
        (2, None, warc_like_html),
        (2, None, warc_like_html),
    ]
    pages += [
        (None, "", warc_like_html),
        (3, "u", "é" * 2_000_000),
        (4, "u", "tiny"),
        (5, "u", "tiny"),
    ]
    archive_dir = str(tmp_path / "web archives")
    archive_pages(
        create_df(spark, [*pages, (6, "a\r\nb", None)], PAGES_SCHEMA),
        archive_dir,
        min_revisit_bytes=5,
    )

    restored = map(tuple, restore_pages(spark, archive_dir).collect())
    assert sorted(restored, key=repr) == sorted([*pages, (6, "a%0D%0Ab", "")], key=repr)
    content = b"".join(
        gzip.decompress(p.read_bytes()) for p in tmp_path.glob("*/*.warc.gz")
    )
    assert content.count(b"WARC-Type: revisit") == 2 and content.count(b"tiny") == 2


def test_predicates_are_pushed_down_and_do_not_leak_across_queries(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    (tmp_path / ".uncommitted.warc").write_bytes(THIRD_PARTY_WARC)
    records_df = read_warc(spark, str(tmp_path))

    filtered_df = records_df.filter(
        "record_type = 'response' AND target_uri LIKE 'http:%'"
    )
    assert [(row.http_head, row.payload) for row in filtered_df.collect()] == [
        (b"HTTP/1.1 200 OK\r\n\r\n", b"body")
    ] * 2
    assert "Filter " not in corpus.get_physical_plan(filtered_df)
    notes = [row.headers.get("note") for row in records_df.collect()]
    assert sorted(notes, key=str) == [
        None,
        None,
        "folded line, again",
        "folded line, again",
    ]


@pytest.mark.parametrize(
    "condition, kinds",
    [
        (ds.In(("record_type",), ("warcinfo", "request")), ["warcinfo"]),
        (ds.Not(ds.In(("record_type",), ("warcinfo", None))), []),
        (ds.Not(ds.StringContains(("target_uri",), "other")), ["response"]),
        (ds.Not(ds.EqualNullSafe(("target_uri",), "other")), ["warcinfo", "response"]),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
        (ds.GreaterThan(("content_length",), 10), ["response"]),
    ],
)
def test_header_predicates_follow_sql_null_semantics(tmp_path, condition, kinds):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    assert [
        kind for (kind,) in read_directly(tmp_path, ["record_type"], [condition])
    ] == kinds


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    random_payload = bytes(random.Random(1).choices(b"abcdef", k=200_000))
    valid_record = encode_record({"WARC-Type": "resource"}, random_payload, 3)
    corrupt_record = valid_record[:30_000] + bytes(len(valid_record) - 30_000)
    metadata_record = encode_record({"WARC-Type": "metadata"}, b"ok", 3)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + metadata_record)

    is_metadata = ds.EqualTo(("record_type",), "metadata")
    assert read_directly(tmp_path, ["payload"], [is_metadata]) == [(b"ok",)]
    assert read_directly(tmp_path, ["record_type"]) == [("resource",), ("metadata",)]
    with pytest.raises(ValueError, match="a.warc.gz is not a sound"):
        read_directly(tmp_path, ["payload"])


@pytest.mark.parametrize(
    "content",
    [THIRD_PARTY_WARC[:-6], encode_record({}, b"cut", 3)[:-3], b"no archive"],
    ids=range(3),
)
def test_truncated_or_non_warc_file_raises_error_with_filename(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(ValueError, match="a.warc is not a sound"):
        read_directly(tmp_path, ["record_type"])


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for name, size in {"a": 300, "b": 60, "c": 40, "d": 30, "e": 0}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), pa.schema([]), 100, 1).partitions()
    assert ["".join(path[-6] for path in p.value) for p in partitions] == [
        "a",
        "bc",
        "de",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert archive_inventory(spark, str(tmp_path / "new")).isEmpty()
