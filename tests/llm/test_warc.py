"""Tests for WARC round trips and deduplication of large payloads. All pages are synthetic."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted,
    create_df,
)
from tillroll.llm import queries, warc
from tillroll.llm.warc_format import parse_records

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "\u00e9" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def foreign(
    record_type: str, record_number: int, block: bytes, extra_headers: str = ""
) -> bytes:
    """Build a third-party-style WARC record with mixed-case header names and a folded header."""
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-RECORD-ID: <urn:test:{record_number}>\r\n{extra_headers}"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: http://a.test/{record_number}\r\n"
        f"Content-Type: application/http;\r\n msgtype={record_type}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read_resolved_records(headers):
    return warc.resolve_revisits(warc.read_archives(headers, with_payloads=True))


@pytest.fixture(scope="module")
def bodies():
    return [
        LARGE,
        SMALL,
        LARGE,
        SMALL,
        LARGE,
        WARC_LIKE_PAYLOAD,
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS[:1] * 2,
    ]


@pytest.fixture(scope="module")
def crawl(spark, bodies, tmp_path_factory):
    rows = [
        (page_id, f"http://a.test/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages = create_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "archive": F.lit(2)}
    )
    output_dir = str(tmp_path_factory.mktemp("crawl"))
    return warc.write_archives(pages.repartition(2), output_dir, archive_bytes=3000)


@pytest.fixture(scope="module")
def lean(crawl, tmp_path_factory):
    return warc.deduplicate_archives(crawl, str(tmp_path_factory.mktemp("lean")))


def test_resolving_revisits_restores_all_payloads(lean, bodies):
    rows = collect_sorted(read_resolved_records(lean), "page_id")
    last_page_id = len(bodies) - 1
    for row, body in zip(rows, bodies, strict=True):
        payload = (body or "").encode()
        assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
    revisits = {
        row["page_id"]: row["refers_to"]
        for row in rows
        if row["record_type"] == "revisit"
    }
    assert revisits == {0: 4, 2: 4, last_page_id - 1: last_page_id}


def test_deduplicated_archives_are_gzip_with_new_ids_and_one_payload_copy(crawl, lean):
    paths = {row.archive.removeprefix("file:") for row in lean.collect()}
    content = b"".join(gzip.open(path).read() for path in paths)
    assert len(paths) > 2 and content.count(LARGE.encode()) == 1
    assert content.count(b"WARC-Refers-To-Target-URI: http://a.test/4\r\n") == 2
    assert crawl.join(lean, "record_id").isEmpty()


def test_second_deduplication_points_existing_revisits_to_new_original(
    spark, lean, tmp_path
):
    new_crawl = warc.write_archives(
        create_df(spark, [(99, None, LARGE)], PAGES_SCHEMA), f"{tmp_path}/later"
    )
    merged_df = read_resolved_records(
        warc.deduplicate_archives(lean.union(new_crawl), f"{tmp_path}/both")
    )
    assert [
        row["page_id"]
        for row in collect_sorted(merged_df.where("refers_to = 99"), "page_id")
    ] == [0, 2, 4]
    assert merged_df.where("payload IS NULL").isEmpty()


def test_handles_null_ids_duplicate_rows_and_unsafe_urls(spark, tmp_path):
    rows = [
        (None, None, LARGE),
        *[(7, "http://a.test/ x\r\nWARC-Type: revisit", LARGE)] * 2,
    ]
    crawl = warc.write_archives(
        create_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/crawl"
    )
    records = read_resolved_records(
        warc.deduplicate_archives(crawl, f"{tmp_path}/lean")
    )
    escaped_url = "http://a.test/%20x%0D%0AWARC-Type:%20revisit"
    assert set(
        records.select("page_id", "url", "record_type", "refers_to").collect()
    ) == {
        (None, "about:blank", "revisit", 7),
        (7, escaped_url, "revisit", 7),
        (7, escaped_url, "response", None),
    }


def test_deduplicates_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\n\n" + LARGE.encode()
    records = [
        foreign("response", 1, block),
        foreign(
            "request",
            2,
            b"GET / HTTP/1.0\r\n\r\n",
            "WARC-Concurrent-To: <urn:test:1>\r\n",
        ),
        foreign("response", 3, block),
        foreign("revisit", 4, b"", "WARC-Refers-To: <urn:test:elsewhere>\r\n"),
    ]
    (tmp_path / "old.warc").write_bytes(b"".join(records))
    headers = warc.read_archives(warc.find_archives(spark, f"{tmp_path}/*.warc"))
    rows = collect_sorted(
        read_resolved_records(warc.deduplicate_archives(headers, f"{tmp_path}/lean")),
        "position",
    )
    assert [(row["record_type"], row["payload_bytes"]) for row in rows] == [
        ("revisit", 1000),
        ("request", 0),
        ("response", 1000),
        ("revisit", None),
    ]
    assert rows[3]["refers_to_id"] == "<urn:test:elsewhere>"


@pytest.mark.parametrize(
    "damaged", [b"<html>", foreign("response", 1, b"cut short")[:-7]]
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))


def test_empty_input_writes_no_archives(spark, tmp_path):
    crawl = warc.write_archives(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/crawl")
    assert (
        read_resolved_records(
            warc.deduplicate_archives(crawl, f"{tmp_path}/lean")
        ).collect()
        == []
    )


def test_query_matches_sql_definition(spark, tmp_path):
    bodies = [LARGE, SMALL, None, LARGE + "!"]
    rows = [
        (page_id, "http://a.test/", bodies[page_id % 7 % 4]) for page_id in range(300)
    ]
    create_df(spark, rows, PAGES_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = queries.archive_revisits(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), "archive_revisits")
