"""Tests for reading and writing indexed WARC archives."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tablework.llm import queries, sql
from tablework.llm.warc.archives import Archive, coalesce_extents, write_archive
from tablework.llm.warc.records import build_record, serialize_record, unpack
from tests.llm.corpus import generate_text
from tests.support import assert_matches_sql, collect_dicts, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.archived_pages(spark, tables), sql.ARCHIVED_PAGES, tables
    )


def test_selected_pages_round_trip_across_multiple_files(
    spark, frame, tmp_path, as_if_large
):
    pages = [
        (
            page_id,
            f"https://example.org/{page_id}",
            generate_text(page_id % 3 and page_id, 300),
        )
        for page_id in range(300)
    ]
    write_archive(frame(pages, PAGE_SCHEMA), str(tmp_path), file_bytes=20_000)
    archive = Archive(spark, str(tmp_path))
    assert len(list(Path(archive.folder).glob("*.warc.gz"))) > 12
    assert collect_tuples(archive.index().groupBy("refers_to").count()) == [
        (297, 99),
        (None, 201),
    ]
    assert (
        collect_tuples(archive.read_pages(archive.index().filter("url like '%5'")))
        == pages[5::10]
    )


def test_files_are_valid_warc_and_revisits_reference_original_response(frame, tmp_path):
    pages = frame(
        [
            (1, "https://example.org/a", "é" * 500),
            (2, "https://example.org/b", "é" * 500),
        ],
        PAGE_SCHEMA,
    )
    archive = write_archive(
        pages, str(tmp_path), captured_at=datetime(2025, 5, 1, tzinfo=UTC)
    )
    records_by_type = {}
    for file in Path(archive.folder).glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ")
                    for line in iter(stream.readline, b"\r\n")
                )
                records_by_type[headers["WARC-Type"]] = {
                    **headers,
                    "block": stream.read(int(headers["Content-Length"])),
                }
                assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
    response = records_by_type["response"]
    revisit = records_by_type["revisit"]
    assert records_by_type["warcinfo"]["WARC-Date"] == "2025-05-01T00:00:00Z"
    assert (
        response["WARC-Target-URI"].endswith("/b")
        and revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    )
    assert response["block"] == revisit["block"] + "é".encode() * 500


def test_nearby_extents_are_coalesced_into_one_read():
    extents = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 100),
        ("a", 141, 1),
        ("b", 142, 1),
    ]
    assert list(map(len, coalesce_extents(extents, gap_bytes=5, read_bytes=50))) == [
        2,
        1,
        1,
        1,
        1,
    ]
    assert list(map(len, coalesce_extents(extents, gap_bytes=6, read_bytes=500))) == [
        5,
        1,
    ]


def test_corrupted_payload_fails_digest_check():
    # Deliberately replace the payload without updating its digest.
    corrupted = build_record(1, "https://example.org", b"original", None)._replace(
        payload=b"tampered"
    )
    with pytest.raises(ValueError, match="digest"):
        unpack(serialize_record(corrupted, "2025-05-01T00:00:00Z"))


def test_edge_case_rows(frame, tmp_path):
    # The second page is crafted to look like the start of another WARC record.
    large_html = generate_text(1, 800_000)
    small_html = "x" * 999
    pages = [
        (1, None, None),
        (2, "a\r\nWARC-Type: b", "\r\n\r\nWARC/1.1\r\n"),
        (3, "c", small_html),
        (4, "d", small_html),
    ]
    pages += [(5, "e", large_html), (5, "e", large_html), (None, "f", large_html)]
    archive = write_archive(
        frame([(*page, "own") for page in pages], f"{PAGE_SCHEMA}, payload string"),
        f"{tmp_path}/odd",
    )
    records = archive.read(archive.index())
    assert collect_tuples(records.select("page_id", "url", "refers_to", "payload")) == [
        (1, "about:blank", None, b""),
        (2, "a%0D%0AWARC-Type:%20b", None, pages[1][2].encode()),
        *[(page_id, url, None, html.encode()) for page_id, url, html in pages[2:6]],
        (None, "f", 5, None),
    ]
    empty_archive = write_archive(frame([], PAGE_SCHEMA), f"{tmp_path}/empty")
    assert collect_dicts(empty_archive.read(empty_archive.index())) == []
