from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from ratebreaker.llm.queries import REVISITS_SQL, warc_round_trip
from ratebreaker.llm.warc.pages import archive_pages, read_archived_pages
from ratebreaker.llm.warc.records import CorruptArchive, encode_record, read_records
from ratebreaker.llm.warc.source import HEADER_SCHEMA, register_warc
from tests.builders import collect_sorted_rows
from tests.llm.corpora import assert_columns_match_sql, with_clashing_columns

CAPTURED_AT = datetime(2025, 3, 3, tzinfo=UTC)

# A synthetic archive that mimics the output of a third-party tool.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Note: folded\r\n\tline\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
# The second page attempts record injection through its body and header injection through its URL.
PAGES = [
    (1, "http://a.example/", "<p>é😀"),
    (
        2,
        "http://b.example/\r\nWARC-Type: forged",
        f"\r\n\r\n{THIRD_PARTY_WARC.decode()}",
    ),
    (3, None, None),
    (4, "http://a.example/4", ""),
    (5, "http://a.example/5", "<p>é😀"),
    *[(6, "http://c.example/", "long " * 300_000)] * 2,
    (None, "http://d.example/", "<p>é😀"),
]


def write_test_archive(spark, rows, archive_dir, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id LONG, url STRING, html STRING"
    ).coalesce(2)
    archive_pages(
        with_clashing_columns(pages_df), str(archive_dir), CAPTURED_AT, **options
    )
    return str(archive_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    (archive_dir / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    (archive_dir / "lost-task.warc.gz.draft").write_bytes(b"half a rec")
    return write_test_archive(spark, PAGES, archive_dir)


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, folder):
    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {4: 3, 5: 1}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_fields = ("revisit", None) if original_id else ("response", html or "")
        return page_id, len(payload), digest, original_id, *stored_fields

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "html",
    ]
    actual = collect_sorted_rows(read_archived_pages(spark, folder), *columns)
    assert actual == [
        make_expected_row(page_id, html)
        for page_id, _, html in [PAGES[-1], *PAGES[:-1]]
    ]


def test_revisit_references_original_record_and_has_no_payload(spark, folder):
    records = spark.read.format("warc").load(folder).collect()
    by_page = {row.headers.get("page-id"): row for row in records}
    assert (by_page["5"].refers_to, by_page["5"].payload) == (
        by_page["1"].record_id,
        b"",
    )
    assert by_page["2"].target_uri == "http://b.example/%0D%0AWARC-Type: forged"
    assert by_page["1"].date == "2025-03-03T00:00:00Z"


@pytest.mark.parametrize(
    "condition, types",
    [
        (
            "record_type IN ('warcinfo', 'resource') AND content_length > 0",
            ["resource"],
        ),
        (
            "target_uri LIKE 'http://a.%' AND record_type != 'revisit'",
            ["resource", "response"],
        ),
        ("NOT contains(target_uri, 'example')", ["response"]),
        ("target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, folder, capsys, condition, types):
    records_df = (
        spark.read.format("warc").schema(HEADER_SCHEMA).load(folder).filter(condition)
    )
    records_df.explain()
    assert "Filter (" not in capsys.readouterr().out
    assert sorted(row.record_type for row in records_df.collect()) == types


def test_files_roll_over_and_small_files_share_a_partition(spark, tmp_path):
    register_warc(spark)
    records_df = spark.range(6, numPartitions=1).selectExpr(
        "'resource' AS record_type",
        "concat('<urn:test:', id, '>') AS record_id",
        "'2025-03-03T00:00:00Z' AS date",
        "binary('payload') AS payload",
    )
    records_df.write.format("warc").mode("append").save(
        str(tmp_path), file_bytes=1, compression="none"
    )
    (file_size,) = {file.stat().st_size for file in tmp_path.glob("*.warc")}
    loaded_df = spark.read.format("warc").load(
        str(tmp_path), partition_bytes=2 * file_size
    )
    file_counts_df = loaded_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("file").alias("files")
    )
    assert collect_sorted_rows(file_counts_df, "files") == [(2,)] * 3


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    path = write_test_archive(spark, PAGES[:5], tmp_path, min_revisit_bytes=1)
    revisits_df = read_archived_pages(spark, path).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df, "page_id") == [(5,)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_archived_pages(
        spark, write_test_archive(spark, [], tmp_path / "new")
    ).isEmpty()


def blocks(data, predicate=lambda headers: True, with_blocks=True):
    return [
        block for _, block in read_records(io.BytesIO(data), predicate, with_blocks)
    ]


@pytest.mark.parametrize(
    "data", [THIRD_PARTY_WARC, gzip.compress(THIRD_PARTY_WARC)], ids=["plain", "gzip"]
)
def test_reads_third_party_archives(data):
    assert blocks(data) == [b"", b"abc"]
    assert blocks(data, lambda headers: headers.get("note") == "folded line") == [
        b"abc"
    ]


def test_members_are_standard_gzip_and_skipped_members_are_not_decompressed():
    noise = hashlib.shake_128().digest(1_000_000)
    first, second = (
        encode_record({"Page-ID": page_id}, noise, compress=True) for page_id in "12"
    )
    assert gzip.decompress(first) == encode_record(
        {"Page-ID": "1"}, noise, compress=False
    )
    # Corrupt the end of the first member so that decompressing it would fail.
    corrupted = first[:500_000].ljust(len(first), b"\xff") + second
    assert blocks(corrupted, lambda headers: headers["page-id"] == "2") == [noise]
    assert blocks(corrupted, with_blocks=False) == [None, None]


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize(
    "data",
    [
        THIRD_PARTY_WARC[:-6],
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        encode_record({}, b"abc", True)[:-9],
    ],
    ids=["cut", "no archive", "no length", "cut member"],
)
def test_reading_corrupt_archive_raises(data, with_blocks):
    with pytest.raises(CorruptArchive):
        blocks(data, with_blocks=with_blocks)


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_columns_match_sql(warc_round_trip(spark, tiny_dir), REVISITS_SQL, tiny_dir)
