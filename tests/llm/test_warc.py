"""Tests for WARC archives. All pages are synthetic, and the bundle corruption is deliberate."""

import base64
import hashlib
import re
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import frame, in_order, collect_sorted_rows
from tunemart.llm import queries, warc
from tunemart.llm.warc import WarcArchive

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (page_id, f"https://example.org/{page_id}", f"<p>{generate_text(page_id, 50)}</p>")
    for page_id in range(60)
]


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(spark, str(tmp_path / "web archive"))


@pytest.fixture
def bundles(spark, archive, tmp_path):
    archive.write(
        frame(spark, PAGE_SCHEMA, PAGES).coalesce(1),
        frame_bytes=3_000,
        bundle_bytes=8_000,
    )
    return list((tmp_path / "web archive/bundles").iterdir())


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_bundles_decompress_to_standard_warc_records(archive, bundles):
    record_count = 0
    for bundle in bundles:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while content:
            header, _, content = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and content[length : length + 4] == b"\r\n\r\n"
            )
            content = content[length + 4 :]
            record_count = record_count + 1
    assert len(bundles) > 1 and record_count == len(PAGES)
    assert collect_sorted_rows(archive.read(), "page_id", "url", "payload") == [
        (*page[:2], page[2].encode()) for page in PAGES
    ]


def test_index_lookup_reads_only_frame_containing_record(archive, bundles):
    for bundle in bundles:
        content = bundle.read_bytes()
        bundle.write_bytes(content[:40] + bytes(20) + content[60:])
    entry = archive.index().filter("frame = 2 AND offset > 0").first()
    record_df = archive.read(archive.index().filter(f"record_id = '{entry.record_id}'"))
    assert collect_sorted_rows(record_df, "record_id", "payload") == [
        (entry.record_id, PAGES[entry.page_id][2].encode())
    ]
    with pytest.raises(PySparkException):
        archive.read().collect()


def test_writes_revisit_records_only_for_duplicates_meeting_min_size(spark, archive):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [
            (2, "b", "long enough"),
            (1, "a b\r\né", "long enough"),
            (3, None, "x"),
            (4, "", "x"),
        ],
    )
    archive.write(
        pages_df, min_revisit_bytes=2, captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    )
    original, duplicate, *short_records = archive.read().orderBy("page_id").collect()
    assert (original.record_type, original.url) == ("response", "a%20b%0D%0A%C3%A9")
    assert original.captured_at == "2020-01-02T00:00:00Z"
    assert (duplicate.record_type, duplicate.refers_to, duplicate.payload) == (
        "revisit",
        original.record_id,
        None,
    )
    assert [(row.record_type, row.url) for row in short_records] == [
        ("response", "about:blank")
    ] * 2
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages_df)


def test_task_retry_after_write_does_not_duplicate_records(spark, archive, monkeypatch):
    def write_then_fail_first_attempt(*args):
        yield from warc._write_bundles(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    # Workers re-import the module, so `warc._write_bundles` resolves to the unpatched function there.
    monkeypatch.setattr(warc, "_write_bundles", write_then_fail_first_attempt)
    archive.write(frame(spark, PAGE_SCHEMA, PAGES).repartition(2))
    assert collect_sorted_rows(archive.read(), "page_id") == [
        (page_id,) for page_id in range(60)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00𝄞"
    long_html = "é" * 1_500_000
    pages = [
        (5, None),
        (4, ""),
        (7, forged_record),
        (7, forged_record),
        (None, forged_record),
        (None, "alone"),
        (8, long_html),
        (8, "other"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGE_SCHEMA, [(page_id, None, html) for page_id, html in pages])
    )
    pages_df.write.parquet(str(tmp_path / "odd/pages.parquet"))
    original_ids = {(5, None): 4, (None, forged_record): 7}
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, str(tmp_path / "odd"))
    ) == in_order(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html in pages
        for original_id in [original_ids.get((page_id, html))]
    )

    pages_df.limit(0).write.parquet(str(tmp_path / "empty/pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path / "empty")).collect() == []


def test_generated_pages_round_trip(spark, generated):
    pages = collect_sorted_rows(
        queries.read_corpus_table(spark, generated, "pages"), "page_id", "html"
    )
    actual = collect_sorted_rows(
        queries.warc_round_trip(spark, generated), "page_id", "payload_digest"
    )
    assert actual == [(page_id, digest(html)) for page_id, html in pages]
