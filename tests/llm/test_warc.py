"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from martwright.llm.queries import archive_round_trip
from martwright.llm.warc import coalesce_ranges, read_pages, read_records, write_archive
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, read_sample_rows

NOON = datetime(2025, 1, 1, 12)
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "<p>same</p>",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    *["<p>same</p>"] * 30,
]
URLS = [None, "https://example.test/ä b\r\nWARC-Type: x", "http://example.test/page"]
PAGES = [(page_id, html, URLS[page_id % 3]) for page_id, html in enumerate(PAYLOADS)]


def make_pages(spark, rows):
    return make_documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def expected_records(rows):
    max_id_by_html = {
        html or "": page_id
        for page_id, html, *_ in sorted(rows, key=lambda row: row[0] or 0)
    }
    for page_id, html, *_ in rows:
        payload = (html or "").encode()
        canonical_id = max_id_by_html[html or ""]
        reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *reference


def test_sample_round_trip_returns_expected_record_metadata(spark, sample_dir):
    expected = expected_records(
        read_sample_rows(sample_dir, "pages", ("page_id", "html"))
    )
    assert_same_rows(archive_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [*PAGES, PAGES[-1], PAGES[-2], (None, "one", None)]],
    ids=["empty", "odd"],
)
def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, either_size, rows
):
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(archive_round_trip(spark, str(tmp_path)), expected_records(rows))


def test_filtered_pages_round_trip_across_many_small_files(spark, tmp_path):
    archive_dir = f"{tmp_path}/an archive"
    index_df = write_archive(
        make_pages(spark, PAGES),
        archive_dir,
        NOON,
        min_revisit_bytes=1,
        archive_bytes=900,
    )
    assert_same_rows(
        index_df.filter("payload_bytes = 0").select("record_type"), [("response",)] * 2
    )
    expected = [(page_id, url, html or "") for page_id, html, url in PAGES[:20]]
    assert_same_rows(read_pages(spark, archive_dir, "page_id < 20"), expected)

    files = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir, "archives").iterdir()
    ]
    assert len(files) > 10 and all(
        file.startswith(b"WARC/1.1\r\n") and file.endswith(b"\r\n\r\n")
        for file in files
    )
    assert sum(file.count(b"\r\nWARC-Type: ") for file in files) == len(PAGES)


def test_corrupt_record_raises_only_when_selected(spark, output_dir):
    entry = (
        write_archive(make_pages(spark, PAGES[3:6]).coalesce(1), output_dir, NOON)
        .filter("page_id = 4")
        .first()
    )
    with open(f"{output_dir}/archives/{entry.file}", "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    assert_same_rows(
        read_records(spark, output_dir, "page_id <> 4").select("page_id"), [(3,), (5,)]
    )
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, output_dir).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 100, 100, 100, 100, 110)
    ]
    reads = [
        [row["offset"] for row in group]
        for group in coalesce_ranges(ranges, max_gap=5, max_read=40)
    ]
    assert reads == [[0, 10, 25], [100] * 4, [100, 110]]
