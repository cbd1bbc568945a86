import gzip
import re
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from quayside.llm import joins, warc
from quayside.llm.capture_index import find_captures, url_key
from quayside.llm.warc import read_pages, write_archives
from quayside.llm.warc_records import page_record, parse_record
from tests.llm import brute_force
from tests.support import row_multiset, make_df

COLUMNS = [
    "page_id",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "payload",
]

# Synthetic URLs and pages, some designed to break the WARC format.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://a.example/x y\r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "https://bücher.example/漢", "é😀\x00"),
    (5, "not an address", "same"),
    (6, "https://a.example/same", "same"),
    (6, "https://a.example/same", "same"),
    (None, "https://a.example/same", "same"),
    (-7, "http://[::1]:8080", "long " * 700_000),
]


def pages(spark, *rows):
    return make_df(spark, "page_id bigint, url string, html string", *rows).selectExpr(
        "*", "1 AS digest", "2 AS key"
    )


def make_url_df(spark, *urls):
    return make_df(spark, "url string", *((url,) for url in urls))


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://user@www.Example.com:443/A?y=1&x=2#top")
        == "com,example)/a?x=2&y=1"
    )
    assert url_key("http://blog.example.com:8080") == "com,example,blog:8080)/"
    assert url_key("no address\n") == "no%20address%0a"


@pytest.mark.parametrize(
    "min_revisit_bytes, broadcast", [(0, True), (4, True), (0, False)]
)
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    write_archives(
        pages(spark, *EDGE_CASE_PAGES),
        str(tmp_path),
        datetime(2025, 1, 2, tzinfo=UTC),
        min_revisit_bytes,
    )
    actual_df = read_pages(pages(spark, *EDGE_CASE_PAGES), str(tmp_path))
    assert row_multiset(actual_df.select(COLUMNS)) == row_multiset(
        brute_force.archive_records(EDGE_CASE_PAGES, min_revisit_bytes)
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and b"WARC-Date: 2025-01-02T00:00:00Z" in warc_bytes
    )
    assert {*re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes)} < {
        *re.findall(rb"WARC-Record-ID: (\S+)", warc_bytes)
    }


def test_lookups_span_index_blocks_and_files_and_skip_unrelated_blocks(spark, tmp_path):
    url_templates = ["hot.example/"] * 2 + [
        "a.example/{}",
        "www.a.example/docs/{}",
        "sub.a.example/{}",
        "ab.example/{}",
    ]
    rows = [
        (
            page_id,
            "https://" + url_templates[page_id % 6].format(page_id),
            f"page {page_id % 500}",
        )
        for page_id in range(600)
    ]
    write_archives(pages(spark, *rows), str(tmp_path), file_bytes=5000, block_lines=7)

    def find_page_ids(match_type, *urls):
        return sorted(
            row.page_id
            for row in read_pages(
                make_url_df(spark, *urls), str(tmp_path), match_type
            ).collect()
        )

    assert find_page_ids("exact", "http://HOT.example", "https://nowhere.example/") == [
        n for n in range(600) if n % 6 < 2
    ]
    assert find_page_ids(
        "prefix", "https://a.example/docs/", "https://a.example/docs/3"
    ) == list(range(3, 600, 6))
    assert find_page_ids("domain", "https://a.example/") == [
        n for n in range(600) if n % 6 in (2, 3, 4)
    ]

    # Simulate corruption: zero out every block whose key range excludes the lookup key.
    for block_index_path in tmp_path.glob("index/*.idx"):
        with block_index_path.with_suffix(".cdx.gz").open("r+b") as cdx_file:
            for min_key, max_key, offset, length in map(
                str.split, block_index_path.read_text().splitlines()
            ):
                if not min_key <= "example,ab)/5" <= max_key:
                    cdx_file.seek(int(offset))
                    cdx_file.write(bytes(int(length)))
    assert (
        find_captures(
            make_url_df(spark, "https://ab.example/5"), str(tmp_path / "index")
        ).count()
        == 1
    )


def test_retried_task_commits_records_exactly_once(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(page_id, *args):
        if page_id == 55 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return page_record(page_id, *args)

    monkeypatch.setattr(warc, "page_record", fail_on_first_attempt)
    rows = [
        (page_id, f"https://a.example/{page_id}", str(page_id)) for page_id in range(80)
    ]
    write_archives(pages(spark, *rows), str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("warc/*"))) == 80


def test_parse_record_rejects_payload_digest_mismatch():
    record = gzip.decompress(
        page_record(1, "https://a.example/", b"payload", "2025-01-01T00:00:00Z")
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.compress(record.replace(b"\npayload", b"\nPAYLOAD")))


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_archives(pages(spark), str(tmp_path))
    assert (
        read_pages(make_url_df(spark, "https://a.example/"), str(tmp_path)).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark), str(tmp_path))
