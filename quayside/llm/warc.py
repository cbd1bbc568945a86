"""Write pages to WARC archives with a capture index, and read them back using byte-range reads.

Archives are stored under ``warc`` and the index under ``index``. Each task streams records to its own files.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import SLICE_BYTES, map_batches
from quayside.llm.capture_index import (
    BLOCK_LINES,
    find_captures,
    url_key,
    write_capture_index,
)
from quayside.llm.joins import MaterializedTable
from quayside.llm.warc_records import (
    RECORD_SCHEMA,
    build_warcinfo_record,
    page_record,
    parse_record,
)
from quayside.scratch import materialize, materialize_and_measure
from quayside.sources.tasks import for_each_record, map_records
from quayside.sources.zones import open_zone

# The WARC standard recommends 1 GB per file.
FILE_BYTES = 10**9
READ_TASK_BYTES = 128 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a folder with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response record and the rest as revisit records. Null HTML becomes an empty payload and a null URL 'about:blank'.
    Duplicate rows are all written, and a row with a null ID is never the target of a revisit. ``captured_at`` sets the
    date of every record and defaults to the current time.
    """
    zone = open_zone(pages.sparkSession, folder)
    if zone.exists("warc") or zone.exists("index"):
        raise FileExistsError(f"{folder} already holds archives")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            file_name = f"{timestamp}-{uuid.uuid4().hex}.warc.gz"
            with zone.store.open_output_stream(
                f"{zone.staging}/{file_name}", compression=None
            ) as file:
                offset = file.write(build_warcinfo_record(file_name, warc_date))
                for page_id, url, payload, original_id, original_url in chain(
                    [first_row], rows
                ):
                    original = (
                        None
                        if original_id in (None, page_id)
                        else (original_id, original_url)
                    )
                    length = file.write(
                        page_record(page_id, url, payload, warc_date, original)
                    )
                    yield url_key(url), timestamp, file_name, offset, length
                    offset += length
                    if offset >= file_bytes:
                        break

    if zone.has_folders:
        zone.store.create_dir(zone.staging)
    schema = (
        "key string, timestamp string, filename string, offset bigint, length bigint"
    )
    captures = materialize(
        map_records(
            _with_revisit_references(pages, min_revisit_bytes), write_files, schema
        )
    )
    # Publish only files from committed task attempts, so retries after an executor loss do not duplicate records.
    files = captures.select("filename").distinct()
    for_each_record(
        files,
        lambda file_name: zone.adopt(
            f"{zone.staging}/{file_name}", f"warc/{file_name}"
        ),
    )
    write_capture_index(captures, f"{zone.uri}/index", block_lines)


def read_pages(urls: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Return the record of every capture matching any ``url``, with one column per ``Record`` field.

    Byte ranges are looked up in the index (see ``find_captures``), and only those ranges are read and validated.
    """
    zone = open_zone(urls.sparkSession, folder)

    def read_ranges(batches: Iterator) -> Iterator[list]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for file_name, ranges in groupby(locations, itemgetter(0)):
            with zone.store.open_input_file(zone.path(f"warc/{file_name}")) as file:
                records, buffered_bytes = [], 0
                for _, offset, length in ranges:
                    if buffered_bytes >= SLICE_BYTES:
                        yield list(zip(*records))
                        records, buffered_bytes = [], 0
                    records.append(parse_record(file.read_at(length, offset)))
                    buffered_bytes += length + records[-1].payload_bytes
                yield list(zip(*records))

    captures = find_captures(urls, f"{zone.uri}/index", match).drop("key")
    captures, total_bytes = materialize_and_measure(
        captures, F.zeroifnull(F.sum("length"))
    )
    num_tasks = max(
        urls.sparkSession.sparkContext.defaultParallelism,
        total_bytes // READ_TASK_BYTES,
    )
    sorted_df = captures.repartitionByRange(
        num_tasks, "filename", "offset"
    ).sortWithinPartitions("filename", "offset")
    return map_batches(sorted_df, read_ranges, RECORD_SCHEMA)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's ID and URL to pages with duplicate payloads.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    df = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    counts = by_digest.agg(
        F.count("*").alias("copies"), F.max(F.struct("page_id", "url")).alias("last")
    )
    originals = (
        counts.filter("copies > 1")
        .select("digest", "last.*")
        .toDF("digest", "original_id", "original_url")
    )
    return MaterializedTable(originals).join_to_texts(df, ["digest"]).drop("digest")
