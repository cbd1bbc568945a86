"""A two-level capture index, modelled on the ZipNum indexes used by web archives.

Captures are sorted by URL key, with the host reversed so that a site's pages are contiguous. Each task writes
its key range as a *part*: CDXJ lines in gzip blocks, plus a block index with one line per block. A lookup
binary-searches the parts, then a part's block index, and reads only the blocks that may contain its keys.
"""

import gzip
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import sanitize_text
from quayside.llm.warc_records import target_uri
from quayside.scratch import materialize, materialize_and_measure
from quayside.sources.parquet import scan_parquet
from quayside.sources.tasks import map_records
from quayside.sources.zones import open_zone

BLOCK_LINES = 1024
BLOCKS_PER_TASK = 1024
# Keys contain only visible ASCII, so this sorts after any key character.
_MAX_KEY_SENTINEL = "\x7f"

_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^/?#]*]|[^/?#:]*)(?::([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: str | None) -> str:
    """'https://www.Example.com/a?y=1&x=2#top' becomes 'com,example)/a?x=2&y=1'. What is no URL is only escaped."""
    normalized_url = target_uri(url).lower()
    if not (url_match := _URL.match(normalized_url)):
        return normalized_url
    host, port, path, query = url_match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    port = "" if port in ("", "80", "443") else f":{port}"
    return f"{reversed_host}{port}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def key_range(url: str | None, match: str) -> tuple[str, str]:
    """Return the inclusive key range for an 'exact', 'prefix' or 'domain' match on a URL."""
    key = url_key(url)
    host = key.partition(")")[0]
    ranges = {
        "exact": (key, key),
        "prefix": (key, key + _MAX_KEY_SENTINEL),
        "domain": (f"{host})", f"{host},{_MAX_KEY_SENTINEL}"),
    }
    return ranges[match]


def write_capture_index(
    captures: DataFrame, index_dir: str, lines_per_block: int = BLOCK_LINES
) -> None:
    """Index rows of ``key``, ``timestamp``, ``filename``, ``offset`` and ``length``. The input is scanned twice.

    Captures with the same key may span any number of blocks and parts. The parts table
    is written last and references only files from task attempts that Spark committed.
    """
    zone = open_zone(captures.sparkSession, index_dir)

    def write_part(lines: Iterator[tuple]) -> Iterator[tuple]:
        if (first_line := next(lines, None)) is None:
            return
        part, block_index = uuid.uuid4().hex, []

        def compress_blocks() -> Iterator[bytes]:
            offset = 0
            for batch in batched(chain([first_line], lines), lines_per_block):
                block = gzip.compress(
                    "".join(" ".join(line) + "\n" for line in batch).encode(),
                    6,
                    mtime=0,
                )
                block_index.append((batch[0][0], batch[-1][0], offset, len(block)))
                offset += len(block)
                yield block

        zone.put(f"{part}.cdx.gz", compress_blocks())
        zone.put(
            f"{part}.idx",
            [("\t".join(map(str, entry)) + "\n").encode() for entry in block_index],
        )
        yield block_index[0][0], block_index[-1][1], part

    sorted_df = captures.orderBy("key", "timestamp", "filename", "offset")
    lines = sorted_df.select(
        "key",
        "timestamp",
        F.to_json(F.struct("filename", "offset", "length")).alias("place"),
    )
    map_records(
        lines, write_part, "first_key string, last_key string, part string"
    ).write.parquet(f"{zone.uri}/parts")


def find_captures(urls: DataFrame, index_dir: str, match: str = "exact") -> DataFrame:
    """Return one row of ``key``, ``filename``, ``offset`` and ``length`` per capture matching any input ``url``.

    See ``key_range`` for the ``match`` modes. A null URL matches pages that were archived without one.
    """
    if match not in ("exact", "prefix", "domain"):
        raise ValueError(f"match is 'exact', 'prefix' or 'domain', not {match!r}")
    spark = urls.sparkSession
    zone = open_zone(spark, index_dir)
    # Safe to collect: one row per task that wrote the index.
    parts = spark.sparkContext.broadcast(
        sorted(map(tuple, scan_parquet(spark, f"{zone.uri}/parts").collect()))
    )

    def to_ranges(records: Iterator[tuple]) -> Iterator[tuple]:
        return (key_range(url, match) for (url,) in records)

    def find_blocks(key_ranges: Iterator[tuple]) -> Iterator[tuple]:
        @lru_cache(4)
        def read_block_index(part: str) -> list[list[str]]:
            return [
                line.split("\t")
                for line in b"".join(zone.chunks(f"{part}.idx")).decode().splitlines()
            ]

        for low, high in key_ranges:
            for _, _, part in _find_overlapping_entries(parts.value, low, high):
                for _, _, offset, length in _find_overlapping_entries(
                    read_block_index(part), low, high
                ):
                    yield part, int(offset), int(length), low, high

    def read_blocks(lookups: Iterator[tuple]) -> Iterator[tuple]:
        @lru_cache(1)
        def load_block(part: str, offset: int, length: int) -> list[list[str]]:
            with zone.store.open_input_file(zone.path(f"{part}.cdx.gz")) as file:
                content = gzip.decompress(file.read_at(length, offset))
            return [line.split(" ", 2) for line in content.decode().splitlines()]

        for *location, low, high in lookups:
            lines = load_block(*location)
            yield from lines[
                bisect_left(lines, low, key=itemgetter(0)) : bisect_right(
                    lines, high, key=itemgetter(0)
                )
            ]

    ranges = materialize(
        map_records(
            urls.select(sanitize_text("url")), to_ranges, "low string, high string"
        ).distinct()
    )
    schema = "part string, offset bigint, length bigint, low string, high string"
    # Sort by key so that each task touches only a few parts.
    lookups = map_records(ranges.orderBy("low"), find_blocks, schema)
    lookups, num_blocks = materialize_and_measure(
        lookups, F.approx_count_distinct(F.xxhash64("part", "offset"))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_blocks // BLOCKS_PER_TASK
    )
    by_block = lookups.repartitionByRange(
        num_partitions, "part", "offset", "low"
    ).sortWithinPartitions("part", "offset")
    lines = map_records(
        by_block, read_blocks, "key string, timestamp string, place string"
    )
    lines = lines if match == "exact" else lines.distinct()
    location = F.from_json("place", "filename string, offset bigint, length bigint")
    return lines.withColumn("place", location).select("key", "place.*")


def _find_overlapping_entries[T: Sequence](
    entries: list[T], low: str, high: str
) -> list[T]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those overlapping ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]
