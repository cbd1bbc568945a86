"""Distributed file listing for storage zones."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import size_mb
from quayside.scratch import materialize_and_measure
from quayside.sources.object_store import split_range
from quayside.sources.tasks import map_records
from quayside.sources.zones import Zone, open_zone, resolve_zone, s3_arguments

ENTRIES_PER_WALK = 5_000

_FILE, _UNMEASURED_FILE, _FOLDER, _KEY_RANGE, _ZONE = range(5)
_LISTING_ENTRY_SCHEMA = "source_uri string, kind int, object_key string, size_bytes bigint, modified_ns bigint, until string"


class _ListingEntry(NamedTuple):
    """A listed file or a pending work item for another task. Key ranges cover ``(key, until]``."""

    kind: int
    key: str
    size_bytes: int | None = None
    modified_ns: int | None = None
    until: str | None = None


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return ``object_key``, ``size_bytes`` and ``size_mb`` for every file under ``root``.

    Includes hidden files and reads only metadata. An empty or missing zone returns no rows.
    """
    files_df = list_files(spark, open_zone(spark, root))
    return files_df.select(
        "object_key", "size_bytes", size_mb(F.col("size_bytes")).alias("size_mb")
    )


def list_files(
    spark: SparkSession, zone: Zone, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """Return a snapshot of the zone's files with ``object_key``, ``size_bytes`` and ``modified_ns``.

    Each task stops after ``entries_per_walk`` entries. Its remaining work (unvisited folders, files that
    still need a stat call, or object store key ranges) is redistributed across the cluster in the next
    pass. A small zone therefore takes one pass regardless of depth, while large subtrees and large flat
    folders are split across tasks.
    """
    root_df = spark.range(1, numPartitions=1).select(
        F.lit(zone.uri).alias("source_uri")
    )
    return _list_in_passes(root_df, lambda _: zone, entries_per_walk).drop("source_uri")


def list_folders(
    folders_df: DataFrame, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """Like ``list_files``, but list all folders in ``source_uri`` at once and keep that column in the output."""
    spark = folders_df.sparkSession
    roots_df = (
        folders_df.select("source_uri")
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    return _list_in_passes(
        roots_df, partial(resolve_zone, s3=s3_arguments(spark)), entries_per_walk
    )


def _list_in_passes(
    roots_df: DataFrame, zone_resolver: Callable[[str], Zone], entries_per_walk: int
) -> DataFrame:
    def list_entries(
        zone: Zone, kind: int, key: str, until: str | None
    ) -> Iterator[_ListingEntry]:
        if kind == _ZONE:
            kind = _KEY_RANGE if zone.api and zone.exists("") else _FOLDER
        if kind == _FOLDER:
            yield from _walk(zone, key, entries_per_walk)
        elif kind == _KEY_RANGE:
            yield from _paginate_objects(zone, key, until, entries_per_walk)
        elif (info := zone.info(key)).is_file:
            yield _ListingEntry(_FILE, key, info.size, info.mtime_ns)

    def list_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        get_cached_zone = lru_cache(zone_resolver)
        for source_uri, *work_item in records:
            yield from (
                (source_uri, *entry)
                for entry in list_entries(get_cached_zone(source_uri), *work_item)
            )

    spark = roots_df.sparkSession
    pending_df = roots_df.selectExpr(
        "source_uri", f"{_ZONE} AS kind", "'' AS object_key", "string(NULL) AS until"
    )
    is_file, file_dfs = F.col("kind") == _FILE, []
    while True:
        entries_df, pending_count = materialize_and_measure(
            map_records(pending_df, list_partition, _LISTING_ENTRY_SCHEMA),
            F.count_if(~is_file),
        )
        file_dfs.append(entries_df.filter(is_file).drop("kind", "until"))
        if not pending_count:
            return reduce(DataFrame.union, file_dfs)
        num_partitions = min(pending_count, 2 * spark.sparkContext.defaultParallelism)
        pending_df = (
            entries_df.filter(~is_file)
            .select(pending_df.columns)
            .repartition(num_partitions)
        )


def _walk(
    zone: Zone, start_folder: str, remaining_entries: float
) -> Iterator[_ListingEntry]:
    pending_folders = deque([start_folder])
    while pending_folders and remaining_entries > 0:
        for entry in zone.entries(
            pending_folders.popleft(), measured=remaining_entries
        ):
            remaining_entries -= 1
            if entry.is_folder and remaining_entries > 0:
                pending_folders.append(entry.key)
            else:
                kind = (
                    _FOLDER
                    if entry.is_folder
                    else _UNMEASURED_FILE if entry.size_bytes is None else _FILE
                )
                yield _ListingEntry(
                    kind, entry.key, entry.size_bytes, entry.modified_ns
                )
    yield from (_ListingEntry(_FOLDER, folder) for folder in pending_folders)


def _paginate_objects(
    zone: Zone, start_after: str, until: str | None, max_entries: float
) -> Iterator[_ListingEntry]:
    first_key = None
    for entry_count, (key, size, modified_ns) in enumerate(
        zone.api.objects(zone.root, start_after, until), 1
    ):
        first_key = first_key or key
        # Skip directory markers, whose keys end in a slash.
        if not key.endswith("/"):
            yield _ListingEntry(_FILE, key, size, modified_ns)
        if entry_count >= max_entries:
            yield from (
                _ListingEntry(_KEY_RANGE, low, until=high)
                for low, high in split_range(first_key, key, until)
            )
            return
