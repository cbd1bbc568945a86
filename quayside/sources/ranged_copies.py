"""Copy large files in parallel by distributing their byte ranges across tasks.

Ranges are written as the parts of a multipart upload or, on a mounted file system, into a single staging file. Every
range is read from the same source version, and the destination key appears only once all ranges are written.
"""

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import SourceUnavailable, InvalidStorageKey
from quayside.scratch import materialize
from quayside.sources.object_store import MAX_PARTS
from quayside.sources.publishers import Fetch, Fetcher, SourceVersion
from quayside.sources.tasks import (
    for_each_record,
    map_records,
    repartition_by_file_size,
)
from quayside.sources.zones import Zone

log = logging.getLogger(__name__)

RANGE_SETTING = "spark.quayside.copyRangeBytes"
RANGE_BYTES = 64 * 1024 * 1024
# A single task can copy this many ranges in the time it takes to launch parallel tasks.
MAX_SINGLE_TASK_RANGES = 4

_STARTED_UPLOAD_SCHEMA = "object_key string, upload string, source_uri string, size_bytes bigint, tag string, step bigint"
_UPLOADED_PART_SCHEMA = "object_key string, upload string, start bigint, receipt string"


@dataclass(frozen=True)
class RangedCopier:
    """Implements the steps of a ranged copy, all of which run on executors."""

    zone: Zone
    fetch: Fetch
    range_bytes: int

    def takes(self, source_uri: str) -> bool:
        """Return whether the source is large enough for a ranged copy and both it and the zone support one."""
        supports_parts = self.zone.api or isinstance(
            self.zone.store, fs.LocalFileSystem
        )
        version = (
            self.fetch.version(source_uri)
            if supports_parts and isinstance(self.fetch, Fetcher)
            else None
        )
        return (
            version is not None
            and version.size_bytes > MAX_SINGLE_TASK_RANGES * self.range_bytes
        )

    def begin(self, files: Iterator[tuple]) -> Iterator[tuple]:
        for key, source_uri in files:
            if (version := self.fetch.version(source_uri)) is None:
                continue
            if self.zone.api:
                upload_id = self.zone.api.begin(self.zone.path(key))
            else:
                upload_id = uuid.uuid4().hex
                self.zone.store.create_dir(self.zone.staging)
                with open(self._staged(upload_id), "xb") as file:
                    file.truncate(version.size_bytes)
            part_size = self.range_bytes * max(
                1, math.ceil(version.size_bytes / MAX_PARTS / self.range_bytes)
            )
            yield key, upload_id, source_uri, *version, min(
                part_size, self.zone.request_bytes
            )

    def send(self, ranges: Iterator[tuple]) -> Iterator[tuple]:
        """Copy each byte range, yielding a null ``receipt`` for any that cannot be fetched."""
        for key, upload_id, source_uri, size, tag, part_size, offset in ranges:
            try:
                body = self.fetch.read_range(
                    source_uri,
                    SourceVersion(size, tag),
                    offset,
                    min(part_size, size - offset),
                )
            except SourceUnavailable as error:
                log.warning("A range of %s was not fetched: %s", key, error)
                yield key, upload_id, offset, None
                continue
            if self.zone.api:
                receipt = self.zone.api.put_part(
                    self.zone.path(key), upload_id, offset // part_size + 1, body
                )
            else:
                with open(self._staged(upload_id), "r+b") as file:
                    file.seek(offset)
                    receipt = str(file.write(body))
            yield key, upload_id, offset, receipt

    def finish(self, uploads: Iterator[tuple]) -> Iterator[tuple]:
        for key, upload_id, receipts in uploads:
            if (
                None in receipts
                or self.zone.exists(key)
                or not self._publish(key, upload_id, receipts)
            ):
                self.abandon(key, upload_id)
            if (info := self.zone.info(key)).is_file:
                yield key, info.size

    def _publish(self, key: str, upload_id: str, receipts: Sequence[str]) -> bool:
        if self.zone.api:
            self.zone.api.complete(self.zone.path(key), upload_id, receipts)
            return True
        try:
            return self.zone.adopt(self._staged(upload_id), key)
        except InvalidStorageKey:
            return False

    def abandon(self, key: str, upload_id: str) -> bool:
        if self.zone.api:
            self.zone.api.abandon(self.zone.path(key), upload_id)
        else:
            with suppress(FileNotFoundError):
                self.zone.store.delete_file(self._staged(upload_id))
        return True

    def _staged(self, upload_id: str) -> str:
        return f"{self.zone.staging}/{upload_id}.part"


def create_ranged_copier(spark: SparkSession, zone: Zone, fetch: Fetch) -> RangedCopier:
    range_bytes = int(spark.conf.get(RANGE_SETTING, str(RANGE_BYTES)))
    if range_bytes < 1:
        raise ValueError(f"{RANGE_SETTING} must be positive")
    return RangedCopier(zone, fetch, range_bytes)


def copy_in_ranges(files_df: DataFrame, copier: RangedCopier) -> DataFrame:
    """Copy each ``source_uri`` to its ``object_key`` and return the keys that exist afterwards, with ``size_bytes``.

    If a source fails or changes mid-copy, its upload is aborted and cleaned up without affecting other files.
    """
    sources_df = repartition_by_file_size(
        files_df.select("object_key", "source_uri"), F.lit(0)
    )
    started_df = materialize(
        map_records(sources_df, copier.begin, _STARTED_UPLOAD_SCHEMA)
    )
    try:
        ranges_df = started_df.selectExpr(
            "*", "explode(sequence(0L, greatest(size_bytes - 1, 0), step)) AS start"
        )
        parts_df = materialize(
            map_records(
                repartition_by_file_size(ranges_df, F.col("step")),
                copier.send,
                _UPLOADED_PART_SCHEMA,
            )
        )
        sorted_receipts = F.expr(
            "sort_array(collect_list(struct(start, receipt))).receipt AS receipts"
        )
        uploads_df = repartition_by_file_size(
            parts_df.groupBy("object_key", "upload").agg(sorted_receipts), F.lit(0)
        )
        return materialize(
            map_records(
                uploads_df, copier.finish, "object_key string, size_bytes bigint"
            )
        )
    except Exception:
        with suppress(Exception):
            for_each_record(started_df.select("object_key", "upload"), copier.abandon)
        raise
