"""Repair landed files by re-fetching them, which a regular landing run never does.

The repair plan is materialized before any file is replaced, so task retries are idempotent.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import SourceUnavailable
from quayside.operators.landing import Sources, compute_digest
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize, allocate_scratch_folder
from quayside.sources.decoding import inspect_parquet, open_stored
from quayside.sources.listing import list_files
from quayside.sources.publishers import get_available_sources, default_fetcher
from quayside.sources.raw_files import SMALL_FILE_BYTES
from quayside.sources.tasks import map_records, repartition_by_file_size
from quayside.sources.zones import Zone, open_zone

log = logging.getLogger(__name__)

REPAIRED = "repaired"
REFRESHED = "refreshed"


def repair_zone(
    requests: DataFrame, raw_root: str, backup_root: str, sources: Sources = None
) -> DataFrame:
    """Compare each requested file in the zone with the source of its latest request, and replace it if needed.

    The ``action`` is 'source_gone', 'same', 'source_broken', 'repaired' if the landed file was corrupt, or otherwise
    'refreshed'. Only the last two modify a file: it is backed up to ``<sha256>/<key>`` under ``backup_root`` and
    then replaced atomically. ``rows_before`` and ``rows_after`` are null for a corrupt file.
    """
    spark = requests.sparkSession
    raw_zone, backup_zone, staging_zone = (
        open_zone(spark, root)
        for root in (raw_root, backup_root, allocate_scratch_folder(spark))
    )
    if f"{backup_zone.uri}/".startswith(f"{raw_zone.uri}/"):
        raise ValueError("replaced files must be kept outside the raw zone")
    requests_by_key = requests.filter("source_uri IS NOT NULL").groupBy("object_key")
    latest_requests = requests_by_key.agg(
        F.max_by("source_uri", "request_id").alias("source_uri")
    )
    landed_files = list_files(spark, raw_zone).join(latest_requests, "object_key")
    landed_files = materialize(
        landed_files.select("object_key", "source_uri", "size_bytes")
    )

    def inspect_landed_files(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, uri, size, *_get_row_count_and_digest(raw_zone, key))
            for key, uri, size in records
        )

    schema = "object_key string, source_uri string, size_bytes bigint, rows_before bigint, old_sha256 string"
    inspected_files = materialize(
        map_records(
            repartition_by_file_size(landed_files, F.col("size_bytes")),
            inspect_landed_files,
            schema,
        )
    )
    action = (
        F.when(F.isnull("new_sha256"), "source_gone")
        .when(F.expr("new_sha256 = old_sha256"), "same")
        .when(F.isnull("new_rows"), "source_broken")
        .when(F.isnull("rows_before"), REPAIRED)
        .otherwise(REFRESHED)
    )
    plan = lookup_join(
        inspected_files,
        _fetch_changed(inspected_files, sources, staging_zone),
        ["source_uri"],
    ).withColumn("action", action)
    plan = materialize(plan.drop("new_rows", "new_sha256"))

    def apply_plan(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, uri, _, rows_before, old_digest, staged_key, file_action in records:
            stats_after = rows_before, old_digest
            if file_action in (REPAIRED, REFRESHED):
                backup_zone.put(f"{old_digest}/{key}", raw_zone.chunks(key))
                raw_zone.put(key, staging_zone.chunks(staged_key), overwrite=True)
                stats_after = _get_row_count_and_digest(raw_zone, key)
            yield key, uri, file_action, rows_before, *stats_after

    backup_zone.create()
    partitioned_plan = repartition_by_file_size(
        plan,
        F.when(
            F.col("action").isin(REPAIRED, REFRESHED), F.col("size_bytes")
        ).otherwise(0),
    )
    schema = "object_key string, source_uri string, action string, rows_before bigint, rows_after bigint, sha256 string"
    return materialize(map_records(partitioned_plan, apply_plan, schema))


def _fetch_changed(
    landed_files: DataFrame, sources: Sources, staging_zone: Zone
) -> DataFrame:
    """Return each available source's digest. Stage and inspect a ``copy`` of any that differs from a landed file."""
    sources_to_check = landed_files.groupBy("source_uri").agg(
        F.expr("if(min(old_sha256) = max(old_sha256), min(old_sha256), NULL) AS held"),
        F.max("size_bytes").alias("size_bytes"),
    )

    def stage_if_changed(
        uri: str, old_digest: str | None, read_chunks: Callable[[], Iterable[bytes]]
    ) -> tuple:
        if old_digest and compute_digest(read_chunks()) == old_digest:
            return uri, None, None, old_digest
        staged_key = uuid.uuid4().hex
        staging_zone.put(staged_key, read_chunks())
        return uri, staged_key, *_get_row_count_and_digest(staging_zone, staged_key)

    def fetch_from_mirror(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            stage_if_changed(uri, old_digest, partial(iter, [content]))
            for uri, old_digest, _, content in records
        )

    def fetch_from_uris(records: Iterator[tuple]) -> Iterator[tuple]:
        for uri, old_digest, _ in records:
            try:
                yield stage_if_changed(uri, old_digest, partial(fetch, uri))
            except SourceUnavailable as error:
                log.warning("A source cannot be fetched again: %s", error)

    schema = "source_uri string, copy string, new_rows bigint, new_sha256 string"
    if isinstance(sources, DataFrame):
        return materialize(
            map_records(
                sources_to_check.join(get_available_sources(sources), "source_uri"),
                fetch_from_mirror,
                schema,
            )
        )
    fetch = sources or default_fetcher(landed_files.sparkSession)
    return materialize(
        map_records(
            repartition_by_file_size(sources_to_check, F.col("size_bytes")),
            fetch_from_uris,
            schema,
        )
    )


def _get_row_count_and_digest(zone: Zone, key: str) -> tuple[int | None, str]:
    """Return a stored file's row count (None unless it is a complete Parquet file) and its SHA-256."""
    with open_stored(
        zone, key, whole=zone.info(key).size <= SMALL_FILE_BYTES
    ) as source:
        return inspect_parquet(source).row_count, compute_digest(zone.chunks(key))
