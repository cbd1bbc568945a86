"""Copy sources into the raw zone. Existing keys are never fetched again or overwritten.

All data transfer runs on executors. Every step with side effects is materialized, and statuses come
from a snapshot taken before any copy, so task retries do not change the reported status.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import SourceUnavailable, InvalidStorageKey
from quayside.functions.keys import is_safe_key, key_depth, require_safe_key
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize, materialize_and_measure
from quayside.session import create_report_df
from quayside.sources.listing import list_files, list_folders
from quayside.sources.publishers import (
    Fetch,
    get_available_sources,
    default_fetcher,
    is_http_url,
)
from quayside.sources.ranged_copies import copy_in_ranges, create_ranged_copier
from quayside.sources.tasks import (
    for_each_record,
    map_records,
    repartition_by_file_size,
)
from quayside.sources.zones import (
    STAGING_FOLDER,
    Zone,
    open_zone,
    resolve_zone,
    s3_arguments,
)

log = logging.getLogger(__name__)

LANDED = "landed"
SKIPPED = "skipped"
FAILED = "failed"
REJECTED = "rejected"

# Where file content is read from: a mirror table, a function that fetches a URI, or None for the network.
Sources = DataFrame | Fetch | None

_COPY_SCHEMA = "object_key string, size_bytes bigint, landed_by bigint"

# Marker files for a folder landed in an object store, written before its first file and after its last.
_STARTED_MARKER = "_LANDING_BEGUN"
_FINISHED_MARKER = "_LANDING_FINISHED"


def land_file(
    spark: SparkSession,
    source: str,
    raw_root: str,
    key: str,
    fetch: Fetch | None = None,
) -> str:
    """Copy one source to ``key`` byte for byte unless the key exists. Return 'landed' or 'skipped'.

    The files of a folder and the byte ranges of a large file are copied in parallel. Raises if the source
    is unavailable. An interrupted copy never counts as landed.
    """
    require_safe_key(key)
    zone = open_zone(spark, raw_root)
    if zone.exists(key) and (
        not zone.exists(f"{key}/{_STARTED_MARKER}")
        or zone.exists(f"{key}/{_FINISHED_MARKER}")
    ):
        log.info("%s is already in the raw zone", key)
        return SKIPPED
    fetch = fetch or default_fetcher(spark)
    zone.create()
    if not is_http_url(source) and (source_zone := open_zone(spark, source)).is_folder(
        ""
    ):
        _land_folder(spark, source_zone, zone, key, fetch)
    elif zone.is_folder(key):
        raise InvalidStorageKey(
            f"{key} holds an unfinished copy of a folder; use a new key"
        )
    else:
        _land_single_file(spark, source, zone, key, fetch)
    log.info("Landed %s", key)
    return LANDED


def _land_single_file(
    spark: SparkSession, source: str, zone: Zone, key: str, fetch: Fetch
) -> None:
    """Copy one file. If the ranged copy of a large file fails, retry once as a single stream."""
    copier = create_ranged_copier(spark, zone, fetch)
    single_task_df = spark.range(1, numPartitions=1)
    for_each_record(
        single_task_df,
        lambda _: not copier.takes(source) and zone.put(key, fetch(source)),
    )
    if zone.exists(key):
        return
    if copy_in_ranges(
        create_report_df(
            spark, [(key, source)], "object_key string, source_uri string"
        ),
        copier,
    ).isEmpty():
        for_each_record(single_task_df, lambda _: zone.put(key, fetch(source)))


def _land_folder(
    spark: SparkSession, source: Zone, zone: Zone, key: str, fetch: Fetch
) -> None:
    """Copy a folder. A retry keeps the files already copied, provided the source has not changed."""
    files = list_files(spark, source)
    listing_hash = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    if listing_hash is None:
        raise SourceUnavailable(f"{source.uri} holds no files")
    version = hashlib.sha256(
        f"{key}\n{source.uri}\n{listing_hash}".encode()
    ).hexdigest()
    file_keys = repartition_by_file_size(files, F.col("size_bytes")).select(
        "object_key"
    )

    def copy_to(destination: Zone) -> None:
        for_each_record(
            file_keys,
            lambda file_key: destination.put(
                file_key, fetch(f"{source.uri}/{file_key}")
            ),
        )

    if zone.has_folders:
        staging_zone = zone.child(f"{STAGING_FOLDER}/{version}")
        copy_to(staging_zone)
        zone.adopt(staging_zone.root, key)
        return
    # Object stores cannot rename a folder, so write directly to the key, with start and finish markers.
    target = zone.child(key)
    target.put(_STARTED_MARKER, [version.encode()])
    if b"".join(target.chunks(_STARTED_MARKER)) != version.encode():
        raise InvalidStorageKey(
            f"{key} holds an unfinished copy of another version of the source; use a new key"
        )
    copy_to(target)
    target.put(_FINISHED_MARKER, [])


def expand_folders(requests: DataFrame) -> DataFrame | None:
    """Expand each folder request into one request per file, under its key. Return None if there are no folders.

    Marker and temporary files, whose names start with '.' or '_', are excluded.
    """
    s3_args = s3_arguments(requests.sparkSession)

    def flag_folders(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, source_uri, request_id in records:
            is_storage_uri = bool(source_uri) and not is_http_url(source_uri)
            yield key, source_uri, request_id, is_storage_uri and resolve_zone(
                source_uri, s3_args
            ).is_folder("")

    deduplicated = requests.groupBy("object_key", "source_uri").agg(
        F.min("request_id").cast("bigint")
    )
    repartitioned = deduplicated.repartition(
        requests.sparkSession.sparkContext.defaultParallelism
    )
    schema = (
        "object_key string, source_uri string, request_id bigint, is_folder boolean"
    )
    probed, has_folders = materialize_and_measure(
        map_records(repartitioned, flag_folders, schema), F.bool_or("is_folder")
    )
    if not has_folders:
        return None
    files = list_folders(probed.filter("is_folder")).select(
        "source_uri", F.col("object_key").alias("part")
    )
    files = files.filter(~F.col("part").rlike("(^|/)[._]"))
    if files.isEmpty():
        return None
    path_cols = (
        F.concat_ws("/", name, "part").alias(name)
        for name in ("object_key", "source_uri")
    )
    expanded = lookup_join(
        files, probed.filter("is_folder"), ["source_uri"], "inner"
    ).select(*path_cols, "request_id")
    unexpanded = probed.join(
        files.select("source_uri").distinct(), "source_uri", "left_anti"
    ).drop("is_folder")
    return materialize(expanded.unionByName(unexpanded))


def land_missing(
    manifest: DataFrame, raw_root: str, sources: Sources = None
) -> DataFrame:
    """Land a manifest of ``request_id``, ``source_uri`` and ``object_key``, and return each request's status.

    The result is equivalent to running the requests sequentially in ID order: 'rejected' for an
    unsafe key, 'skipped' if the key exists by then, 'failed' if the source is unavailable or the
    key is invalid for the store, and otherwise 'landed'. For skipped and landed requests,
    ``size_bytes`` and ``sha256`` are read from the stored file.
    """
    zone = open_zone(manifest.sparkSession, raw_root)
    is_safe = is_safe_key(F.col("object_key"))
    files = with_digests(land_keys(manifest.filter(is_safe), zone, sources), zone)
    request_id = F.col("request_id")
    landed_by = F.col("landed_by")
    status = (
        F.when(~is_safe, REJECTED)
        .when(F.col("size_bytes").isNull() | (request_id < landed_by), FAILED)
        .when(request_id == landed_by, LANDED)
        .otherwise(SKIPPED)
    )
    is_stored = F.col("status").isin(LANDED, SKIPPED)
    return (
        lookup_join(manifest.select("request_id", "object_key"), files, ["object_key"])
        .withColumn("status", status)
        .select(
            "request_id",
            "status",
            F.when(is_stored, F.col("size_bytes")).alias("size_bytes"),
            F.when(is_stored, F.col("sha256")).alias("sha256"),
        )
    )


def land_keys(requests: DataFrame, zone: Zone, sources: Sources = None) -> DataFrame:
    """Land the missing keys and return the requested keys that have a file afterwards.

    The columns are ``object_key``, ``size_bytes`` and ``landed_by``: the ID of the request that
    landed the file, or null if it already existed.
    """
    snapshot = with_file_sizes(requests.select("object_key").distinct(), zone)
    existing = snapshot.filter("size_bytes IS NOT NULL").withColumn(
        "landed_by", F.lit(None).cast("bigint")
    )
    return existing.unionByName(copy_absent(requests, snapshot, zone, sources))


def with_file_sizes(keys: DataFrame, zone: Zone) -> DataFrame:
    """Add the current ``size_bytes`` of each ``object_key``, or null if it has no file.

    Only the requested keys are looked up, so the cost scales with the manifest rather than the zone.
    """
    keys = keys.select(
        "object_key", *(name for name in keys.columns if name != "object_key")
    )

    def append_sizes(records: Iterator[tuple]) -> Iterator[tuple]:
        for record in records:
            yield *record, zone.info(record[0]).size

    repartitioned = keys.repartition(
        keys.sparkSession.sparkContext.defaultParallelism, "object_key"
    )
    return materialize(
        map_records(
            repartitioned,
            append_sizes,
            f"{keys.schema.toNullable().toDDL()}, size_bytes bigint",
        )
    )


def copy_absent(
    requests: DataFrame, probed: DataFrame, zone: Zone, sources: Sources = None
) -> DataFrame:
    """For each safe key that ``probed`` reports as missing, copy the earliest requested source that is available."""
    zone.create()
    missing_keys = probed.filter(
        F.col("size_bytes").isNull() & is_safe_key(F.col("object_key"))
    )
    candidates = (
        requests.filter("source_uri IS NOT NULL")
        .groupBy("object_key", "source_uri")
        .agg(F.min("request_id").cast("bigint").alias("request_id"))
        .join(missing_keys, "object_key", "left_semi")
    )
    if isinstance(sources, DataFrame):
        candidates = candidates.join(
            get_available_sources(sources).select("source_uri"),
            "source_uri",
            "left_semi",
        )
    candidates = materialize(candidates)

    def copy_batch(batch: DataFrame) -> DataFrame:
        if isinstance(sources, DataFrame):
            return materialize(_copy_from_mirror(batch, zone, sources))
        return _copy_from_urls(
            batch, zone, sources or default_fetcher(requests.sparkSession)
        )

    conflicts = _find_conflicting_keys(candidates)
    return (
        copy_batch(candidates)
        if conflicts is None
        else _copy_in_dependency_order(candidates, conflicts, copy_batch)
    )


def _find_conflicting_keys(candidates: DataFrame) -> DataFrame | None:
    """Pair each ``object_key`` with its ancestor and descendant keys (``rival``). Return None if there are none."""
    key = F.col("object_key")
    nested = candidates.filter(key_depth(key) > 0).select(
        key, F.explode(F.sequence(F.lit(1), key_depth(key)))
    )
    prefixes = nested.selectExpr(
        "object_key", "substring_index(object_key, '/', col) AS rival"
    )
    conflicts = (
        prefixes.select("rival")
        .distinct()
        .join(candidates.select(key.alias("rival")), "rival", "left_semi")
    )
    if conflicts.isEmpty():
        return None
    pairs = lookup_join(prefixes, conflicts, ["rival"], "left_semi").distinct()
    return materialize(pairs.union(pairs.select("rival", "object_key")))


def _copy_in_dependency_order(
    pending: DataFrame, conflicts: DataFrame, copy: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Copy in batches, deferring a request only until earlier requests for conflicting keys have been tried."""
    copied = []
    while True:
        earliest = pending.groupBy(F.col("object_key").alias("rival")).agg(
            F.min("request_id").alias("turn")
        )
        cutoffs = (
            lookup_join(conflicts, earliest, ["rival"], "inner")
            .groupBy("object_key")
            .agg(F.min("turn").alias("turn"))
        )
        queue = pending.join(cutoffs, "object_key", "left").withColumn(
            "due", F.expr("(request_id > turn) IS NOT TRUE")
        )
        queue, deferred_count = materialize_and_measure(
            queue, F.count_if(~F.col("due"))
        )
        copied.append(copy(queue.filter("due")))
        if not deferred_count:
            return reduce(DataFrame.union, copied)
        pending = (
            queue.filter("NOT due")
            .drop("turn", "due")
            .join(copied[-1], "object_key", "left_anti")
        )


def _copy_from_mirror(
    candidates: DataFrame, zone: Zone, mirror: DataFrame
) -> DataFrame:
    available = get_available_sources(mirror)
    # Select using only the materialized URIs, so Spark knows the result's size before file content is joined.
    earliest = candidates.groupBy("object_key").agg(
        F.min("request_id").alias("request_id"),
        F.min_by("source_uri", "request_id").alias("source_uri"),
    )

    def copy_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, request_id, content in records:
            if (size := _try_store_file(zone, key, iter([content]))) is not None:
                yield key, size, request_id

    to_copy = lookup_join(earliest, available, ["source_uri"], "inner").select(
        "object_key", "request_id", "content"
    )
    return map_records(
        to_copy.hint("rebalance", "object_key"), copy_partition, _COPY_SCHEMA
    )


def _copy_from_urls(
    candidates: DataFrame, zone: Zone, fetch: Fetch, *, in_ranges: bool = True
) -> DataFrame:
    """Copy sources by URL, deferring large ones to a ranged copy. If that fails, retry the key by streaming."""
    spark = candidates.sparkSession
    copier = create_ranged_copier(spark, zone, fetch)

    def copy_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, attempts in groupby(records, itemgetter(0)):
            for _, source_uri, request_id in attempts:
                if in_ranges and copier.takes(source_uri):
                    yield key, None, request_id, source_uri
                    break
                if (
                    size := _try_store_file(zone, key, _fetch_lazily(fetch, source_uri))
                ) is not None:
                    yield key, size, request_id, None
                    break

    # Sizes are unknown before the fetch, so use a high, explicit partition count that Spark will not coalesce.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    ordered = candidates.repartition(num_partitions, "object_key").sortWithinPartitions(
        "object_key", "request_id"
    )
    attempts = ordered.select("object_key", "source_uri", "request_id")
    results = map_records(
        attempts, copy_partition, f"{_COPY_SCHEMA}, source_uri string"
    )
    results, deferred_count = materialize_and_measure(results, F.count("source_uri"))
    small_files = results.filter("source_uri IS NULL").drop("source_uri")
    if not deferred_count:
        return small_files
    large_files = results.filter("source_uri IS NOT NULL").drop("size_bytes")
    large_files = large_files.join(
        copy_in_ranges(large_files, copier), "object_key", "left"
    ).select(small_files.columns)
    to_retry = candidates.join(
        large_files.filter("size_bytes IS NULL"), "object_key", "left_semi"
    )
    streamed_files = _copy_from_urls(to_retry, zone, fetch, in_ranges=False)
    return small_files.union(large_files.filter("size_bytes IS NOT NULL")).union(
        streamed_files
    )


def _fetch_lazily(fetch: Fetch, address: str) -> Iterator[bytes]:
    yield from fetch(address)


def _try_store_file(zone: Zone, key: str, chunks: Iterator[bytes]) -> int | None:
    """Store a file and return its size, or None if this source cannot be stored under the key."""
    try:
        if not zone.put(key, chunks):
            # An earlier task attempt landed the key. Read this source to check whether it was the one used.
            for _ in chunks:
                pass
    except (SourceUnavailable, InvalidStorageKey) as error:
        log.warning("%s was not landed: %s", key, error)
        return None
    return zone.info(key).size


def compute_digest(chunks: Iterable[bytes]) -> str:
    hasher = hashlib.sha256()
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.hexdigest()


def with_digests(files: DataFrame, zone: Zone) -> DataFrame:
    """Add the ``sha256`` of each stored file; null where ``size_bytes`` is null."""
    files = files.select(
        "object_key", "size_bytes", *files.drop("object_key", "size_bytes").columns
    )

    def append_digests(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, size, *rest in records:
            yield key, size, *rest, (
                None if size is None else compute_digest(zone.chunks(key))
            )

    repartitioned = repartition_by_file_size(files, F.coalesce("size_bytes", F.lit(0)))
    return materialize(
        map_records(
            repartitioned,
            append_digests,
            f"{files.schema.toNullable().toDDL()}, sha256 string",
        )
    )
