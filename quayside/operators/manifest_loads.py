"""Manifest-driven loads: land missing files, then replace and verify tables.

Only Parquet footers are read up front. A corrupt page fails the write before it is published, and only then
are the files decoded to identify the corrupt one.
"""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.errors import InvalidSourceFiles
from quayside.functions.keys import is_safe_key
from quayside.operators.counts import RECONCILIATION_SCHEMA
from quayside.operators.landing import FAILED, Sources, expand_folders, land_keys
from quayside.operators.loading import LOADED, publish_verified
from quayside.operators.manifests import with_target_and_validation_error
from quayside.operators.table_names import TableName
from quayside.scratch import materialize
from quayside.session import create_report_df, run_concurrently
from quayside.sources.raw_files import inspect_files, inspect_footers, read_files
from quayside.sources.zones import Zone, open_zone

log = logging.getLogger(__name__)

_FAILED_RESULT = (FAILED, None, None)


def load_table(
    spark: SparkSession,
    manifest: DataFrame,
    raw_root: str,
    table: str,
    warehouse_root: str,
    sources: Sources = None,
) -> DataFrame:
    """Land the ``source_uri`` and ``object_key`` pairs of a manifest and load their files into one table.

    Returns the reconciliation row. An unsafe key, a file that is missing or corrupt after landing,
    or a row count mismatch raises and leaves the table unchanged. If a key has several sources, the
    lowest ``request_id`` takes precedence; without that column the choice is arbitrary. A folder
    source is expanded into its data files, which land under the key.
    """
    TableName.parse(table)
    key = F.col("object_key")
    key_count, unsafe_count = (
        manifest.select(key)
        .distinct()
        .agg(F.count("*"), F.count_if(~is_safe_key(key)))
        .first()
    )
    if unsafe_count or not key_count:
        raise ValueError(
            f"the manifest has {key_count} keys, of which {unsafe_count} are unsafe"
        )
    if "request_id" not in manifest.columns:
        manifest = manifest.withColumn("request_id", F.xxhash64("source_uri"))
    zone = open_zone(spark, raw_root)
    files = inspect_footers(land_keys(manifest, zone, sources), zone)
    file_count, valid_footer_count, source_rows = files.agg(
        F.count("*"), F.count("row_count"), F.sum("row_count")
    ).first()
    if file_count < key_count and not isinstance(sources, DataFrame):
        missing = manifest.join(files, "object_key", "left_anti")
        if (expanded := expand_folders(missing)) is not None:
            expanded = expanded.unionByName(
                manifest.join(files, "object_key", "left_semi").select(expanded.columns)
            )
            return load_table(spark, expanded, raw_root, table, warehouse_root, sources)

    def require_all_files_valid(valid_count: int) -> None:
        if valid_count < key_count:
            raise InvalidSourceFiles(
                f"{key_count - valid_count} of the {key_count} files for {table} are absent or broken"
            )

    require_all_files_valid(valid_footer_count)
    try:
        target_rows = _publish_files(files, zone, table, warehouse_root, source_rows)
    except Exception:
        require_all_files_valid(_count_valid_files(files, zone))
        raise
    return create_report_df(
        spark,
        [(source_rows, target_rows, source_rows == target_rows)],
        RECONCILIATION_SCHEMA,
    )


def load_targets(
    requests: DataFrame,
    raw_root: str,
    warehouse_root: str,
    sources: Sources = None,
    catalog: str | None = None,
) -> DataFrame:
    """Replace each target table with all the files requested for it, and return one report row per target.

    Requests with an unsafe key or an invalid name are ignored. A target with a missing or corrupt
    file, or whose write fails, is reported as 'failed' and left unchanged; the others still load.
    """
    spark = requests.sparkSession
    zone = open_zone(spark, raw_root)
    valid_requests = materialize(
        with_target_and_validation_error(requests)
        .filter(F.col("target").isNotNull() & is_safe_key(F.col("object_key")))
        .groupBy("target", "object_key", "source_uri")
        .agg(F.min("request_id").alias("request_id"))
    )
    # Avoid a broadcast join: the files' column lists are tiny on disk but large in memory.
    inspected = inspect_footers(land_keys(valid_requests, zone, sources), zone).hint(
        "merge"
    )
    files = materialize(
        valid_requests.select("target", "object_key")
        .distinct()
        .join(inspected, "object_key", "left")
    )
    targets = files.groupBy("target").agg(
        F.count("*").alias("file_count"),
        F.count_if(F.isnull("row_count")).alias("bad_files"),
        F.sum("row_count").alias("source_rows"),
    )

    def load_target(summary: Row) -> tuple:
        target_files = files.filter(F.col("target") == summary.target)
        return (
            _FAILED_RESULT
            if summary.bad_files
            else _try_to_publish(target_files, zone, summary, warehouse_root, catalog)
        )

    # Each target needs its own catalog calls, so collect one summary row per table to the driver.
    summaries = targets.collect()
    results = dict(
        zip(
            (summary.target for summary in summaries),
            run_concurrently(spark, load_target, summaries),
        )
    )
    failed = [target for target, result in results.items() if result == _FAILED_RESULT]
    corrupt_counts = (
        _count_corrupt_files_by_target(files.filter(F.col("target").isin(failed)), zone)
        if failed
        else {}
    )
    report = []
    for target, file_count, bad_footer_count, _ in summaries:
        status, *row_counts = results[target]
        if bad_file_count := bad_footer_count + corrupt_counts.get(target, 0):
            log.warning(
                "%s is left as it was: %d of its files are absent or broken",
                target,
                bad_file_count,
            )
        report.append((target, status, file_count, bad_file_count, *row_counts))
    schema = "target string, status string, file_count bigint, bad_files bigint, source_rows bigint, target_rows bigint"
    return create_report_df(spark, report, schema)


def load_latest_files(
    requests: DataFrame,
    raw_root: str,
    warehouse_root: str,
    sources: Sources = None,
    catalog: str | None = None,
) -> DataFrame:
    """Produce the same final state as running the single-file load for every valid request in order.

    Every key is landed, but each table is written only once, using the file of its latest request that
    would have succeeded. The report identifies that request, or has status 'failed' if there is none.
    """
    spark = requests.sparkSession
    zone = open_zone(spark, raw_root)
    valid_requests = with_target_and_validation_error(requests).filter("flaw IS NULL")
    landed = land_keys(valid_requests, zone, sources)
    requested_keys = (
        valid_requests.groupBy("target", "object_key")
        .agg(F.count("*").alias("requests"), F.max("request_id").alias("request_id"))
        .join(landed.select("object_key", "landed_by"), "object_key", "left")
    )
    would_succeed = (
        "row_count IS NOT NULL AND (landed_by IS NULL OR landed_by <= request_id)"
    )
    latest = F.expr(
        f"max(if({would_succeed}, struct(request_id, object_key, row_count AS source_rows), NULL)) AS last"
    )

    def load_all_targets(keys: DataFrame, files: DataFrame) -> dict[str, tuple]:
        def load_target(summary: Row) -> tuple:
            target_file = files.filter(F.col("object_key") == summary.object_key)
            result = _FAILED_RESULT
            if summary.object_key:
                result = _try_to_publish(
                    target_file, zone, summary, warehouse_root, catalog
                )
            return (
                summary.target,
                result[0],
                summary.requests,
                summary.request_id,
                summary.object_key,
                *result[1:],
            )

        targets = keys.join(files, "object_key", "left").groupBy("target")
        summaries = (
            targets.agg(F.sum("requests").alias("requests"), latest)
            .select("target", "requests", "last.*")
            .collect()
        )
        return {
            result[0]: result
            for result in run_concurrently(spark, load_target, summaries)
        }

    report = load_all_targets(requested_keys, inspect_footers(landed, zone))
    if retry_targets := [
        target
        for target, status, _, _, key, *_ in report.values()
        if status == FAILED and key
    ]:
        retry_keys = requested_keys.filter(F.col("target").isin(retry_targets))
        report |= load_all_targets(
            retry_keys,
            inspect_files(landed.join(retry_keys, "object_key", "left_semi"), zone),
        )
    schema = """
        target string, status string, request_count bigint, request_id bigint, object_key string,
        source_rows bigint, target_rows bigint
    """
    return create_report_df(spark, list(report.values()), schema)


def _count_valid_files(files: DataFrame, zone: Zone) -> int:
    return inspect_files(files, zone).filter("row_count IS NOT NULL").count()


def _count_corrupt_files_by_target(files: DataFrame, zone: Zone) -> dict[str, int]:
    """Count the files of each target that have a valid footer but cannot be decoded."""
    valid_footers = files.filter("row_count IS NOT NULL")
    corrupt = inspect_files(
        valid_footers.select("object_key", "size_bytes").distinct(), zone
    ).filter("row_count IS NULL")
    return dict(
        valid_footers.join(corrupt, "object_key", "left_semi")
        .groupBy("target")
        .count()
        .collect()
    )


def _try_to_publish(
    files: DataFrame, zone: Zone, summary: Row, warehouse_root: str, catalog: str | None
) -> tuple:
    table = f"{catalog}.{summary.target}" if catalog else summary.target
    try:
        return (
            LOADED,
            summary.source_rows,
            _publish_files(files, zone, table, warehouse_root, summary.source_rows),
        )
    except Exception:
        log.exception("%s could not be loaded", table)
        return _FAILED_RESULT


def _publish_files(
    files: DataFrame, zone: Zone, table: str, warehouse_root: str, source_rows: int
) -> int:
    return publish_verified(
        read_files(files, zone), table, warehouse_root, source_rows=source_rows
    ).target_rows
