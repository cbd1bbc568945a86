"""Validation, dry-run and audit reports for a manifest of load requests.

A request has a ``request_id`` (lower is earlier), a ``source_uri``, the ``object_key`` to land
it under, and the ``namespace_name`` and ``table_name`` of its target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import is_safe_key, target_name
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize
from quayside.sources.publishers import get_available_sources


def with_target_and_validation_error(requests: DataFrame) -> DataFrame:
    """Add the ``target`` table and the first validation error (``flaw``): 'bad_source', 'bad_key', 'bad_name' or null."""
    source_uri = F.col("source_uri")
    validation_error = (
        F.when(
            source_uri.isNull()
            | ~source_uri.startswith("https://")
            | source_uri.contains(" "),
            "bad_source",
        )
        .when(~is_safe_key(F.col("object_key")), "bad_key")
        .when(F.col("target").isNull(), "bad_name")
    )
    target = target_name(F.col("namespace_name"), F.col("table_name"))
    return requests.withColumn("target", target).withColumn("flaw", validation_error)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each request without copying anything.

    Malformed requests are 'bad_source', 'bad_key' or 'bad_name'. The earliest valid request for a
    key owns it. A request with a different source is a 'key_conflict', since it would get the
    owner's file, and a duplicate request for the same file and target is a 'repeat'.
    """
    validated = with_target_and_validation_error(requests)
    first_requests = materialize(
        validated.filter("flaw IS NULL")
        .groupBy("object_key", "source_uri", "target")
        .agg(F.min("request_id").alias("request_id"))
    )
    key_owners = first_requests.groupBy("object_key").agg(
        F.min("request_id").alias("owner_request_id"),
        F.min_by("source_uri", "request_id").alias("owner_uri"),
    )
    verdict = (
        F.when(F.col("flaw").isNotNull(), F.col("flaw"))
        .when(F.col("source_uri") != F.col("owner_uri"), "key_conflict")
        .when(F.col("is_first"), "ok")
        .otherwise("repeat")
    )
    is_valid = F.col("flaw").isNull()
    return (
        lookup_join(validated, key_owners, ["object_key"])
        .join(
            first_requests.select("request_id", F.lit(True).alias("is_first")),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            verdict.alias("verdict"),
            F.when(is_valid, F.col("target")).alias("target"),
            F.when(is_valid, F.col("owner_request_id")).alias("owner_request_id"),
        )
    )


def plan_landing(requests: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return a dry-run plan: 'land', 'skip' or 'unrequested' for each requested or already stored key."""
    requested_keys = (
        requests.groupBy("object_key", "source_uri")
        .count()
        .filter(is_safe_key(F.col("object_key")))
        .groupBy("object_key")
        .agg(
            F.sum("count").alias("request_count"),
            F.count("source_uri").alias("source_count"),
        )
    )
    action = (
        F.when(F.col("request_count").isNull(), "unrequested")
        .when(F.col("is_stored"), "skip")
        .otherwise("land")
    )
    stored_files = stored_files.select(
        "object_key", "size_bytes", F.lit(True).alias("is_stored")
    )
    return requested_keys.join(stored_files, "object_key", "full").select(
        "object_key",
        action.alias("action"),
        F.zeroifnull("request_count").alias("request_count"),
        F.zeroifnull("source_count").alias("source_count"),
        "size_bytes",
    )


def audit_landed_zone(
    landed: DataFrame, requests: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Compare each file in an archived zone with the most recently requested source for its key.

    The ``verdict`` is 'unrequested', 'source_gone', 'same', 'cut_off' (the file is a truncated copy
    of its source) or 'differs'. Files are compared by SHA-256, computed during the scan, so the joins
    shuffle digests instead of content. Only sources longer than their landed file are read twice.
    """
    size = F.octet_length("content").cast("bigint")
    digest = F.sha2("content", 256)
    available = get_available_sources(mirror)
    last_requested = (
        requests.filter("source_uri IS NOT NULL")
        .groupBy("object_key")
        .agg(F.max_by("source_uri", "request_id").alias("source_uri"))
    )
    landed_digests = materialize(
        landed.select(
            "object_key", size.alias("landed_bytes"), digest.alias("landed_digest")
        ).join(last_requested, "object_key", "left")
    )
    source_digests = available.select(
        "source_uri", size.alias("source_bytes"), digest.alias("source_digest")
    )
    comparison = materialize(
        lookup_join(landed_digests, source_digests, ["source_uri"])
    )
    prefix_digests = (
        comparison.filter("landed_bytes < source_bytes")
        .select("source_uri", "landed_bytes")
        .distinct()
        .join(available, "source_uri")
        .selectExpr(
            "source_uri",
            "landed_bytes",
            "sha2(substring(content, 1, landed_bytes), 256) AS beginning_digest",
        )
    )
    verdict = (
        F.when(F.col("source_uri").isNull(), "unrequested")
        .when(F.col("source_bytes").isNull(), "source_gone")
        .when(F.col("landed_digest") == F.col("source_digest"), "same")
        .when(F.col("landed_digest") == F.col("beginning_digest"), "cut_off")
        .otherwise("differs")
    )
    return lookup_join(
        comparison, prefix_digests, ["source_uri", "landed_bytes"]
    ).select(
        "object_key",
        "source_uri",
        verdict.alias("verdict"),
        "landed_bytes",
        "source_bytes",
    )
