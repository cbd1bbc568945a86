"""List a live object store and publish the listing table used by the store reports."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.landing import with_digests
from quayside.operators.loading import publish_verified
from quayside.operators.store_reports import summarize_buckets
from quayside.operators.tables import scan_table
from quayside.session import create_report_df, run_concurrently
from quayside.sources.listing import list_files
from quayside.sources.zones import open_zone

LISTING_SCHEMA = """
    object_key string, bucket_name string, listed_on date, size_bytes bigint, last_modified timestamp_ntz, etag string
"""


def list_store(
    spark: SparkSession, store_root: str, listed_on: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the objects and buckets under ``store_root``: a folder of buckets, or ``s3a://`` for all accessible ones.

    ``last_modified`` is in UTC, truncated to seconds, and ``listed_on`` defaults to today. The ``etag`` is the
    content's SHA-256, since native ETags can differ for identical content. This requires reading every object once.
    """
    store = open_zone(spark, store_root)
    buckets = sorted(
        entry.key for entry in store.entries("", measured=0) if entry.is_folder
    )

    def list_objects(root: str, prefix: str) -> DataFrame:
        zone = open_zone(spark, root)
        path = F.concat(F.lit(prefix), "object_key")
        files = with_digests(list_files(spark, zone).filter(path.contains("/")), zone)
        epoch_seconds = "(modified_ns - pmod(modified_ns, 1000000000)) DIV 1000000000"
        return files.select(
            F.split(path, "/", 2)[1],
            F.split(path, "/", 2)[0],
            F.lit(listed_on or datetime.now(UTC).date()),
            "size_bytes",
            F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_seconds} * INTERVAL 1 SECOND"),
            "sha256",
        )

    # Object store buckets have no common parent folder, so each one is listed separately.
    roots = (
        [(store.uri + name, f"{name}/") for name in buckets]
        if store.uri.endswith("//")
        else [(store.uri, "")]
    )
    root_listings = run_concurrently(spark, lambda root: list_objects(*root), roots)
    listing = reduce(
        DataFrame.union, root_listings, create_report_df(spark, [], LISTING_SCHEMA)
    )
    return listing, create_report_df(spark, list(zip(buckets)), "bucket_name string")


def publish_listing(
    spark: SparkSession,
    store_root: str,
    table: str,
    warehouse_root: str,
    listed_on: date | None = None,
) -> DataFrame:
    """Replace a table with the objects from ``list_store`` and return a per-bucket summary of that table."""
    listing, buckets = list_store(spark, store_root, listed_on)
    publish_verified(listing, table, warehouse_root)
    return summarize_buckets(scan_table(spark, table), buckets).drop("registered")
