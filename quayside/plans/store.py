"""Object store reports built from the dataset's object listings."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import store_reports
from quayside.plans.dataset import read


def _read_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.get_latest_listing(read(spark, data_dir, "object_listing"))


def bucket_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage usage per bucket, including empty and unregistered buckets."""
    return store_reports.summarize_buckets(
        _read_latest_listing(spark, data_dir), read(spark, data_dir, "store_buckets")
    )


def largest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty largest objects in each bucket."""
    return store_reports.get_largest_per_bucket(_read_latest_listing(spark, data_dir))


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and bytes for every folder, at every depth."""
    return store_reports.summarize_folders(_read_latest_listing(spark, data_dir))


def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or empty months to backfill in each series of monthly files."""
    return store_reports.find_monthly_gaps(_read_latest_listing(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the objects that were added, removed, rewritten or touched between consecutive listings."""
    return store_reports.diff_listings(read(spark, data_dir, "object_listing"))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with identical content under different keys, and identify the original of each duplicate."""
    return store_reports.find_duplicate_objects(_read_latest_listing(spark, data_dir))


def superseded_load_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the storage used by each table's superseded loads, since replacing a table deletes no files."""
    return store_reports.summarize_superseded_storage(
        _read_latest_listing(spark, data_dir), ["warehouse", "gold"]
    )
