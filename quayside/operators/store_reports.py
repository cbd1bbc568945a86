"""Storage reports computed from object store listings.

Each listing row has ``bucket_name``, ``object_key``, ``listed_on``, ``size_bytes``, ``last_modified``
and ``etag``. An object may be listed twice on the same day, in which case the rows are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import key_prefix_at_depth, key_depth
from quayside.functions.numbers import size_mb
from quayside.functions.times import date_array
from quayside.operators.counts import count_rows_by_date
from quayside.operators.skew import lookup_join

_MONTHLY_SUFFIX_PATTERN = r"_(19|20)[0-9]{2}-(0[1-9]|1[0-2])\.parquet\z"
_SUFFIX_LENGTH = len("_YYYY-MM.parquet")


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the rows of the latest listing. The filter is pushed down, so older listings are not read."""
    return listings.filter(
        F.col("listed_on") == listings.agg(F.max("listed_on")).scalar()
    )


def deduplicate_listing(listing: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per object in a single listing, keeping only the bucket, key and ``extra_cols``."""
    return listing.select("bucket_name", "object_key", *extra_cols).distinct()


def summarize_buckets(listing: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count objects and bytes per bucket, including empty buckets and listed ones that are not ``registered``."""
    bucket_stats = (
        deduplicate_listing(listing, "size_bytes", "last_modified")
        .groupBy("bucket_name")
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("newest_modified"),
        )
    )
    return bucket_stats.join(
        buckets.select("bucket_name", F.lit(True).alias("registered")),
        "bucket_name",
        "full",
    ).select(
        "bucket_name",
        F.col("registered").isNotNull().alias("registered"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("object_count", "empty_objects", "total_bytes")
        ),
        size_mb(F.zeroifnull("total_bytes")).alias("total_mb"),
        "newest_modified",
    )


def get_largest_per_bucket(listing: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` largest objects in each bucket, breaking ties by ascending key.

    Each task emits only its local top ``n`` per bucket, so a large bucket is never ranked in full.
    """
    rank = F.row_number().over(
        Window.partitionBy("bucket_name").orderBy(F.desc("size_bytes"), "object_key")
    )
    return (
        deduplicate_listing(listing, "size_bytes")
        .select("bucket_name", rank.alias("size_rank"), "object_key", "size_bytes")
        .filter(F.col("size_rank") <= n)
        .withColumn("size_mb", size_mb(F.col("size_bytes")))
    )


def summarize_folders(listing: DataFrame) -> DataFrame:
    """Count objects and bytes recursively for every folder at every depth. Keys are not normalized.

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to the ancestors.
    """
    key = F.col("object_key")
    folder_totals = (
        deduplicate_listing(listing, "size_bytes")
        .groupBy(
            "bucket_name", key_prefix_at_depth(key, key_depth(key)).alias("own_folder")
        )
        .agg(F.count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
        .withColumn("own_depth", key_depth(F.col("own_folder")))
    )
    return (
        folder_totals.withColumn("depth", F.explode(F.sequence(F.lit(0), "own_depth")))
        .groupBy(
            "bucket_name",
            key_prefix_at_depth(F.col("own_folder"), F.col("depth")).alias("folder"),
            "depth",
        )
        .agg(
            F.sum("objects").alias("object_count"),
            F.expr("sum(if(depth = own_depth, objects, 0))").alias("direct_objects"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def find_monthly_gaps(listing: DataFrame) -> DataFrame:
    """Find the months that are 'absent' or 'empty' in each series of ``<series>_YYYY-MM.parquet`` files.

    The months of each series are collected into a set, bounded at 2,400 entries (years 1900-2099).
    """
    key = F.col("object_key")
    month = F.try_to_date(F.substring(key, 1 - _SUFFIX_LENGTH, len("YYYY-MM")))
    series_months = (
        listing.filter(
            F.right(key, F.lit(_SUFFIX_LENGTH)).rlike(_MONTHLY_SUFFIX_PATTERN)
        )
        .select(
            "bucket_name",
            F.left(key, F.length(key) - _SUFFIX_LENGTH).alias("series"),
            month.alias("month"),
            "size_bytes",
        )
        .groupBy("bucket_name", "series")
        .agg(
            F.collect_set("month").alias("listed"),
            F.collect_set(F.when(F.col("size_bytes") != 0, F.col("month"))).alias(
                "filled"
            ),
        )
    )
    expected_months = F.expr(
        "sequence(array_min(listed), array_max(listed), INTERVAL 1 MONTH)"
    )
    reason = F.when(
        F.array_contains("listed", F.col("missing_month")), "empty"
    ).otherwise("absent")
    return series_months.withColumn(
        "missing_month", F.explode(F.array_except(expected_months, "filled"))
    ).select("bucket_name", "series", "missing_month", reason.alias("reason"))


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the objects 'added', 'removed', 'rewritten' or only 'touched' between consecutive listings.

    Each row is emitted twice: as the new side of its own listing and as the old side of the next. A single
    aggregation drops the versions present on both sides, so only changes reach the later stages.
    """
    listing_dates = sorted(count_rows_by_date(listings, "listed_on"))
    dates_col = date_array(listing_dates)
    is_old = F.col("is_old")
    version_cols = [
        "step",
        "bucket_name",
        "object_key",
        "size_bytes",
        "etag",
        "last_modified",
    ]
    unmatched = (
        listings.withColumn("is_old", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "step",
            F.array_position(dates_col, F.col("listed_on")).cast("int")
            - 1
            + is_old.cast("int"),
        )
        .filter(F.col("step").between(1, len(listing_dates) - 1))
        .groupBy(version_cols)
        .agg(F.bool_or(is_old).alias("is_old"), F.bool_and(is_old).alias("only_old"))
        .filter("is_old = only_old")
    )
    changes = unmatched.groupBy("step", "bucket_name", "object_key").agg(
        F.max(F.when(is_old, F.col("size_bytes"))).alias("old_bytes"),
        F.max(F.when(~is_old, F.col("size_bytes"))).alias("new_bytes"),
        (F.min("etag") != F.max("etag")).alias("retagged"),
    )
    change_kind = (
        F.when(F.col("old_bytes").isNull(), "added")
        .when(F.col("new_bytes").isNull(), "removed")
        .when(
            F.col("retagged") | (F.col("old_bytes") != F.col("new_bytes")), "rewritten"
        )
        .otherwise("touched")
    )
    return changes.select(
        F.get(dates_col, "step").alias("listed_on"),
        "bucket_name",
        "object_key",
        change_kind.alias("change_kind"),
        "old_bytes",
        "new_bytes",
    )


def find_duplicate_objects(listing: DataFrame) -> DataFrame:
    """Find non-empty duplicate objects by ETag and size, and pair each with its original (the earliest copy)."""
    non_empty = listing.filter("size_bytes > 0")
    originals = (
        deduplicate_listing(non_empty, "etag", "size_bytes", "last_modified")
        .groupBy("etag", "size_bytes")
        .agg(
            F.min(F.struct("last_modified", "bucket_name", "object_key")).alias(
                "first"
            ),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "etag",
            "size_bytes",
            "first.bucket_name AS original_bucket",
            "first.object_key AS original_key",
            "copies",
        )
    )
    return (
        lookup_join(non_empty, originals, ["etag", "size_bytes"], "inner")
        .filter("bucket_name != original_bucket OR object_key != original_key")
        .select(
            "bucket_name",
            "object_key",
            "size_bytes",
            "original_bucket",
            "original_key",
            "copies",
        )
        .distinct()
    )


def summarize_superseded_storage(
    listing: DataFrame, warehouse_buckets: Sequence[str]
) -> DataFrame:
    """Report the storage used by each table's latest load and by its superseded loads.

    Tables are stored in the given buckets under ``<namespace>/<table>/load-<id>/...``.
    """
    table_keys = ["bucket_name", "namespace_name", "table_name"]
    is_load_file = F.col("bucket_name").isin(*warehouse_buckets) & F.col(
        "object_key"
    ).rlike("^[^/]*/[^/]*/load-[^/]*/")
    load_stats = (
        deduplicate_listing(listing.filter(is_load_file), "size_bytes", "last_modified")
        .withColumn("segments", F.split("object_key", "/", 4))
        .selectExpr(
            "*",
            "segments[0] AS namespace_name",
            "segments[1] AS table_name",
            "segments[2] AS load",
        )
        .groupBy(*table_keys, "load")
        .agg(
            F.max("last_modified").alias("written"),
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("bytes"),
        )
    )
    return (
        load_stats.groupBy(table_keys)
        .agg(
            F.max(F.struct("written", "load", "objects", "bytes")).alias("newest"),
            F.count("*").alias("load_count"),
            F.sum("objects").alias("objects"),
            F.sum("bytes").alias("bytes"),
        )
        .selectExpr(
            *table_keys,
            "newest.load AS newest_load",
            "load_count",
            "newest.bytes AS newest_bytes",
            "objects - newest.objects AS superseded_objects",
            "bytes - newest.bytes AS superseded_bytes",
        )
    )
