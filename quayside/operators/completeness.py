"""Completeness checks for issues that row counts miss: misfiled trips, unknown zones and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, columns_except, row_hash
from quayside.functions.times import (
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
    seconds_between,
)
from quayside.scratch import materialize_and_measure
from quayside.trips import (
    DROPOFF_ZONE,
    FILE_MONTH,
    PICKUP,
    PICKUP_ZONE,
    VENDOR,
    picked_up_in_file_month,
)

# At 8 bytes per hash, this keeps the broadcast well under 200 MB.
MAX_BROADCAST_HASHES = 4_000_000


def count_misfiled_trips(
    trips: DataFrame, max_broadcast_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Count trips delivered in another month's file, by file month and pickup month.

    ``also_in_own_file`` counts those that also appear in the correct month's file and would be
    double-counted if both files were loaded. Up to ``max_broadcast_hashes`` distinct misfiled trips,
    their hashes are broadcast to filter out almost all other trips before the shuffle. The final
    comparison is always exact.
    """
    trip_cols = columns_except(trips, FILE_MONTH)
    in_file_month = picked_up_in_file_month()
    misfiled, num_distinct_misfiled = materialize_and_measure(
        trips.filter(~in_file_month)
        .groupBy(FILE_MONTH, *quote_identifiers(trip_cols))
        .agg(F.count("*").alias("_copies")),
        F.count("*"),
    )
    candidates = trips.filter(in_file_month)
    if num_distinct_misfiled <= max_broadcast_hashes:
        hashes = misfiled.select(row_hash(trip_cols).alias("_hash"))
        candidates = candidates.withColumn("_hash", row_hash(trip_cols)).join(
            F.broadcast(hashes), "_hash", "left_semi"
        )
    trip_struct = F.struct(*quote_identifiers(trip_cols)).alias("_trip")
    originals = (
        candidates.select(quote_identifiers(trip_cols))
        .distinct()
        .select(trip_struct, F.lit(True).alias("_found"))
    )
    return (
        misfiled.select(
            FILE_MONTH,
            truncate_to_month(F.col(PICKUP)).alias("pickup_month"),
            "_copies",
            trip_struct,
        )
        .join(originals, "_trip", "left")
        .withColumn(
            "months_late",
            calendar_months_between(F.col("pickup_month"), F.col(FILE_MONTH)),
        )
        .groupBy(FILE_MONTH, "pickup_month", "months_late")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.expr("sum(if(_found, _copies, 0))").alias("also_in_own_file"),
        )
    )


def summarize_zone_usage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone, labelling each 'used', 'unused' or 'unknown' (not in the lookup table)."""
    counts = (
        trips.select(
            F.posexplode(F.array(PICKUP_ZONE, DROPOFF_ZONE)).alias("end", "locationid")
        )
        .filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(
            F.count_if(F.col("end") == 0).alias("pickups"),
            F.count_if(F.col("end") == 1).alias("dropoffs"),
        )
    )
    status = (
        F.when(F.isnull("known"), "unknown")
        .when(F.isnull("pickups"), "unused")
        .otherwise("used")
    )
    known_zones = zones.select("locationid", "zone_name", F.lit(True).alias("known"))
    return counts.join(known_zones, "locationid", "full").select(
        "locationid",
        "zone_name",
        status.alias("status"),
        F.zeroifnull("pickups").alias("pickups"),
        F.zeroifnull("dropoffs").alias("dropoffs"),
    )


def find_reporting_gaps(trips: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``max_gap_hours`` between a vendor's consecutive pickups.

    Pickups are grouped into time buckets of that length. No such gap fits inside a bucket, so only
    each bucket's first and last pickup are needed. Each vendor's window partition therefore has a
    few rows per day instead of one per trip.
    """
    pickup = F.col(PICKUP)
    bucket = F.floor(
        seconds_between(F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'"), pickup)
        / (max_gap_hours * 3600)
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        trips.filter(F.col(VENDOR).isNotNull() & picked_up_in_file_month())
        .groupBy(VENDOR, bucket.alias("cell"))
        .agg(F.min(pickup).alias("gap_end"), F.max(pickup).alias("last_pickup"))
        .withColumn(
            "gap_start",
            F.lag("last_pickup").over(Window.partitionBy(VENDOR).orderBy("cell")),
        )
        .filter(end - start > F.make_dt_interval(hours=F.lit(max_gap_hours)))
        .select(VENDOR, start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def check_daily_volume(trips: DataFrame, min_volume_ratio: float = 0.5) -> DataFrame:
    """Return the actual and expected trip counts for each day of the latest month.

    Demand has weekly seasonality, so the expected count is the mean for the same weekday in earlier months.
    Days with no trips count as 0. A day is ``suspect`` if it is below ``min_volume_ratio`` times its expected count.
    """
    day = F.when(picked_up_in_file_month(), truncate_to_day(F.col(PICKUP)))
    counts_by_month = (
        trips.groupBy(FILE_MONTH, day.alias("day"))
        .count()
        .groupBy(FILE_MONTH)
        # Each map has at most 31 entries.
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(day IS NULL, NULL, struct(day, count)))) AS by_day"
            )
        )
    )
    daily_counts = counts_by_month.withColumn(
        "pickup_date", F.explode(F.sequence(FILE_MONTH, F.last_day(FILE_MONTH)))
    ).select(
        FILE_MONTH,
        "pickup_date",
        F.zeroifnull(F.try_element_at("by_day", "pickup_date")).alias("actual_rows"),
    )
    weekday_window = Window.partitionBy(F.weekday("pickup_date"))
    is_latest_month = F.col(FILE_MONTH) == F.col("newest")
    return (
        daily_counts.withColumn("newest", F.max(FILE_MONTH).over(weekday_window))
        .withColumn(
            "expected_rows",
            F.avg(F.when(~is_latest_month, F.col("actual_rows"))).over(weekday_window),
        )
        .filter(is_latest_month & F.col("expected_rows").isNotNull())
        .select(
            "pickup_date",
            "actual_rows",
            "expected_rows",
            (F.col("actual_rows") < F.col("expected_rows") * min_volume_ratio).alias(
                "suspect"
            ),
        )
    )
