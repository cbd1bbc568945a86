"""Data quality jobs that detect incomplete or anomalous data that row count checks miss."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import completeness, distributions, fares
from quayside.plans.dataset import read
from quayside.trips import FILE_MONTH, MEASURES


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips delivered in another month's file, and how many of them would be loaded as duplicates."""
    return completeness.count_misfiled_trips(read(spark, data_dir, "yellow_trips"))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the trips against the zone lookup for both unknown and unused zones."""
    return completeness.summarize_zone_usage(
        read(spark, data_dir, "yellow_trips"), read(spark, data_dir, "taxi_zones")
    )


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than six hours in which a meter vendor reported no trips."""
    return completeness.find_reporting_gaps(read(spark, data_dir, "yellow_trips"))


def learned_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in the latest month whose trip count is below half the baseline from earlier months."""
    return completeness.check_daily_volume(read(spark, data_dir, "yellow_trips"))


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in distances and amounts to detect unit or pricing changes."""
    return distributions.compute_monthly_drift(
        read(spark, data_dir, "yellow_trips"), FILE_MONTH, MEASURES
    )


def plausible_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive validation limits for distances and amounts by sigma clipping the trip data."""
    return distributions.compute_sigma_clip_limits(
        read(spark, data_dir, "yellow_trips"), MEASURES
    )


def learned_fare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag metered fares in the latest month that deviate from a fare model fitted on earlier months."""
    return fares.check_fares(read(spark, data_dir, "yellow_trips"))
