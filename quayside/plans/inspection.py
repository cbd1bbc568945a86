"""Jobs that preview, sample and profile the trip files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import counts, preview, profile
from quayside.plans.dataset import read
from quayside.trips import FILE_MONTH, MEASURES, PICKUP


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip file unchanged, using its embedded schema."""
    return read(spark, data_dir, "yellow_trips")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips without reading any columns."""
    return counts.row_count(read(spark, data_dir, "yellow_trips"))


def preview_any_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary trips as quickly as possible."""
    return preview.preview(read(spark, data_dir, "yellow_trips"), 5)


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest trips. The result is deterministic."""
    return preview.preview(read(spark, data_dir, "yellow_trips"), 10, order_by=[PICKUP])


def preview_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and types of the three trip tables from their Parquet footers."""
    schemas = (
        preview.preview_schema(read(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("yellow_trips", "legacy_trips", "app_trips")
    )
    return reduce(DataFrame.union, schemas)


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of 1,000 trips per month, small enough for a single machine."""
    return preview.sample_per_month(read(spark, data_dir, "yellow_trips"), FILE_MONTH)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count and value range of every column."""
    return profile.profile_columns(read(spark, data_dir, "yellow_trips"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column per month in a single scan."""
    return profile.estimate_distinct(read(spark, data_dir, "yellow_trips"), FILE_MONTH)


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of distances and amounts per month in a single scan."""
    return profile.estimate_quantiles(
        read(spark, data_dir, "yellow_trips"), FILE_MONTH, MEASURES
    )
